-- uses: stream_price_refresh, stale_symbols
SELECT * EXCLUDE (payload_id) FROM stream_price_refresh WHERE ticker IN (SELECT upper(symbol) FROM stale_symbols)
