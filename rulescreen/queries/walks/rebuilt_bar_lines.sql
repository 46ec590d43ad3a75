-- as: price_bars
-- uses: ticker_entries, stream_price_refresh
SELECT 0 AS line_no, strftime(trade_date, '%Y%m%d 00:00') AS date_text, * EXCLUDE (trade_date, payload_id)
FROM stream_price_refresh WHERE ticker IN (SELECT upper(entry) FROM ticker_entries)
