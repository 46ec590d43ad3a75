-- uses: ingest_price_json
SELECT ticker, trade_date, payload_id, open_price, high_price, low_price, close_price, volume
FROM ingest_price_json JOIN price_payloads USING (payload_id)
QUALIFY rank() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, payload_id DESC) = 1
