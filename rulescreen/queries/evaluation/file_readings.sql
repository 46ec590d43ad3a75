-- as: readings
-- uses: listed_ids, id_fields, scan_indicator_csv
SELECT id_fields.*, trade_date, indicator_value
FROM id_fields JOIN scan_indicator_csv USING (indicator, period) WHERE ticker = indicator_ticker
