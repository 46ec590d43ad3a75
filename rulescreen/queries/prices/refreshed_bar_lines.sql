-- as: price_bars
-- embeds: refresh_prices
SELECT 0 AS line_no, strftime(trade_date, '%Y%m%d 00:00') AS date_text, * EXCLUDE (trade_date, refreshed)
FROM refresh_prices
