-- uses: stream_price_refresh, clean_bars
SELECT ticker, trade_date,
       CASE WHEN stored.close_price IS NULL THEN 'added' WHEN landed.close_price IS NULL THEN 'removed'
            WHEN abs(stored.close_price - landed.close_price) > 1e-9 THEN 'restated' END AS change,
       stored.close_price AS old_close, landed.close_price AS new_close
FROM (SELECT * FROM clean_bars SEMI JOIN stream_price_refresh USING (ticker)) AS stored
FULL JOIN stream_price_refresh AS landed USING (ticker, trade_date)
WHERE change IS NOT NULL
