-- Every bar line with its parsed day and, if it is unusable, the reason.
SELECT * REPLACE (upper(ticker) AS ticker),
       CASE WHEN regexp_full_match(date_text, '[0-9]{8} 00:00') AND date_text NOT LIKE '0000%'
            THEN try_strptime(left(date_text, 8), '%Y%m%d')::DATE END AS trade_date,
       CASE WHEN trade_date IS NULL THEN 'bad_date'
            WHEN NOT coalesce(isfinite(close_price) AND close_price >= 0, false) THEN 'bad_close' END AS reason
FROM price_bars
