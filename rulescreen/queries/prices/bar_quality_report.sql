-- uses: clean_bars
WITH lines AS (
    SELECT ticker, count(*) AS line_count, count(*) FILTER (reason = 'bad_date') AS bad_dates,
           count(*) FILTER (reason = 'bad_close') AS bad_closes
    FROM checked_bar_lines GROUP BY ticker
), gaps AS (
    SELECT *, trade_date - lag(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS gap FROM clean_bars
)
SELECT ticker, line_count, bad_dates, bad_closes,
       line_count - bad_dates - bad_closes - count(trade_date) AS repeats, count(trade_date) AS bars,
       count(*) FILTER (close_price = 0) AS zero_closes,
       count(*) FILTER (isfinite(high_price) AND isfinite(low_price) AND high_price < low_price) AS high_below_low,
       max(gap)::INT AS longest_gap_days
FROM lines LEFT JOIN gaps USING (ticker)
GROUP BY ticker, line_count, bad_dates, bad_closes
