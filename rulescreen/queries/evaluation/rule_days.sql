-- uses: clean_bars
-- Signal, position and factor on every day of readings on which the traded ticker has a bar.
WITH aligned AS (
    SELECT readings.*, close_price, row_number() OVER by_date AS row_no,
           lag(close_price) OVER by_date AS previous_close,
           coalesce(if(direction = '>', indicator_value > threshold, indicator_value < threshold), false) AS passes
    FROM readings JOIN clean_bars ON ticker = trading_ticker AND clean_bars.trade_date = readings.trade_date
    WINDOW by_date AS (PARTITION BY branch, days ORDER BY readings.trade_date)
), signalled AS (
    SELECT *, (row_no - max(if(passes, 0, row_no)) OVER by_date >= days)::INT AS condition_met,
           CASE WHEN previous_close > 0 THEN close_price / previous_close - 1
                WHEN previous_close = 0 AND close_price > 0 THEN 'inf'::DOUBLE END AS change
    FROM aligned
    WINDOW by_date AS (PARTITION BY branch, days ORDER BY trade_date)
)
SELECT *, lag(condition_met) OVER (PARTITION BY branch, days ORDER BY trade_date) AS held,
       nullif(1 + held * change, 'nan'::DOUBLE) AS trade_returns_day
FROM signalled
