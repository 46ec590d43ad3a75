-- uses: clean_bars
-- The RSI of every ticker and period in rsi_requests.
WITH RECURSIVE smoothed AS (
    SELECT ticker, period, trade_date, bar_no, close_price, 0::DOUBLE AS gain, 0::DOUBLE AS loss
    FROM clean_bars JOIN rsi_requests USING (ticker) WHERE bar_no = 1
    UNION ALL
    SELECT bar.ticker, period, bar.trade_date, bar.bar_no, bar.close_price,
           (1 - 1 / period) * gain + greatest(bar.close_price - earlier.close_price, 0) / period,
           (1 - 1 / period) * loss + greatest(earlier.close_price - bar.close_price, 0) / period
    FROM smoothed AS earlier JOIN clean_bars AS bar ON bar.ticker = earlier.ticker AND bar.bar_no = earlier.bar_no + 1
)
SELECT ticker, period::INT AS period, trade_date,
       CASE WHEN bar_no < period THEN NULL WHEN loss = 0 THEN 100
            ELSE round_even((100 - 100 / (1 + gain / loss)) * 10, 0) / 10 END AS rsi
FROM smoothed
