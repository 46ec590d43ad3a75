-- uses: all_rsi_periods, rsi_values
SELECT ticker, period, max(trade_date) AS trade_date, count(*) AS bars, arg_max_null(rsi, trade_date) AS rsi
FROM rsi_values GROUP BY ticker, period
