-- uses: all_rsi_periods, rsi_values
SELECT * FROM rsi_values WHERE trade_date >= DATE '2024-06-01'
