-- uses: grid_rsi_periods, rsi_values
SELECT * FROM rsi_values
