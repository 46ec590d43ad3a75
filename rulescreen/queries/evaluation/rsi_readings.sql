-- as: readings
-- uses: rule_rsi_periods, rsi_values
SELECT rules.*, trade_date, rsi AS indicator_value
FROM rules JOIN rsi_values ON ticker = indicator_ticker AND rsi_values.period = rules.period
