-- uses: file_readings, rule_days
SELECT branch, trade_date, indicator_value, condition_met, trade_returns_day FROM rule_days
