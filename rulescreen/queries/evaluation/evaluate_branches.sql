-- uses: listed_rsi_rules, rsi_readings, rule_days
SELECT branch, trade_date, condition_met, trade_returns_day FROM rule_days
