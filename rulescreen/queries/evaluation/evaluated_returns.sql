-- as: daily_returns
-- uses: rsi_readings, rule_days
SELECT branch, trade_date, 1::BIGINT AS run_id, condition_met, trade_returns_day FROM rule_days
