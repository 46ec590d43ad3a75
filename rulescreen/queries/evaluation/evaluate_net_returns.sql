-- uses: listed_rsi_rules, rsi_readings, rule_days
SELECT branch, trade_date, condition_met, held AS position, close_price, if(held = 1, change, 0) AS net_return
FROM rule_days
