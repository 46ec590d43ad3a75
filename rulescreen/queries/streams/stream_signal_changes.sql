-- uses: listed_rsi_rules, rsi_readings, rule_days
SELECT branch, trade_date, if(condition_met = 1, 'enter', 'exit') AS action, close_price
FROM rule_days WHERE condition_met <> coalesce(held, 0)
