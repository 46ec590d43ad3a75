-- uses: listed_rsi_rules, rsi_readings, rule_days
SELECT branch, trading_ticker, trade_date, indicator_value AS rsi,
       ['cash', 'enter', 'exit', 'hold'][1 + condition_met + 2 * coalesce(held, 0)] AS action,
       (row_no - max(if(condition_met = 1, 0, row_no)) OVER (PARTITION BY branch))::INT AS signal_days
FROM rule_days
QUALIFY row_no = max(row_no) OVER (PARTITION BY branch)
