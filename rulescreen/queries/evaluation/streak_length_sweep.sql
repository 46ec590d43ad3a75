-- uses: streak_rules, rsi_readings, rule_days
SELECT branch, days, count(*) FILTER (condition_met = 1) AS signal_days,
       coalesce(product(trade_returns_day) FILTER (isfinite(trade_returns_day)), 1) AS gross_return
FROM rule_days GROUP BY ALL
