-- uses: listed_rsi_rules, rsi_readings, rule_days
SELECT branch, year(trade_date)::INT AS calendar_year, count(*) AS trading_days,
       coalesce(product(trade_returns_day) FILTER (isfinite(trade_returns_day)), 1) AS rule_gross,
       coalesce(product(close_price / nullif(previous_close, 0)), 1) AS hold_gross,
       rule_gross / nullif(hold_gross, 0) AS excess_ratio
FROM rule_days GROUP BY branch, calendar_year
