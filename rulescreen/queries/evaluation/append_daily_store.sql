-- uses: listed_rsi_rules, rsi_readings, rule_days
SELECT branch, count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS appended_rows,
       count(DISTINCT trade_date) AS stored_dates,
       coalesce(sum(new_factor) FILTER (isfinite(new_factor)), 0) AS appended_factor_sum
FROM (SELECT branch, trade_date, true AS is_new, if(held = 1, trade_returns_day, 1) AS new_factor FROM rule_days
      UNION ALL SELECT branch, trade_date, false, NULL FROM daily_returns)
GROUP BY branch
