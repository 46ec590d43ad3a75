-- uses: grid_rsi_rules, rsi_readings, rule_days
SELECT period, direction, threshold, count(DISTINCT branch) FILTER (factor IS NOT NULL) AS firing_branches,
       count(factor) AS held_days, count(*) FILTER (factor > 1) AS up_days, avg(factor) AS mean_factor
FROM rules
LEFT JOIN (SELECT branch, trade_returns_day AS factor FROM rule_days WHERE held = 1 AND isfinite(factor)) USING (branch)
GROUP BY ALL
