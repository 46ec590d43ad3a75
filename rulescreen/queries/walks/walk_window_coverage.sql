-- uses: walk_windows
WITH stored AS (
    SELECT date_trunc('month', trade_date) AS month_start, count(DISTINCT branch) AS branches
    FROM daily_returns GROUP BY ALL
)
SELECT mode, anchor, back_start, forward_end, (date_diff('month', back_start, forward_end) + 1)::INT AS months_needed,
       count(month_start)::INT AS months_stored, months_needed = months_stored AS complete,
       coalesce(max(branches) FILTER (month_start = anchor - INTERVAL 1 MONTH), 0) AS active_branches
FROM walk_windows LEFT JOIN stored ON month_start BETWEEN date_trunc('month', back_start) AND forward_end
WHERE mode <> 'sweep' GROUP BY mode, anchor, back_start, forward_end
