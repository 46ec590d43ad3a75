-- uses: evaluate_branches
WITH written AS (
    SELECT *, strftime(trade_date, '%Y-%m') AS month_year FROM (
        SELECT *, true AS is_new FROM evaluate_branches
        UNION ALL SELECT * EXCLUDE (run_id), false FROM daily_returns)
    QUALIFY is_new = bool_or(is_new) OVER (PARTITION BY branch, month_year)
)
SELECT branch, month_year, count(*) AS row_count, count(*) FILTER (condition_met = 1) AS signal_rows,
       coalesce(sum(trade_returns_day) FILTER (isfinite(trade_returns_day)), 0) AS factor_sum,
       min(trade_date) AS first_date, max(trade_date) AS last_date, bool_or(is_new) AS replaced
FROM written GROUP BY branch, month_year
