WITH waves AS (
    SELECT run_id, ntile(2) OVER (ORDER BY run_id) AS wave FROM (SELECT DISTINCT run_id FROM daily_returns)
), surviving AS (
    SELECT *, strftime(trade_date, '%Y-%m') AS month_year FROM daily_returns JOIN waves USING (run_id)
    QUALIFY wave = max(wave) OVER (PARTITION BY branch, month_year)
        AND row_number() OVER (PARTITION BY branch, trade_date ORDER BY run_id DESC) = 1
)
SELECT branch, month_year, count(*) AS row_count, count(*) FILTER (condition_met = 1) AS signal_rows,
       max(run_id) AS last_run_id,
       product(if(isfinite(trade_returns_day) AND trade_returns_day >= 0, trade_returns_day, 1)) AS gross_return
FROM surviving GROUP BY branch, month_year
