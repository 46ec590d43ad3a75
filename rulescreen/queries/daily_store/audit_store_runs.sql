WITH compared AS (
    SELECT *, row_number() OVER (PARTITION BY branch, trade_date, run_id) = 1 AS is_original,
           run_id < first(run_id) OVER latest_first AS is_superseded,
           condition_met IS DISTINCT FROM first(condition_met) OVER latest_first
               OR trade_returns_day IS DISTINCT FROM first(trade_returns_day) OVER latest_first AS differs
    FROM daily_returns
    WINDOW latest_first AS (PARTITION BY branch, trade_date ORDER BY run_id DESC)
)
SELECT run_id, count(*) AS stored_rows, count(DISTINCT branch) AS branches, count(*) FILTER (NOT is_original) AS copies,
       count(*) FILTER (is_original AND is_superseded) AS superseded,
       count(*) FILTER (is_original AND is_superseded AND differs) AS contradicted
FROM compared GROUP BY run_id
