-- uses: compact_daily_store, decode_branch_ids, evaluate_branches
WITH statuses AS (
    SELECT branch, CASE WHEN times_listed IS NULL THEN 'dropped' WHEN is_stored THEN 'kept'
                        WHEN branch IN (SELECT branch FROM evaluate_branches) THEN 'added' ELSE 'failed' END AS status
    FROM (SELECT DISTINCT branch, true AS is_stored FROM compact_daily_store) FULL JOIN decode_branch_ids USING (branch)
), days AS (
    SELECT branch, trade_date, condition_met, factor
    FROM compact_daily_store JOIN statuses USING (branch) WHERE status = 'kept'
    UNION ALL
    SELECT branch, trade_date, condition_met, if(isinf(trade_returns_day), 1, trade_returns_day)
    FROM evaluate_branches JOIN statuses USING (branch) WHERE status = 'added'
), cells AS (
    SELECT branch, count(*) AS n, count(*) FILTER (condition_met = 1) AS signals, coalesce(product(factor), 1) AS gross,
           count(*) FILTER (factor IS DISTINCT FROM 1) / count(*) AS share
    FROM days GROUP BY branch, date_trunc('month', trade_date)
)
SELECT branch, status, coalesce(sum(n), 0)::BIGINT AS daily_rows, coalesce(sum(signals), 0)::BIGINT AS signal_rows,
       count(n) AS shard_months, product(gross) AS gross_return, avg(share) AS days_in_market
FROM statuses LEFT JOIN cells USING (branch) GROUP BY branch, status
