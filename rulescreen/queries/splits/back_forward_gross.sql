-- uses: metrics_gross
WITH ranked AS (
    SELECT branch, (row_number() OVER (ORDER BY round(back_period_returns, 6) DESC, branch))::INT AS rank,
           back_period_returns, forward_period_returns
    FROM metrics_gross WHERE back_period_returns IS NOT NULL QUALIFY rank <= 100
), means AS (
    SELECT 100 * (avg(back_period_returns) - 1) AS back, 100 * (avg(forward_period_returns) - 1) AS ahead FROM ranked
)
SELECT * FROM ranked
UNION ALL SELECT 'avg', NULL, back, ahead FROM means
UNION ALL SELECT 'portion_of_year', NULL, 303 / 365, 59 / 365
UNION ALL SELECT 'cagr', NULL, back / (303 / 365), ahead / (59 / 365) FROM means
