-- uses: walk_forward_geometric
WITH portfolio AS (
    SELECT trade_date, count(factor) FILTER (rank IS NOT NULL) AS members,
           coalesce(avg(factor) FILTER (rank IS NOT NULL), 1) AS portfolio_factor
    FROM (SELECT *, date_trunc('month', trade_date)::DATE AS anchor FROM compact_daily_store)
    LEFT JOIN walk_forward_geometric USING (anchor, branch)
    WHERE year(trade_date) BETWEEN 2000 AND 2023 GROUP BY trade_date
)
SELECT *, equity / nullif(max(equity) OVER (ORDER BY trade_date), 0) - 1 AS drawdown
FROM (SELECT *, product(portfolio_factor) OVER (ORDER BY trade_date) AS equity FROM portfolio)
