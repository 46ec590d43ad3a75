-- uses: compact_daily_store
WITH compounded AS (
    SELECT branch, trade_date, product(factor) OVER (PARTITION BY branch ORDER BY trade_date) AS equity
    FROM compact_daily_store WHERE factor IS NOT NULL
), peaks AS (
    SELECT *, max(equity) OVER (PARTITION BY branch ORDER BY trade_date) AS peak FROM compounded
)
SELECT branch, trade_date, equity, peak, equity / nullif(peak, 0) - 1 AS drawdown
FROM compact_daily_store LEFT JOIN peaks USING (branch, trade_date)
