-- uses: scan_monthly_shards
-- Every branch's metrics in each of month_spans.
WITH compounded AS (
    SELECT *, product(gross_return) OVER (PARTITION BY span, side, branch ORDER BY month_year) AS equity,
           count(DISTINCT month_year) OVER (PARTITION BY span, side) AS stored_months
    FROM scan_monthly_shards JOIN month_spans ON month_year BETWEEN first_month AND last_month
)
SELECT span, side, branch, count(*)::INT AS months, count(*) = max(stored_months) AS complete,
       100 * (product(gross_return) - 1) / (count(*) / 12) AS cagr, avg(days_in_market) AS days_in_market,
       100 * (product(gross_return) - 1) / (count(*) / 12) / greatest(100 * (1 - min(equity)), 1) AS calmar,
       100 * (product(gross_return) - 1) AS gross_return_percent
FROM compounded GROUP BY span, side, branch
