-- uses: scan_monthly_shards
WITH sided AS (
    SELECT *, month_year <= '2010-12' AS is_back, month_year = max(month_year) OVER (PARTITION BY is_back) AS is_last
    FROM scan_monthly_shards WHERE month_year BETWEEN '2010-02' AND '2011-03'
)
SELECT branch,
       if(bool_or(is_last AND is_back), product(gross_return) FILTER (is_back), NULL) AS back_period_returns,
       if(bool_or(is_last AND NOT is_back), product(gross_return) FILTER (NOT is_back), NULL) AS forward_period_returns
FROM (SELECT DISTINCT branch FROM scan_monthly_shards) LEFT JOIN sided USING (branch) GROUP BY branch
