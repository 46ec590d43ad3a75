-- uses: scan_monthly_shards
WITH placed AS (
    SELECT DISTINCT branch, ((dense_rank() OVER (ORDER BY branch) - 1) // 500)::INT AS shard FROM scan_monthly_shards
)
SELECT shard, month_year, min(branch) AS first_branch, max(branch) AS last_branch,
       list(gross_return ORDER BY branch) AS gross_returns
FROM (SELECT DISTINCT shard, month_year FROM scan_monthly_shards JOIN placed USING (branch))
JOIN placed USING (shard) LEFT JOIN scan_monthly_shards USING (branch, month_year)
GROUP BY ALL
