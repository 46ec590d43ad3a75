-- as: monthly_shards
-- uses: grid_rsi_rules, evaluated_returns, stream_monthly_metrics
SELECT branch, month_year, 0 AS shard_no, [cagr, days_in_market, calmar, gross_return] AS cell
FROM stream_monthly_metrics
