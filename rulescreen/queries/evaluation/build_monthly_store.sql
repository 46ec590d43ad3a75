-- uses: listed_rsi_rules, evaluated_returns, stream_monthly_metrics
SELECT * EXCLUDE (trading_days) FROM stream_monthly_metrics
