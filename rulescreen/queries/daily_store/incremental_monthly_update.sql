-- uses: stream_monthly_metrics
SELECT * EXCLUDE (trading_days)
FROM stream_monthly_metrics
JOIN (SELECT branch, strftime(trade_date, '%Y-%m') AS month_year,
             max(run_id) = (SELECT max(run_id) FROM daily_returns) AS updated
      FROM daily_returns GROUP BY branch, month_year) USING (branch, month_year)
