-- uses: ticker_entries, all_rsi_periods, rsi_values
SELECT * EXCLUDE (bar_no)
FROM clean_bars
JOIN (SELECT ticker, trade_date, list(rsi ORDER BY period) AS rsi FROM rsi_values GROUP BY ALL)
USING (ticker, trade_date)
WHERE ticker IN (SELECT upper(entry) FROM ticker_entries WHERE role = 'signal')
