-- uses: span_rollups
-- Per span, the back-complete branches with their place by back CAGR and whether they pass the standard screen.
SELECT back.span, back.branch,
       row_number() OVER (PARTITION BY back.span ORDER BY round(back.cagr, 6) DESC, back.branch) AS place,
       round(back.cagr, 6) >= 1 AND round(back.days_in_market, 6) >= 0.03 AS passes,
       back.cagr AS back_cagr, back.days_in_market AS back_days_in_market, back.calmar AS back_calmar,
       back.gross_return_percent AS back_gross_return_percent,
       ahead.cagr AS forward_cagr, ahead.days_in_market AS forward_days_in_market, ahead.calmar AS forward_calmar,
       ahead.gross_return_percent AS forward_gross_return_percent
FROM span_rollups AS back
LEFT JOIN (SELECT * FROM span_rollups WHERE side = 'forward' AND complete) AS ahead USING (span, branch)
WHERE back.side = 'back' AND back.complete
