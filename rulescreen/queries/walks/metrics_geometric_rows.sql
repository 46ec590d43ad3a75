-- uses: whole_month_windows, window_scores
SELECT anchor, side, branch, n AS days, 100 * (g - 1) AS cum_return, cagr, 100 * d AS max_drawdown,
       100 * active / n AS percent_days_in_market, romad
FROM window_scores
