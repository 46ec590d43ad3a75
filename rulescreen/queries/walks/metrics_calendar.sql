-- uses: single_anchor_windows, window_scores
SELECT anchor, side, branch, n AS days, g - 1 AS cum_return, cagr, -d AS max_drawdown,
       100 * active / n AS percent_days_in_market, romad
FROM window_scores WHERE mode = 'calendar'
