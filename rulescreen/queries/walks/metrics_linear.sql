-- uses: single_anchor_windows, window_scores
SELECT anchor, side, branch, n AS days, if(k > 0, 100 * (g - 1), NULL) AS cum_return, cagr, 100 * l AS max_drawdown,
       100 * active / n AS percent_days_in_market, romad
FROM window_scores WHERE mode = 'exact'
