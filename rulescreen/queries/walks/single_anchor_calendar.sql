-- uses: single_anchor_windows, walk_winners
SELECT branch, rank, back.g - 1 AS cum_return, back.cagr, -back.d AS max_drawdown, back.romad,
       ahead.g - 1 AS forward_cum_return, ahead.cagr AS forward_cagr
FROM walk_winners WHERE mode = 'calendar' AND ahead IS NOT NULL
