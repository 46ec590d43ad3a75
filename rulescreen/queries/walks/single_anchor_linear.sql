-- uses: single_anchor_windows, walk_winners
SELECT branch, rank, 100 * (back.g - 1) AS cum_return, back.cagr, 100 * back.l AS max_drawdown, back.romad,
       if(ahead.k > 0, 100 * (ahead.g - 1), NULL) AS forward_cum_return, ahead.cagr AS forward_cagr,
       100 * ahead.l AS forward_max_drawdown, ahead.romad AS forward_romad
FROM walk_winners WHERE mode = 'exact' AND ahead IS NOT NULL
