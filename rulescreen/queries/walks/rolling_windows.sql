-- as: scored_windows
-- uses: walk_window_coverage
SELECT walk_windows.* FROM walk_windows JOIN walk_window_coverage USING (mode, anchor)
WHERE mode IN ('snap_start', 'whole_months')
   OR (mode = 'whole_months_strict' AND complete AND anchor >= DATE '2006-02-01')
