-- as: scored_windows
-- uses: walk_windows
SELECT * FROM walk_windows WHERE mode = 'snap_start'
