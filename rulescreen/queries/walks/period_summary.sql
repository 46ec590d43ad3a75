-- uses: snap_start_windows, walk_summaries
SELECT * EXCLUDE (mode) FROM walk_summaries
