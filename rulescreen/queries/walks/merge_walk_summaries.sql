-- uses: rolling_windows, walk_summaries
SELECT * EXCLUDE (anchor) FROM walk_summaries
