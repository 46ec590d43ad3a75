-- uses: rolling_windows, walk_summaries
SELECT * EXCLUDE (mode, period) FROM walk_summaries WHERE mode = 'whole_months_strict'
