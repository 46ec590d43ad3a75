-- uses: clean_bars
SELECT * EXCLUDE (bar_no, pct_change) FROM clean_bars
