-- uses: refreshed_bars, clean_bars
SELECT *, true AS refreshed FROM refreshed_bars
UNION ALL
SELECT * EXCLUDE (bar_no, pct_change), false FROM clean_bars ANTI JOIN refreshed_bars USING (ticker)
