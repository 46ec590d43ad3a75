-- uses: whole_month_windows, walk_detail
SELECT * FROM walk_detail
