-- uses: snap_start_windows, walk_detail
SELECT * FROM walk_detail
