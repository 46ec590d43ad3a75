-- uses: walk_forward_geometric
SELECT branch, trade_date, factor AS trade_returns_day
FROM compact_daily_store
WHERE branch IN (SELECT branch FROM walk_forward_geometric QUALIFY anchor = max(anchor) OVER ())
