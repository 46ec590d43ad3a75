-- as: scored_windows
-- uses: walk_windows
SELECT * REPLACE (unnest(['exact', 'calendar']) AS mode)
FROM (SELECT * FROM walk_windows WHERE mode = 'exact' AND anchor = DATE '2019-01-01')
