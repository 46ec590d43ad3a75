-- uses: snap_start_windows, walk_winners
WITH sets AS (
    SELECT anchor, coalesce(list(branch) FILTER (branch IS NOT NULL), []) AS members,
           coalesce(lag(members) OVER (ORDER BY anchor), []) AS earlier
    FROM scored_windows LEFT JOIN walk_winners USING (anchor) GROUP BY anchor
)
SELECT anchor, len(members) AS winners, len(list_intersect(members, earlier)) AS kept, winners - kept AS entered,
       len(earlier) - kept AS dropped, entered / nullif(winners, 0) AS turnover
FROM sets
