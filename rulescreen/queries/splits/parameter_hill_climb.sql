-- uses: neighbor_pairs
WITH RECURSIVE uphill AS (
    SELECT branch AS peak, arg_min(other, other_place) AS higher FROM neighbor_pairs
    WHERE round(other_cagr, 6) > round(back_cagr, 6) GROUP BY branch
), climbs AS (
    SELECT DISTINCT branch, branch AS peak, 0 AS moves FROM neighbor_pairs
    UNION ALL
    SELECT branch, higher, moves + 1 FROM climbs JOIN uphill USING (peak)
)
SELECT climbs.*, back_cagr AS peak_cagr, count(*) OVER (PARTITION BY peak) AS basin_size
FROM climbs JOIN split_metrics ON split_metrics.branch = peak WHERE peak NOT IN (SELECT peak FROM uphill)
