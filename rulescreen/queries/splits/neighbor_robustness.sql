-- uses: neighbor_pairs
SELECT branch, back_cagr, count(other) AS neighbors, avg(other_cagr) AS neighbor_mean_cagr,
       min(other_cagr) AS neighbor_min_cagr
FROM neighbor_pairs GROUP BY ALL
