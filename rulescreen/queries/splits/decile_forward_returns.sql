-- uses: standard_spans, split_metrics
SELECT decile, count(*) AS branches, count(forward_cagr) AS forward_complete,
       avg(back_cagr) AS avg_back_cagr, avg(forward_cagr) AS avg_forward_cagr
FROM (SELECT *, (10 * (place - 1) // count(*) OVER () + 1)::INT AS decile FROM split_metrics)
GROUP BY decile
