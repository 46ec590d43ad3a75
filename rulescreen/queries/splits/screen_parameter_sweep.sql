-- uses: standard_spans, split_metrics
WITH screens AS (
    SELECT * FROM unnest([10, 100, 25000]) AS a(top_n), unnest([0, 1, 5]::DOUBLE[]) AS b(min_cagr),
                  unnest([0, 0.03, 0.3]::DOUBLE[]) AS c(min_days_in_market)
), chosen AS (
    SELECT * FROM screens
    LEFT JOIN split_metrics ON round(back_cagr, 6) >= min_cagr AND round(back_days_in_market, 6) >= min_days_in_market
    QUALIFY row_number() OVER (PARTITION BY top_n, min_cagr, min_days_in_market ORDER BY place) <= top_n
)
SELECT top_n, min_cagr, min_days_in_market, count(branch) AS winners, count(forward_cagr) AS forward_complete,
       avg(back_cagr) AS avg_back_cagr, avg(forward_cagr) AS avg_forward_cagr
FROM chosen GROUP BY ALL
