-- uses: window_metrics
WITH paired AS (
    SELECT anchor, round(back.cagr, 6) AS x, round(ahead.cagr, 6) AS y
    FROM window_metrics AS back JOIN window_metrics AS ahead USING (anchor, branch)
    WHERE back.side = 'back' AND ahead.side = 'forward'
), ranked AS (
    SELECT anchor,
           rank() OVER (PARTITION BY anchor ORDER BY x) + (count(*) OVER (PARTITION BY anchor, x) - 1) / 2 AS rank_x,
           rank() OVER (PARTITION BY anchor ORDER BY y) + (count(*) OVER (PARTITION BY anchor, y) - 1) / 2 AS rank_y
    FROM paired
)
SELECT anchor, count(*) AS branches, nullif(corr(rank_x, rank_y), 'nan'::DOUBLE) AS rank_correlation
FROM ranked GROUP BY anchor
