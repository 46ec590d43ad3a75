-- uses: standard_spans, split_metrics
WITH blocked AS (
    SELECT branch, gross_return,
           (row_number() OVER (PARTITION BY branch ORDER BY month_year) - 1) * 8 // count(*) OVER (PARTITION BY branch)
               AS block
    FROM scan_monthly_shards SEMI JOIN split_metrics USING (branch) WHERE month_year BETWEEN '2010-02' AND '2015-12'
), halves AS (
    SELECT list_filter(range(8), lambda block: (mask >> block) & 1 = 1) AS half
    FROM range(256) AS masks(mask) WHERE bit_count(mask) = 4
), trials AS (
    SELECT array_to_string(half, ',') AS in_sample_blocks, branch,
           product(if(block IN half, gross_return, 1)) AS in_sample_gross,
           product(if(block IN half, 1, gross_return)) AS out_of_sample_gross
    FROM blocked, halves GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY in_sample_blocks) AS branches,
       rank() OVER (PARTITION BY in_sample_blocks ORDER BY round(out_of_sample_gross, 6) DESC) - 1 AS beaten_by,
       2 * beaten_by >= branches AS overfit
FROM trials
QUALIFY row_number() OVER (PARTITION BY in_sample_blocks ORDER BY round(in_sample_gross, 6) DESC, branch) = 1
