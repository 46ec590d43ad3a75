-- uses: standard_spans, split_winners
WITH series AS (
    SELECT branch, rank, month_year, gross_return FROM split_winners JOIN scan_monthly_shards USING (branch)
    WHERE month_year BETWEEN '2010-02' AND '2015-12'
)
SELECT a.rank AS rank_a, b.rank AS rank_b, a.branch AS branch_a, b.branch AS branch_b,
       nullif(corr(a.gross_return, b.gross_return), 'nan'::DOUBLE) AS correlation,
       (count(*) FILTER (a.gross_return < 1 AND b.gross_return < 1))::INT AS joint_loss_months
FROM series AS a JOIN series AS b USING (month_year) WHERE a.rank < b.rank GROUP BY ALL
