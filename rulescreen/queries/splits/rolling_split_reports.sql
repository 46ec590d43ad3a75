-- uses: yearly_spans, split_winners
SELECT span AS forward_year, count(*) AS winners, count(forward_cagr) AS forward_complete,
       arg_min(branch, rank) AS best_branch, avg(back_cagr) AS avg_back_cagr, avg(forward_cagr) AS avg_forward_cagr
FROM split_winners GROUP BY span
