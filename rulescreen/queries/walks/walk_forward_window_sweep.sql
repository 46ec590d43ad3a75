-- uses: sweep_windows, walk_winners
SELECT look_back_days, top_n, anchor, count(*) AS branches, avg(back.cagr) AS avg_back_cagr,
       avg(ahead.cagr) AS avg_forward_cagr
FROM walk_winners, unnest([10, 100]) AS counts(top_n) WHERE rank <= top_n AND ahead IS NOT NULL GROUP BY ALL
