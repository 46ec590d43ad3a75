-- uses: walk_winners
SELECT mode, strftime(anchor, '%Y-%m') AS period, anchor, forward_end, count(*) AS branches,
       avg(back.cagr) AS avg_back_cagr, avg(ahead.cagr) AS avg_forward_cagr
FROM walk_winners WHERE ahead IS NOT NULL GROUP BY ALL
