-- uses: compact_daily_store
-- Every branch's scores on each side of the rows of scored_windows, by the formulas of their mode.
WITH compounded AS (
    SELECT scored_windows.*, branch, trade_date, if(trade_date < anchor, 'back', 'forward') AS side,
           if(mode = 'whole_months_strict', coalesce(factor, 1), factor) AS r
    FROM compact_daily_store JOIN scored_windows ON trade_date BETWEEN back_start AND forward_end
), runs AS (
    SELECT mode, look_back_days, anchor, back_start, forward_end, side, branch, count(*) AS n, count(r) AS k,
           count(*) FILTER (r IS DISTINCT FROM 1) AS active, max(trade_date) - min(trade_date) AS elapsed,
           list_reduce(
               list({'equity': r, 'peak': r, 'lowest': r, 'fall': if(r > 0, 0::DOUBLE, NULL)} ORDER BY trade_date)
                   FILTER (r IS NOT NULL),
               lambda a, b: {'equity': a.equity * b.equity, 'peak': greatest(a.peak, a.equity * b.equity),
                             'lowest': least(a.lowest, a.equity * b.equity),
                             'fall': greatest(a.fall, 1 - a.equity * b.equity / nullif(a.peak, 0))}) AS path
    FROM compounded GROUP BY mode, look_back_days, anchor, back_start, forward_end, side, branch
)
SELECT * EXCLUDE (path), coalesce(path.equity, 1) AS g, path.fall AS d, path.lowest AS l,
       if(side = 'back', anchor - back_start, forward_end - anchor + 1) AS c,
       CASE WHEN mode = 'calendar' THEN pow(g, 365.25 / nullif(elapsed, 0)) - 1
            WHEN mode IN ('exact', 'whole_months_strict') THEN 100 * (g - 1) * 252 / nullif(k, 0)
            ELSE 100 * (pow(g, 252 / n) - 1) END AS cagr,
       nullif(CASE WHEN mode = 'calendar' THEN (g - 1) / d
                   WHEN mode IN ('exact', 'whole_months_strict') THEN 100 * (g - 1) / abs(l)
                   ELSE cagr / (100 * d) * sqrt(252 / if(mode = 'whole_months', n, c)) END, 'nan'::DOUBLE) AS romad
FROM runs
