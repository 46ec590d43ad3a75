WITH latest AS (
    SELECT branch, month_year, arg_max(cell, shard_no) FILTER (cell IS NOT NULL) AS cell
    FROM monthly_shards
    WHERE regexp_full_match(month_year, '[0-9]{4}-(0[1-9]|1[0-2])') AND month_year NOT LIKE '0000%' GROUP BY ALL
)
SELECT branch, month_year,
       if(isfinite(cell[1]), cell[1], 0) AS cagr, if(isfinite(cell[2]), cell[2], 0) AS days_in_market,
       if(isfinite(cell[3]), cell[3], 0) AS calmar, if(isfinite(cell[4]), cell[4], 1) AS gross_return,
       cell IS NULL AS absent
FROM (SELECT * FROM (SELECT DISTINCT branch FROM latest), (SELECT DISTINCT month_year FROM latest))
LEFT JOIN latest USING (branch, month_year)
