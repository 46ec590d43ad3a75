SELECT branch, month_year, shard_no, nullif(cell[1], 'nan'::DOUBLE) AS cagr, cell[2] AS days_in_market,
       nullif(cell[3], 'nan'::DOUBLE) AS calmar, cell[4] AS gross_return
FROM monthly_shards
WHERE regexp_full_match(month_year, '[0-9]{4}-(0[1-9]|1[0-2])') AND month_year NOT LIKE '0000%'
  AND len(cell) = 4 AND isfinite(cell[2]) AND isfinite(cell[4])
QUALIFY row_number() OVER (PARTITION BY branch, month_year ORDER BY shard_no DESC) = 1
