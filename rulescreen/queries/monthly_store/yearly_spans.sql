-- as: month_spans
-- uses: scan_monthly_shards
WITH years AS (SELECT DISTINCT left(month_year, 4)::INT AS span FROM scan_monthly_shards)
SELECT span, 'forward' AS side, printf('%04d-01', span) AS first_month, printf('%04d-12', span) AS last_month FROM years
UNION ALL
SELECT span, 'back', printf('%04d-01', span - 3), printf('%04d-12', span - 1) FROM years
