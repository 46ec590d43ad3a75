-- uses: scan_monthly_shards
WITH trailing_years AS (
    SELECT branch, month_year, product(gross_return) OVER twelve AS gross_return,
           avg(days_in_market) OVER twelve AS days_in_market
    FROM scan_monthly_shards
    WINDOW twelve AS (PARTITION BY branch ORDER BY (month_year || '-01')::DATE RANGE INTERVAL 11 MONTH PRECEDING)
    QUALIFY count(*) OVER twelve = 12
)
SELECT *, rank() OVER (PARTITION BY month_year ORDER BY round(gross_return, 6) DESC) AS rank,
       count(*) OVER (PARTITION BY month_year) AS ranked
FROM trailing_years
