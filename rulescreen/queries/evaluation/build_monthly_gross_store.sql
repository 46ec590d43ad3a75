-- uses: evaluate_branches
SELECT branch, strftime(trade_date, '%Y-%m') AS month_year,
       nullif(coalesce(product(trade_returns_day), 1), 'nan'::DOUBLE) AS gross_return
FROM evaluate_branches GROUP BY ALL
