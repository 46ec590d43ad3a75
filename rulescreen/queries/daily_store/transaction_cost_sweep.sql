-- uses: compact_daily_store
WITH positions AS (
    SELECT *, lag(condition_met, 1, 0) OVER (PARTITION BY branch ORDER BY trade_date) AS held FROM compact_daily_store
)
SELECT branch, cost_bps, count(*) FILTER (condition_met <> held) AS orders,
       coalesce(product(factor), 1) AS gross_return,
       gross_return * coalesce(product(1 - cost_bps / 10000) FILTER (condition_met <> held), 1) AS after_costs,
       if(round(gross_return, 6) > 1 AND orders > 0,
          10000 * (1 - pow(gross_return, -1 / orders)), NULL) AS break_even_bps
FROM positions, unnest([0, 5, 10, 25]) AS costs(cost_bps)
GROUP BY branch, cost_bps
