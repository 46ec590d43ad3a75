-- uses: compact_daily_store
WITH numbered AS (
    SELECT *, sum(1 - condition_met) OVER by_date AS spell_no,
           lead(trade_date) OVER by_date AS next_date, lead(factor) OVER by_date AS next_factor
    FROM compact_daily_store WINDOW by_date AS (PARTITION BY branch ORDER BY trade_date)
)
SELECT branch, min(trade_date) AS entry_date, last(next_date ORDER BY trade_date) AS exit_date,
       count(*) AS signal_days, coalesce(product(next_factor), 1) AS gross_return
FROM numbered WHERE condition_met = 1 GROUP BY branch, spell_no
