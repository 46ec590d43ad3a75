-- uses: decode_branch_ids, equity_drawdown_curve, holding_spells
WITH totals AS (
    SELECT branch, count(*) AS days, min(trade_date) AS first_date, max(trade_date) AS last_date,
           coalesce(product(factor), 1) AS gross, count(*) FILTER (factor IS DISTINCT FROM 1) AS active
    FROM compact_daily_store SEMI JOIN decode_branch_ids USING (branch) GROUP BY branch
), months AS (
    SELECT branch, count(*) AS month_count, min(gross) AS worst_month_gross
    FROM (SELECT branch, coalesce(product(factor), 1) AS gross
          FROM compact_daily_store GROUP BY branch, date_trunc('month', trade_date))
    GROUP BY branch
), falls AS (
    SELECT branch, -100 * min(drawdown) AS max_drawdown FROM equity_drawdown_curve GROUP BY branch
), spells AS (
    SELECT branch, count(*) AS spell_count, count(*) FILTER (round(gross_return, 6) > 1) AS wins
    FROM holding_spells GROUP BY branch
)
SELECT branch, days, first_date, last_date,
       (date_diff('month', first_date, last_date) + 1 - month_count)::INT AS missing_months,
       100 * (gross - 1) AS cum_return, 100 * (pow(gross, 252 / days) - 1) AS cagr, max_drawdown,
       100 * active / days AS percent_days_in_market,
       coalesce(spell_count, 0) AS trades, coalesce(wins, 0) AS winning_trades, worst_month_gross
FROM totals JOIN months USING (branch) JOIN falls USING (branch) LEFT JOIN spells USING (branch)
