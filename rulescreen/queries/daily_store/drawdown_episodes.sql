-- uses: equity_drawdown_curve
WITH numbered AS (
    SELECT *, count(*) FILTER (drawdown >= -1e-9) OVER by_date AS episode_no, lead(trade_date) OVER by_date AS next_date
    FROM equity_drawdown_curve WHERE drawdown IS NOT NULL WINDOW by_date AS (PARTITION BY branch ORDER BY trade_date)
), under_water AS (
    SELECT *, min(drawdown) OVER (PARTITION BY branch, episode_no) AS lowest FROM numbered WHERE drawdown < -1e-9
)
SELECT branch, min(trade_date) AS start_date, min(trade_date) FILTER (drawdown <= lowest + 1e-9) AS trough_date,
       last(next_date ORDER BY trade_date) AS recovery_date, count(*) AS days_under_water, -min(drawdown) AS depth
FROM under_water GROUP BY branch, episode_no
