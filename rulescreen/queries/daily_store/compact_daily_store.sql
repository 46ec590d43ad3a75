SELECT branch, trade_date, run_id, (condition_met = 1)::INT AS condition_met,
       CASE WHEN isinf(trade_returns_day) THEN 1
            WHEN NOT isnan(trade_returns_day) AND trade_returns_day >= 0 THEN trade_returns_day END AS factor
FROM daily_returns
QUALIFY row_number() OVER (PARTITION BY branch, trade_date ORDER BY run_id DESC) = 1
