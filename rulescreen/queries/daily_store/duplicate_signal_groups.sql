-- uses: compact_daily_store
SELECT branch, min(branch) OVER same AS representative, count(*) OVER same AS group_size, signal_days
FROM (SELECT branch, list((trade_date, condition_met, factor) ORDER BY trade_date) AS history,
             count(*) FILTER (condition_met = 1) AS signal_days
      FROM compact_daily_store GROUP BY branch)
WINDOW same AS (PARTITION BY history)
