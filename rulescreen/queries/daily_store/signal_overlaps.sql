-- uses: compact_daily_store, stored_ids, id_fields
-- Every ordered pair of branches that trade one ticker and ever fire on the same day.
WITH fired AS (
    SELECT branch, indicator_ticker, trading_ticker, trade_date, count(*) OVER (PARTITION BY branch) AS size
    FROM compact_daily_store JOIN id_fields USING (branch) WHERE condition_met = 1
)
SELECT a.branch, b.branch AS other, a.indicator_ticker = b.indicator_ticker AS same_signal,
       count(*) AS both_days, a.size + b.size - count(*) AS either_days
FROM fired AS a JOIN fired AS b USING (trading_ticker, trade_date)
GROUP BY a.branch, b.branch, same_signal, a.size, b.size
