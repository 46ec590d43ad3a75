-- uses: compact_daily_store
WITH months AS (
    SELECT branch, strftime(trade_date, '%Y-%m') AS month_year, count(*) AS trading_days,
           count(*) FILTER (factor IS DISTINCT FROM 1) / count(*) AS days_in_market,
           list_reduce(
               list({'equity': factor, 'peak': factor, 'fall': if(factor > 0, 0::DOUBLE, NULL)} ORDER BY trade_date)
                   FILTER (factor IS NOT NULL),
               lambda a, b: {'equity': a.equity * b.equity, 'peak': greatest(a.peak, a.equity * b.equity),
                             'fall': greatest(a.fall, 1 - a.equity * b.equity / nullif(a.peak, 0))}) AS path
    FROM compact_daily_store GROUP BY branch, month_year
)
SELECT branch, month_year, trading_days, 100 * (pow(coalesce(path.equity, 1), 252 / trading_days) - 1) AS cagr,
       days_in_market, if(path.fall = 0, 'inf'::DOUBLE, cagr / path.fall) AS calmar,
       coalesce(path.equity, 1) AS gross_return
FROM months
