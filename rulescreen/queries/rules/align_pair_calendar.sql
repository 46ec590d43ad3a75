-- uses: listed_ids, id_fields, clean_bars
SELECT indicator_ticker, trading_ticker, traded.trade_date,
       watched.close_price AS signal_close, traded.close_price AS traded_close,
       (traded.trade_date - lag(traded.trade_date) OVER by_date)::INT AS gap_days,
       CASE WHEN lag(traded_close) OVER by_date > 0 THEN traded_close / lag(traded_close) OVER by_date - 1
            WHEN lag(traded_close) OVER by_date = 0 AND traded_close > 0 THEN 'inf'::DOUBLE END AS traded_change
FROM (SELECT DISTINCT indicator_ticker, trading_ticker FROM id_fields)
JOIN clean_bars AS watched ON watched.ticker = indicator_ticker
JOIN clean_bars AS traded ON traded.ticker = trading_ticker AND traded.trade_date = watched.trade_date
WINDOW by_date AS (PARTITION BY indicator_ticker, trading_ticker ORDER BY traded.trade_date)
