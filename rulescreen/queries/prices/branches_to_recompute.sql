-- uses: listed_rsi_rules, price_revisions, refreshed_bars
SELECT branch,
       CASE WHEN NOT bool_or(ticker = trading_ticker) THEN 'signal'
            WHEN NOT bool_or(ticker = indicator_ticker) THEN 'traded' ELSE 'both' END AS cause,
       min(trade_date) AS recompute_from
FROM rules JOIN price_revisions ON ticker IN (indicator_ticker, trading_ticker)
WHERE ticker IN (SELECT ticker FROM refreshed_bars)
GROUP BY branch
