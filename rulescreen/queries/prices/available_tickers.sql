-- uses: ticker_entries, clean_bars
WITH tickers AS (SELECT upper(entry) AS ticker FROM ticker_entries UNION SELECT upper(ticker) FROM price_bars)
SELECT ticker,
       ticker IN (SELECT upper(entry) FROM ticker_entries WHERE role = 'signal') AS is_signal,
       ticker IN (SELECT upper(entry) FROM ticker_entries WHERE role = 'traded') AS is_traded,
       ticker IN (SELECT upper(ticker) FROM price_bars) AS has_file,
       count(trade_date) AS bars, min(trade_date) AS first_date, max(trade_date) AS last_date
FROM tickers LEFT JOIN clean_bars USING (ticker)
GROUP BY ticker
