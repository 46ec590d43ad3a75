-- as: rsi_requests
-- uses: indicator_periods
SELECT DISTINCT upper(ticker) AS ticker, period
FROM price_bars, indicator_periods WHERE indicator = 'rsi' AND period BETWEEN 2 AND 200
