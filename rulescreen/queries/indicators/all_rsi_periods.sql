-- as: rsi_requests
SELECT ticker, unnest(range(2, 201)) AS period FROM (SELECT DISTINCT upper(ticker) AS ticker FROM price_bars)
