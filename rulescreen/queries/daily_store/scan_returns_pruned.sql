-- uses: listed_ids
SELECT *, if(trade_date < DATE '2023-12-01', 'back', 'forward') AS side
FROM daily_returns
WHERE trade_date BETWEEN DATE '2023-12-01' - 90 AND DATE '2023-12-01' + 30 AND branch IN (SELECT id FROM ids)
