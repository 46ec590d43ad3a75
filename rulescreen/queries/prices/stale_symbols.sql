-- uses: ticker_entries
WITH readable AS (
    SELECT lower(symbol) AS symbol, updated FROM refresh_ledger
    WHERE strftime(try_strptime(updated, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = updated
      AND regexp_matches(updated, '^[0-9]{4}') AND updated NOT LIKE '0000%'
)
SELECT symbol, max(updated) AS last_updated
FROM (SELECT lower(entry) AS symbol FROM ticker_entries) LEFT JOIN readable USING (symbol)
GROUP BY symbol
HAVING coalesce(last_updated < '2024-06-28 16:00:00', true)
