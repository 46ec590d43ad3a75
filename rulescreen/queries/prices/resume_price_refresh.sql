-- uses: refreshed_bars
WITH logged AS (SELECT symbol FROM stale_symbols WHERE upper(symbol) IN (SELECT ticker FROM refreshed_bars))
SELECT symbol, '2024-06-28 18:00:00' AS updated, true AS refreshed FROM logged
UNION ALL
SELECT lower(symbol), max(updated), false FROM refresh_ledger
WHERE lower(symbol) NOT IN (SELECT symbol FROM logged) GROUP BY lower(symbol)
