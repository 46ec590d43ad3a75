-- uses: ticker_entries
SELECT DISTINCT lower(entry) AS symbol FROM ticker_entries
