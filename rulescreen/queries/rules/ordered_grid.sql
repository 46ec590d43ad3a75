-- uses: ticker_entries, indicator_periods
WITH counted AS (
    SELECT role, entry, min(line_no) AS line_no FROM ticker_entries
    WHERE entry IN (SELECT upper(ticker) FROM price_bars) GROUP BY ALL
)
SELECT concat_ws('-', indicator, period, watched.entry, direction, level, 1, traded.entry) AS branch,
       indicator, period, watched.entry AS indicator_ticker, direction, level::DOUBLE AS threshold, 1 AS days,
       traded.entry AS trading_ticker,
       (row_number() OVER (ORDER BY indicator_line, watched.line_no, period, level, direction, traded.line_no))::INT
           AS grid_position
FROM indicator_periods, counted AS watched, counted AS traded, range(1, 100) AS levels(level),
     (VALUES ('<'), ('>')) AS directions(direction)
WHERE watched.role = 'signal' AND traded.role = 'traded' AND level NOT BETWEEN 30 AND 74
