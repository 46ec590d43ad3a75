-- The non-blank lines of both ticker lists, stripped but in their own case.
SELECT role, line_no, trim(ticker, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS entry
FROM (SELECT 'signal' AS role, * FROM signal_tickers UNION ALL SELECT 'traded', * FROM traded_tickers)
WHERE entry <> ''
