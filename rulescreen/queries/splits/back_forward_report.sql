-- uses: standard_spans, split_winners
SELECT * EXCLUDE (span) FROM split_winners
UNION ALL
SELECT 'avg', NULL, avg(COLUMNS('^(back|forward)_')) FROM split_winners
