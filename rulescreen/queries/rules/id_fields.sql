-- The seven fields of every well-formed id in ids.
SELECT id AS branch, parts[1] AS indicator, try_cast(parts[2] AS INT) AS period, parts[3] AS indicator_ticker,
       parts[4] AS direction, try_cast(parts[5] AS DOUBLE) AS threshold, try_cast(parts[6] AS INT) AS days,
       parts[7] AS trading_ticker
FROM (SELECT id, string_split(id, '-') AS parts FROM ids)
WHERE len(parts) = 7 AND NOT list_contains(parts, '') AND regexp_full_match(parts[2], '[0-9]{1,9}')
  AND regexp_full_match(parts[5], '[0-9]+(\.[0-9]+)?') AND regexp_full_match(parts[6], '[0-9]{1,9}') AND days >= 1
