-- as: rules
-- uses: listed_ids, id_fields
SELECT * REPLACE (unnest([1, 2, 3, 4, 5]) AS days) FROM id_fields WHERE indicator = 'rsi' AND period BETWEEN 2 AND 200
