-- as: rules
-- uses: listed_ids, id_fields
SELECT * FROM id_fields WHERE indicator = 'rsi' AND period BETWEEN 2 AND 200
