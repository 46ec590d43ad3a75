-- as: rules
-- uses: generate_branches
SELECT * FROM generate_branches WHERE indicator = 'rsi' AND period BETWEEN 2 AND 200
