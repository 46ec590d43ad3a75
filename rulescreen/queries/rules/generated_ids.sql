-- as: ids
-- uses: generate_branches
SELECT branch AS id FROM generate_branches
