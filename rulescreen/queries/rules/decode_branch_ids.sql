-- uses: listed_ids, id_fields
SELECT id AS branch, times_listed, indicator IS NOT NULL AS well_formed, id_fields.* EXCLUDE (branch)
FROM ids LEFT JOIN id_fields ON id = branch
