-- as: ids
SELECT trim(branch, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS id, count(*) AS times_listed
FROM branch_list WHERE id <> '' GROUP BY id
