-- Department names held by more than one distinct id.
SELECT departament, CAST(count(DISTINCT id) AS BIGINT) AS n_ids
FROM departments
GROUP BY departament
HAVING count(DISTINCT id) > 1
