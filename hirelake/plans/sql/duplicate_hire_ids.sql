-- Ids on two or more rows, with the number of distinct rows among them.
SELECT id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (id, name, fecha, departament_id, job_id)) AS BIGINT) AS n_versions
FROM hired_employees
GROUP BY id
HAVING count(*) > 1
