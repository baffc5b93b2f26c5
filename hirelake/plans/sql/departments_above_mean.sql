-- Departments whose 2021 hires exceed the mean hires per department id (fact table alone).
WITH per_id AS (
    SELECT departament_id, count(*) AS n
    FROM hired_employees
    WHERE fecha >= TIMESTAMP '2021-01-01 00:00:00' AND fecha < TIMESTAMP '2022-01-01 00:00:00'
    GROUP BY departament_id
)
SELECT CAST(d.id AS INTEGER) AS id, d.departament AS department, CAST(sum(p.n) AS BIGINT) AS hired
FROM per_id p
JOIN departments d ON p.departament_id = d.id
GROUP BY d.id, d.departament
HAVING sum(p.n) > (SELECT avg(n) FROM per_id)
ORDER BY hired DESC, id, department
