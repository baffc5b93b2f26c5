-- Each year's departments above that year's mean hires per department id.
WITH per_id AS (
    SELECT CAST(year(fecha) AS INTEGER) AS year, departament_id, count(*) AS n
    FROM hired_employees
    WHERE fecha IS NOT NULL
    GROUP BY 1, 2
), means AS (
    SELECT year, avg(n) AS mean FROM per_id GROUP BY year
)
SELECT p.year, CAST(d.id AS INTEGER) AS id, d.departament AS department, CAST(sum(p.n) AS BIGINT) AS hired
FROM per_id p
JOIN departments d ON p.departament_id = d.id
JOIN means m ON m.year = p.year
GROUP BY p.year, d.id, d.departament, m.mean
HAVING sum(p.n) > m.mean
ORDER BY 1, hired DESC, id, department
