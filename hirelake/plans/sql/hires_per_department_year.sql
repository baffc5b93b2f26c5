-- Fact rows per calendar year and department id.
SELECT CAST(year(fecha) AS INTEGER) AS year, departament_id, CAST(count(*) AS BIGINT) AS hires
FROM hired_employees
WHERE fecha IS NOT NULL
GROUP BY 1, 2
