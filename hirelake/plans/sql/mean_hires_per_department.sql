-- Per year: distinct department ids with hires, hires, and their ratio.
SELECT CAST(year(fecha) AS INTEGER) AS year,
       CAST(count(DISTINCT departament_id) AS BIGINT) AS n_department_ids,
       CAST(count(*) AS BIGINT) AS n_hires,
       CAST(count(*) AS DOUBLE) / count(DISTINCT departament_id) AS mean_hires
FROM hired_employees
WHERE fecha IS NOT NULL
GROUP BY 1
