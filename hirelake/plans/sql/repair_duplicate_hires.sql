-- One row for each id whose rows are all equal.
SELECT DISTINCT id, name, fecha, departament_id, job_id FROM hired_employees
WHERE id IN (SELECT id FROM (SELECT DISTINCT id, name, fecha, departament_id, job_id FROM hired_employees) GROUP BY id HAVING count(*) = 1)
