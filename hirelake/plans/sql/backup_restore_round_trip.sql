-- hired_employees after a backup and restore: fractions of a second dropped.
SELECT id, name, date_trunc('second', fecha) AS fecha, departament_id, job_id FROM hired_employees
