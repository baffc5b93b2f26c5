-- A lossless export returns the table unchanged.
SELECT id, name, fecha, departament_id, job_id FROM hired_employees
