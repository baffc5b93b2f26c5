-- Snapshot records of hired_employees: 32-bit keys, whole-second time text.
SELECT CAST(id AS INTEGER) AS id, name, strftime(fecha, '%Y-%m-%d %H:%M:%S') AS fecha,
       CAST(departament_id AS INTEGER) AS departament_id, CAST(job_id AS INTEGER) AS job_id
FROM hired_employees
