-- Snapshot records of departments.
SELECT CAST(id AS INTEGER) AS id, departament FROM departments
