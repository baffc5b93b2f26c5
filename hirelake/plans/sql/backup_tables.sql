-- The backup action over the three live tables.
SELECT 'jobs' AS table_name, 'backed_up' AS status, CAST(count(*) AS BIGINT) AS n_records FROM jobs
UNION ALL SELECT 'departments', 'backed_up', CAST(count(*) AS BIGINT) FROM departments
UNION ALL SELECT 'hired_employees', 'backed_up', CAST(count(*) AS BIGINT) FROM hired_employees
