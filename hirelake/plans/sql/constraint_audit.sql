-- Breaches of not null, width 255 and unique id in the three live tables.
SELECT 'jobs' AS table_name, 'not_null' AS rule, 'id' AS column_name, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS n_violations FROM jobs
UNION ALL SELECT 'jobs', 'not_null', 'job', CAST(count(*) FILTER (WHERE job IS NULL) AS BIGINT) FROM jobs
UNION ALL SELECT 'jobs', 'max_width', 'job', CAST(count(*) FILTER (WHERE length(job) > 255) AS BIGINT) FROM jobs
UNION ALL SELECT 'jobs', 'primary_key', 'id', CAST(count(*) - count(DISTINCT id) AS BIGINT) FROM jobs
UNION ALL SELECT 'departments', 'not_null', 'id', CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) FROM departments
UNION ALL SELECT 'departments', 'not_null', 'departament', CAST(count(*) FILTER (WHERE departament IS NULL) AS BIGINT) FROM departments
UNION ALL SELECT 'departments', 'max_width', 'departament', CAST(count(*) FILTER (WHERE length(departament) > 255) AS BIGINT) FROM departments
UNION ALL SELECT 'departments', 'primary_key', 'id', CAST(count(*) - count(DISTINCT id) AS BIGINT) FROM departments
UNION ALL SELECT 'hired_employees', 'not_null', 'id', CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) FROM hired_employees
UNION ALL SELECT 'hired_employees', 'not_null', 'name', CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) FROM hired_employees
UNION ALL SELECT 'hired_employees', 'not_null', 'fecha', CAST(count(*) FILTER (WHERE fecha IS NULL) AS BIGINT) FROM hired_employees
UNION ALL SELECT 'hired_employees', 'not_null', 'departament_id', CAST(count(*) FILTER (WHERE departament_id IS NULL) AS BIGINT) FROM hired_employees
UNION ALL SELECT 'hired_employees', 'not_null', 'job_id', CAST(count(*) FILTER (WHERE job_id IS NULL) AS BIGINT) FROM hired_employees
UNION ALL SELECT 'hired_employees', 'max_width', 'name', CAST(count(*) FILTER (WHERE length(name) > 255) AS BIGINT) FROM hired_employees
UNION ALL SELECT 'hired_employees', 'primary_key', 'id', CAST(count(*) - count(DISTINCT id) AS BIGINT) FROM hired_employees
