-- The restore action for jobs, departments and hired_employees from their snapshot tables.
WITH j AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE id IS NULL OR job IS NULL OR length(job) > 255) AS v,
           (SELECT count(*) FROM (SELECT id FROM jobs_snapshot WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS r
    FROM jobs_snapshot
), d AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE id IS NULL OR departament IS NULL OR length(departament) > 255) AS v,
           (SELECT count(*) FROM (SELECT id FROM departments_snapshot WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS r
    FROM departments_snapshot
), h AS (
    SELECT count(*) AS n,
           count(*) FILTER (WHERE id IS NULL OR name IS NULL OR fecha IS NULL OR departament_id IS NULL OR job_id IS NULL
                            OR length(name) > 255
                            OR NOT regexp_matches(fecha, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                            OR TRY_CAST(fecha AS TIMESTAMP) IS NULL) AS v,
           (SELECT count(*) FROM (SELECT id FROM hires_snapshot WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS r
    FROM hires_snapshot
)
SELECT 'jobs' AS table_name, CASE WHEN v > 0 THEN 'refused' ELSE 'restored' END AS status,
       CAST(n AS BIGINT) AS n_records, CAST(v AS BIGINT) AS n_violations, CAST(r AS BIGINT) AS n_repeated_ids FROM j
UNION ALL SELECT 'departments', CASE WHEN v > 0 THEN 'refused' ELSE 'restored' END, CAST(n AS BIGINT), CAST(v AS BIGINT), CAST(r AS BIGINT) FROM d
UNION ALL SELECT 'hired_employees', CASE WHEN v > 0 THEN 'refused' ELSE 'restored' END, CAST(n AS BIGINT), CAST(v AS BIGINT), CAST(r AS BIGINT) FROM h
