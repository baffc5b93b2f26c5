-- The hires snapshot against hired_employees' rules.
SELECT 'not_null' AS rule, 'id' AS column_name, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS n_violations FROM hires_snapshot
UNION ALL SELECT 'not_null', 'name', CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) FROM hires_snapshot
UNION ALL SELECT 'not_null', 'fecha', CAST(count(*) FILTER (WHERE fecha IS NULL) AS BIGINT) FROM hires_snapshot
UNION ALL SELECT 'not_null', 'departament_id', CAST(count(*) FILTER (WHERE departament_id IS NULL) AS BIGINT) FROM hires_snapshot
UNION ALL SELECT 'not_null', 'job_id', CAST(count(*) FILTER (WHERE job_id IS NULL) AS BIGINT) FROM hires_snapshot
UNION ALL SELECT 'max_width', 'name', CAST(count(*) FILTER (WHERE length(name) > 255) AS BIGINT) FROM hires_snapshot
UNION ALL SELECT 'bad_value', 'fecha', CAST(count(*) FILTER (WHERE fecha IS NOT NULL AND NOT (
        regexp_matches(fecha, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
        AND TRY_CAST(fecha AS TIMESTAMP) IS NOT NULL)) AS BIGINT) FROM hires_snapshot
UNION ALL SELECT 'primary_key', 'id', CAST(count(id) - count(DISTINCT id) AS BIGINT) FROM hires_snapshot
