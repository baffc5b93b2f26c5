-- hired_employees after restoring from hires_snapshot: the snapshot when every record passes, else the table.
WITH checked AS (
    SELECT *, (id IS NULL OR name IS NULL OR fecha IS NULL OR departament_id IS NULL OR job_id IS NULL
               OR length(name) > 255
               OR NOT regexp_matches(fecha, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
               OR TRY_CAST(fecha AS TIMESTAMP) IS NULL) AS broken
    FROM hires_snapshot
), refused AS (SELECT coalesce(bool_or(broken), false) AS r FROM checked)
SELECT CAST(id AS BIGINT) AS id, name, CAST(fecha AS TIMESTAMP) AS fecha, departament_id, job_id
FROM checked WHERE NOT (SELECT r FROM refused)
UNION ALL
SELECT id, name, fecha, departament_id, job_id FROM hired_employees WHERE (SELECT r FROM refused)
