-- hired_employees after restoring its latest complete snapshot up to 2023, if every record of it passes.
WITH chosen AS (
    SELECT * FROM hires_backups WHERE backup_id = (
        SELECT backup_id FROM backup_log
        WHERE table_name = 'hired_employees' AND finished_at IS NOT NULL AND taken_at <= TIMESTAMP '2023-01-01 00:00:00'
        ORDER BY taken_at DESC, backup_id DESC LIMIT 1)
), refused AS (
    SELECT count(*) FILTER (WHERE length(name) > 255 OR TRY_CAST(fecha AS TIMESTAMP) IS NULL
        OR NOT regexp_full_match(fecha, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        OR TRY_CAST(departament_id AS INT) IS NULL OR TRY_CAST(job_id AS INT) IS NULL) > 0
        OR NOT EXISTS (SELECT 1 FROM backup_log WHERE table_name = 'hired_employees' AND finished_at IS NOT NULL
                       AND taken_at <= TIMESTAMP '2023-01-01 00:00:00') AS r
    FROM chosen
)
SELECT id, name, TRY_CAST(fecha AS TIMESTAMP) AS fecha, TRY_CAST(departament_id AS INT) AS departament_id, TRY_CAST(job_id AS INT) AS job_id
FROM chosen WHERE NOT (SELECT r FROM refused)
UNION ALL
SELECT id, name, fecha, departament_id, job_id FROM hired_employees WHERE (SELECT r FROM refused)
