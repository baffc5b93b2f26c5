-- Records that came or went between each complete snapshot of hired_employees and the one before it.
WITH taken AS (
    SELECT backup_id, lead(backup_id) OVER (ORDER BY taken_at, backup_id) AS following
    FROM backup_log WHERE table_name = 'hired_employees' AND finished_at IS NOT NULL
), sides AS (
    SELECT backup_id AS b, 1 AS n, h.* EXCLUDE backup_id FROM hires_backups h JOIN taken USING (backup_id)
    UNION ALL
    SELECT following, -1, h.* EXCLUDE backup_id FROM hires_backups h JOIN taken USING (backup_id) WHERE following IS NOT NULL
)
SELECT b AS backup_id, CASE WHEN sum(n) > 0 THEN 'added' ELSE 'removed' END AS change,
       id, name, fecha, departament_id, job_id, CAST(abs(sum(n)) AS BIGINT) AS copies
FROM sides GROUP BY b, id, name, fecha, departament_id, job_id HAVING sum(n) <> 0
