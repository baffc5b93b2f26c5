-- Every version of each hire's record with the period in which consecutive snapshots held it.
WITH taken AS (
    SELECT backup_id, taken_at, row_number() OVER (ORDER BY taken_at, backup_id) AS k
    FROM backup_log WHERE table_name = 'hired_employees' AND finished_at IS NOT NULL
), held AS (
    SELECT DISTINCT id, name, fecha, departament_id, job_id, k FROM hires_backups JOIN taken USING (backup_id)
), runs AS (
    SELECT id, name, fecha, departament_id, job_id, min(k) AS first, max(k) AS last
    FROM (SELECT *, k - row_number() OVER (PARTITION BY id, name, fecha, departament_id, job_id ORDER BY k) AS run FROM held)
    GROUP BY id, name, fecha, departament_id, job_id, run
)
SELECT id, name, fecha, departament_id, job_id, a.backup_id AS from_backup_id, a.taken_at AS valid_from, b.taken_at AS valid_to
FROM runs JOIN taken a ON a.k = first LEFT JOIN taken b ON b.k = last + 1
