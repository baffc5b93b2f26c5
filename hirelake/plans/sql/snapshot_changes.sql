-- Hires that differ between each complete snapshot and the one before it.
WITH taken AS (
    SELECT backup_id, lag(backup_id) OVER (ORDER BY taken_at, backup_id) AS previous
    FROM backup_log WHERE table_name = 'hired_employees' AND finished_at IS NOT NULL
), people AS (
    SELECT backup_id, id, list_sort(list(DISTINCT (name, fecha, departament_id, job_id))) AS versions
    FROM hires_backups GROUP BY ALL
), newer AS (
    SELECT t.backup_id AS b, id, versions FROM taken t JOIN people p ON p.backup_id = t.backup_id WHERE previous IS NOT NULL
), older AS (
    SELECT t.backup_id AS b, id, versions FROM taken t JOIN people p ON p.backup_id = t.previous
)
SELECT coalesce(n.b, o.b) AS backup_id, coalesce(n.id, o.id) AS id,
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM newer n FULL JOIN older o ON n.b = o.b AND n.id = o.id
WHERE n.id IS NULL OR o.id IS NULL OR n.versions <> o.versions
