-- Every complete snapshot per table with its record count.
SELECT l.table_name, l.backup_id, l.taken_at, count(r.backup_id) AS n_records
FROM backup_log l LEFT JOIN (
    SELECT 'jobs' AS t, backup_id FROM jobs_backups
    UNION ALL SELECT 'departments', backup_id FROM departments_backups
    UNION ALL SELECT 'hired_employees', backup_id FROM hires_backups
) r ON r.t = l.table_name AND r.backup_id = l.backup_id
WHERE l.finished_at IS NOT NULL GROUP BY ALL
