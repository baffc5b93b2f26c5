-- Departments and jobs whose quarterly counts of 2021 differ between two past states of the tables.
WITH o AS (
    SELECT d.departament, j.job,
        count(*) FILTER (WHERE quarter(t) = 1) AS Q1, count(*) FILTER (WHERE quarter(t) = 2) AS Q2,
        count(*) FILTER (WHERE quarter(t) = 3) AS Q3, count(*) FILTER (WHERE quarter(t) = 4) AS Q4
    FROM (SELECT *, CASE WHEN regexp_full_match(fecha, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(fecha AS TIMESTAMP) END AS t
          FROM (SELECT * FROM hires_backups WHERE backup_id = (SELECT backup_id FROM backup_log WHERE table_name = 'hired_employees' AND finished_at IS NOT NULL AND taken_at <= TIMESTAMP '2022-02-01 00:00:00' ORDER BY taken_at DESC, backup_id DESC LIMIT 1))) h
    JOIN (SELECT * FROM departments_backups WHERE backup_id = (SELECT backup_id FROM backup_log WHERE table_name = 'departments' AND finished_at IS NOT NULL AND taken_at <= TIMESTAMP '2022-02-01 00:00:00' ORDER BY taken_at DESC, backup_id DESC LIMIT 1)) d ON h.departament_id = d.id
    JOIN (SELECT * FROM jobs_backups WHERE backup_id = (SELECT backup_id FROM backup_log WHERE table_name = 'jobs' AND finished_at IS NOT NULL AND taken_at <= TIMESTAMP '2022-02-01 00:00:00' ORDER BY taken_at DESC, backup_id DESC LIMIT 1)) j ON h.job_id = j.id
    WHERE year(t) = 2021 GROUP BY d.departament, j.job
), n AS (
    SELECT d.departament, j.job,
        count(*) FILTER (WHERE quarter(t) = 1) AS Q1, count(*) FILTER (WHERE quarter(t) = 2) AS Q2,
        count(*) FILTER (WHERE quarter(t) = 3) AS Q3, count(*) FILTER (WHERE quarter(t) = 4) AS Q4
    FROM (SELECT *, CASE WHEN regexp_full_match(fecha, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(fecha AS TIMESTAMP) END AS t
          FROM (SELECT * FROM hires_backups WHERE backup_id = (SELECT backup_id FROM backup_log WHERE table_name = 'hired_employees' AND finished_at IS NOT NULL AND taken_at <= TIMESTAMP '2024-12-31 00:00:00' ORDER BY taken_at DESC, backup_id DESC LIMIT 1))) h
    JOIN (SELECT * FROM departments_backups WHERE backup_id = (SELECT backup_id FROM backup_log WHERE table_name = 'departments' AND finished_at IS NOT NULL AND taken_at <= TIMESTAMP '2024-12-31 00:00:00' ORDER BY taken_at DESC, backup_id DESC LIMIT 1)) d ON h.departament_id = d.id
    JOIN (SELECT * FROM jobs_backups WHERE backup_id = (SELECT backup_id FROM backup_log WHERE table_name = 'jobs' AND finished_at IS NOT NULL AND taken_at <= TIMESTAMP '2024-12-31 00:00:00' ORDER BY taken_at DESC, backup_id DESC LIMIT 1)) j ON h.job_id = j.id
    WHERE year(t) = 2021 GROUP BY d.departament, j.job
)
SELECT coalesce(o.departament, n.departament) AS departament, coalesce(o.job, n.job) AS job,
    coalesce(o.Q1, 0) AS old_Q1, coalesce(o.Q2, 0) AS old_Q2, coalesce(o.Q3, 0) AS old_Q3, coalesce(o.Q4, 0) AS old_Q4,
    coalesce(n.Q1, 0) AS new_Q1, coalesce(n.Q2, 0) AS new_Q2, coalesce(n.Q3, 0) AS new_Q3, coalesce(n.Q4, 0) AS new_Q4
FROM o FULL JOIN n ON o.departament = n.departament AND o.job = n.job
WHERE (coalesce(o.Q1, 0), coalesce(o.Q2, 0), coalesce(o.Q3, 0), coalesce(o.Q4, 0))
   <> (coalesce(n.Q1, 0), coalesce(n.Q2, 0), coalesce(n.Q3, 0), coalesce(n.Q4, 0))
