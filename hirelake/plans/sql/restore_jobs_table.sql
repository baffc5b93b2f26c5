-- jobs after restoring from jobs_snapshot, or unchanged when a record breaks a rule.
WITH refused AS (
    SELECT coalesce(bool_or(id IS NULL OR job IS NULL OR length(job) > 255), false) AS r FROM jobs_snapshot
)
SELECT id, job FROM jobs_snapshot WHERE NOT (SELECT r FROM refused)
UNION ALL
SELECT id, job FROM jobs WHERE (SELECT r FROM refused)
