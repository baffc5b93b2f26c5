-- departments after restoring from departments_snapshot, or unchanged when a record breaks a rule.
WITH refused AS (
    SELECT coalesce(bool_or(id IS NULL OR departament IS NULL OR length(departament) > 255), false) AS r
    FROM departments_snapshot
)
SELECT id, departament FROM departments_snapshot WHERE NOT (SELECT r FROM refused)
UNION ALL
SELECT id, departament FROM departments WHERE (SELECT r FROM refused)
