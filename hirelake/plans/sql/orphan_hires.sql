-- Department and job ids of hires that match no dimension row.
SELECT 'department' AS kind, CAST(h.departament_id AS INTEGER) AS missing_id, CAST(count(*) AS BIGINT) AS n_hires
FROM hired_employees h
WHERE NOT EXISTS (SELECT 1 FROM departments d WHERE d.id = h.departament_id)
GROUP BY h.departament_id
UNION ALL
SELECT 'job', CAST(h.job_id AS INTEGER), CAST(count(*) AS BIGINT)
FROM hired_employees h
WHERE NOT EXISTS (SELECT 1 FROM jobs j WHERE j.id = h.job_id)
GROUP BY h.job_id
