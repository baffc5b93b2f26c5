-- Snapshot records of jobs.
SELECT CAST(id AS INTEGER) AS id, job FROM jobs
