-- The quarterly report for every calendar year.
SELECT CAST(year(h.fecha) AS INTEGER) AS year,
       d.departament,
       j.job,
       CAST(count(*) FILTER (WHERE quarter(h.fecha) = 1) AS BIGINT) AS Q1,
       CAST(count(*) FILTER (WHERE quarter(h.fecha) = 2) AS BIGINT) AS Q2,
       CAST(count(*) FILTER (WHERE quarter(h.fecha) = 3) AS BIGINT) AS Q3,
       CAST(count(*) FILTER (WHERE quarter(h.fecha) = 4) AS BIGINT) AS Q4
FROM hired_employees h
JOIN departments d ON h.departament_id = d.id
JOIN jobs j ON h.job_id = j.id
WHERE h.fecha IS NOT NULL
GROUP BY 1, d.departament, j.job
ORDER BY 1, 2, 3
