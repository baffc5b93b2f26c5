-- Hires of 2021 per department name and job name, counted per quarter.
SELECT d.departament,
       j.job,
       CAST(count(*) FILTER (WHERE quarter(h.fecha) = 1) AS BIGINT) AS Q1,
       CAST(count(*) FILTER (WHERE quarter(h.fecha) = 2) AS BIGINT) AS Q2,
       CAST(count(*) FILTER (WHERE quarter(h.fecha) = 3) AS BIGINT) AS Q3,
       CAST(count(*) FILTER (WHERE quarter(h.fecha) = 4) AS BIGINT) AS Q4
FROM hired_employees h
JOIN departments d ON h.departament_id = d.id
JOIN jobs j ON h.job_id = j.id
WHERE h.fecha >= TIMESTAMP '2021-01-01 00:00:00' AND h.fecha < TIMESTAMP '2022-01-01 00:00:00'
GROUP BY d.departament, j.job
ORDER BY d.departament, j.job
