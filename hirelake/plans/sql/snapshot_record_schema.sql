-- The record schema of each live table's snapshot: integers as int, everything else here as string.
SELECT table_name,
       CAST(ordinal_position AS INTEGER) AS position,
       column_name AS field,
       CASE
           WHEN lower(column_name) LIKE '%fecha%' OR lower(column_name) LIKE '%date%' OR data_type LIKE 'TIMESTAMP%' OR data_type = 'DATE' THEN 'string'
           WHEN data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT') THEN 'int'
           WHEN data_type IN ('FLOAT', 'DOUBLE') THEN 'float'
           WHEN data_type = 'BOOLEAN' THEN 'boolean'
           ELSE 'string'
       END AS avro_type,
       true AS nullable
FROM information_schema.columns
WHERE table_name IN ('jobs', 'departments', 'hired_employees')
ORDER BY CASE table_name WHEN 'jobs' THEN 1 WHEN 'departments' THEN 2 ELSE 3 END, ordinal_position
