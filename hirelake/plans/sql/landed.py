"""DuckDB statements for the jobs over landed lines and snapshots.

They restate the load rules in another engine: a field is missing when null
or a null marker; keys must look like ASCII decimal numbers and fit their
column once truncated; times must take one of the accepted forms and name a
real date and time. Each statement is complete on its own.
"""

from __future__ import annotations

from hirelake.specs import NULL_MARKERS

_MARKERS = ", ".join("'" + m.replace("'", "''") + "'" for m in NULL_MARKERS)
_NUMBER = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$"
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"


def _missing(col: str) -> str:
    return f"({col} IS NULL OR {col} IN ({_MARKERS}))"


def _key(col: str, sqltype: str) -> str:
    return (
        f"CASE WHEN regexp_matches({col}, '{_NUMBER}') "
        f"THEN TRY_CAST(trunc(TRY_CAST(trim({col}) AS DOUBLE)) AS {sqltype}) END"
    )


def _time(col: str) -> str:
    return f"""CASE
        WHEN regexp_matches({col}, '{_ISO}') THEN TRY_CAST(regexp_replace({col},
             '^(.{{10}})[T ](.{{8}})(\\.[0-9]{{1,6}})?[0-9]*(Z|[+-][0-9]{{2}}:[0-9]{{2}})?$', '\\1 \\2\\3') AS TIMESTAMP)
        WHEN regexp_matches({col}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST({col} AS TIMESTAMP)
        WHEN regexp_matches({col}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') THEN TRY_STRPTIME({col}, '%m/%d/%Y')
        WHEN regexp_matches({col}, '^[0-9]{{8}}$') THEN TRY_STRPTIME({col}, '%Y%m%d')
    END"""


HIRES_LINES = f"""WITH flagged AS (
    SELECT *,
        {_missing('id')} AS m_id, {_missing('name')} AS m_name, {_missing('datetime')} AS m_dt,
        {_missing('deparment_id')} AS m_dep, {_missing('job_id')} AS m_job,
        {_key('id', 'BIGINT')} AS v_id,
        {_time('datetime')} AS v_dt,
        {_key('deparment_id', 'INTEGER')} AS v_dep,
        {_key('job_id', 'INTEGER')} AS v_job
    FROM raw_hired_employees
), lines AS (
    SELECT *,
        (m_id OR m_name OR m_dt OR m_dep OR m_job) AS rejected,
        (NOT m_id AND v_id IS NULL) AS b_id,
        (NOT m_dt AND v_dt IS NULL) AS b_dt,
        (NOT m_dep AND v_dep IS NULL) AS b_dep,
        (NOT m_job AND v_job IS NULL) AS b_job,
        (overflow IS NOT NULL) AS b_over
    FROM flagged
), classified AS (
    SELECT *, (NOT rejected AND (b_id OR b_dt OR b_dep OR b_job OR b_over)) AS bad,
              (NOT rejected AND NOT (b_id OR b_dt OR b_dep OR b_job OR b_over)) AS valid
    FROM lines
)
"""


def _dim_lines(raw: str, name_col: str) -> str:
    return f"""WITH flagged AS (
    SELECT *, {_missing('id')} AS m_id, {_missing(name_col)} AS m_name, {_key('id', 'INTEGER')} AS v_id
    FROM {raw}
), classified AS (
    SELECT *, (m_id OR m_name) AS rejected,
           (NOT (m_id OR m_name) AND v_id IS NULL) AS bad,
           (NOT (m_id OR m_name) AND v_id IS NOT NULL) AS valid
    FROM flagged
)
"""


_HIRE_ROWS = "SELECT v_id AS id, substr(name, 1, 255) AS name, v_dt AS fecha, v_dep AS departament_id, v_job AS job_id FROM classified WHERE valid"

LOAD_HIRES_REJECT_BAD_VALUES = HIRES_LINES + _HIRE_ROWS

LOAD_HIRES_FILE = HIRES_LINES + _HIRE_ROWS + " AND NOT EXISTS (SELECT 1 FROM classified WHERE bad)"

QUARANTINE_HIRE_REJECTS = HIRES_LINES + """SELECT
    CASE WHEN NOT m_id THEN id END AS id, CASE WHEN NOT m_name THEN name END AS name,
    CASE WHEN NOT m_dt THEN datetime END AS datetime, CASE WHEN NOT m_dep THEN deparment_id END AS deparment_id,
    CASE WHEN NOT m_job THEN job_id END AS job_id
FROM classified WHERE rejected"""

STAGE_CLEAN_HIRES = HIRES_LINES + """SELECT CAST(v_id AS VARCHAR) AS id, name, datetime,
    CAST(v_dep AS VARCHAR) AS deparment_id, CAST(v_job AS VARCHAR) AS job_id
FROM classified WHERE valid"""

REJECT_COUNTS_BY_FILE = HIRES_LINES + """SELECT src_file, max(landed_at) AS landed_at,
    CAST(count(*) AS BIGINT) AS n_read, CAST(count(*) FILTER (WHERE rejected) AS BIGINT) AS n_rejected,
    CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS n_bad, CAST(count(*) FILTER (WHERE valid) AS BIGINT) AS n_valid
FROM classified GROUP BY src_file"""

REJECT_REASONS_BY_COLUMN = HIRES_LINES + """
SELECT 'id' AS column_name, CAST(count(*) FILTER (WHERE m_id) AS BIGINT) AS n_missing, CAST(count(*) FILTER (WHERE b_id) AS BIGINT) AS n_bad FROM classified
UNION ALL SELECT 'name', CAST(count(*) FILTER (WHERE m_name) AS BIGINT), CAST(0 AS BIGINT) FROM classified
UNION ALL SELECT 'datetime', CAST(count(*) FILTER (WHERE m_dt) AS BIGINT), CAST(count(*) FILTER (WHERE b_dt) AS BIGINT) FROM classified
UNION ALL SELECT 'deparment_id', CAST(count(*) FILTER (WHERE m_dep) AS BIGINT), CAST(count(*) FILTER (WHERE b_dep) AS BIGINT) FROM classified
UNION ALL SELECT 'job_id', CAST(count(*) FILTER (WHERE m_job) AS BIGINT), CAST(count(*) FILTER (WHERE b_job) AS BIGINT) FROM classified
UNION ALL SELECT 'overflow', CAST(0 AS BIGINT), CAST(count(*) FILTER (WHERE b_over) AS BIGINT) FROM classified"""

BAD_VALUE_REPORT = HIRES_LINES + """
SELECT src_file, line_no, 'id' AS column_name, id AS value FROM classified WHERE NOT rejected AND b_id
UNION ALL SELECT src_file, line_no, 'datetime', datetime FROM classified WHERE NOT rejected AND b_dt
UNION ALL SELECT src_file, line_no, 'deparment_id', deparment_id FROM classified WHERE NOT rejected AND b_dep
UNION ALL SELECT src_file, line_no, 'job_id', job_id FROM classified WHERE NOT rejected AND b_job
UNION ALL SELECT src_file, line_no, 'overflow', overflow FROM classified WHERE NOT rejected AND b_over"""

NORMALIZE_DATE_COLUMNS = f"""SELECT src_file, line_no, strftime(landed_at, '%Y-%m-%d %H:%M:%S') AS landed_at,
    id, name, strftime({_time('datetime')}, '%Y-%m-%d %H:%M:%S') AS datetime, deparment_id, job_id, overflow
FROM raw_hired_employees"""

LOAD_DEPARTMENTS_FILE = _dim_lines("raw_departments", "department") + """SELECT v_id AS id, substr(department, 1, 255) AS departament
FROM classified WHERE valid AND NOT EXISTS (SELECT 1 FROM classified WHERE bad)"""

LOAD_JOBS_FILE = _dim_lines("raw_jobs", "job") + """SELECT v_id AS id, substr(job, 1, 255) AS job
FROM classified WHERE valid AND NOT EXISTS (SELECT 1 FROM classified WHERE bad)"""

QUARANTINE_DEPARTMENT_REJECTS = _dim_lines("raw_departments", "department") + """SELECT
    CASE WHEN NOT m_id THEN id END AS id, CASE WHEN NOT m_name THEN department END AS department
FROM classified WHERE rejected"""

QUARANTINE_JOB_REJECTS = _dim_lines("raw_jobs", "job") + """SELECT
    CASE WHEN NOT m_id THEN id END AS id, CASE WHEN NOT m_name THEN job END AS job
FROM classified WHERE rejected"""

_LOADED_STAR = (
    HIRES_LINES.replace("WITH flagged AS", "WITH hflagged AS").replace("FROM flagged", "FROM hflagged")
    .replace("), lines AS", "), hlines AS").replace("FROM lines", "FROM hlines")
    .replace("), classified AS", "), hclassified AS").rstrip()
    + """, he AS (
    SELECT v_id AS id, substr(name, 1, 255) AS name, v_dt AS fecha, v_dep AS departament_id, v_job AS job_id
    FROM hclassified WHERE valid
), dflagged AS (
    SELECT *, """ + _missing("id") + " AS m_id, " + _missing("department") + " AS m_name, " + _key("id", "INTEGER") + """ AS v_id
    FROM raw_departments
), d AS (
    SELECT v_id AS id, substr(department, 1, 255) AS departament FROM dflagged WHERE NOT m_id AND NOT m_name AND v_id IS NOT NULL
), jflagged AS (
    SELECT *, """ + _missing("id") + " AS m_id, " + _missing("job") + " AS m_name, " + _key("id", "INTEGER") + """ AS v_id
    FROM raw_jobs
), j AS (
    SELECT v_id AS id, substr(job, 1, 255) AS job FROM jflagged WHERE NOT m_id AND NOT m_name AND v_id IS NOT NULL
)
"""
)

RAW_TO_QUARTERLY_REPORT = _LOADED_STAR + """SELECT d.departament, j.job,
    CAST(count(*) FILTER (WHERE quarter(h.fecha) = 1) AS BIGINT) AS Q1,
    CAST(count(*) FILTER (WHERE quarter(h.fecha) = 2) AS BIGINT) AS Q2,
    CAST(count(*) FILTER (WHERE quarter(h.fecha) = 3) AS BIGINT) AS Q3,
    CAST(count(*) FILTER (WHERE quarter(h.fecha) = 4) AS BIGINT) AS Q4
FROM he h JOIN d ON h.departament_id = d.id JOIN j ON h.job_id = j.id
WHERE h.fecha >= TIMESTAMP '2021-01-01 00:00:00' AND h.fecha < TIMESTAMP '2022-01-01 00:00:00'
GROUP BY d.departament, j.job ORDER BY d.departament, j.job"""

RAW_TO_ABOVE_MEAN_REPORT = _LOADED_STAR + """, per_id AS (
    SELECT departament_id, count(*) AS n FROM he
    WHERE fecha >= TIMESTAMP '2021-01-01 00:00:00' AND fecha < TIMESTAMP '2022-01-01 00:00:00'
    GROUP BY departament_id
)
SELECT CAST(d.id AS INTEGER) AS id, d.departament AS department, CAST(sum(p.n) AS BIGINT) AS hired
FROM per_id p JOIN d ON p.departament_id = d.id
GROUP BY d.id, d.departament
HAVING sum(p.n) > (SELECT avg(n) FROM per_id)
ORDER BY hired DESC, id, department"""

READ_RAW_HIRES_CSV = """SELECT src_file, line_no, NULLIF(id, '') AS id, NULLIF(name, '') AS name,
    NULLIF(datetime, '') AS datetime, NULLIF(deparment_id, '') AS deparment_id, NULLIF(job_id, '') AS job_id, overflow
FROM raw_hired_employees"""

RESENT_HIRE_FILES = """WITH files AS (
    SELECT src_file, max(landed_at) AS landed_at, count(*) AS n_lines FROM raw_hired_employees GROUP BY src_file
), pairs AS (
    SELECT c.src_file, c.landed_at, c.n_lines, o.src_file AS original_file, o.landed_at AS original_landed_at
    FROM files c JOIN files o ON c.n_lines = o.n_lines AND (o.landed_at, o.src_file) < (c.landed_at, c.src_file)
), same AS (
    SELECT p.src_file, p.original_file, count(*) AS n_matched
    FROM pairs p
    JOIN raw_hired_employees a ON a.src_file = p.src_file
    JOIN raw_hired_employees b ON b.src_file = p.original_file AND b.line_no = a.line_no
        AND a.id IS NOT DISTINCT FROM b.id AND a.name IS NOT DISTINCT FROM b.name
        AND a.datetime IS NOT DISTINCT FROM b.datetime AND a.deparment_id IS NOT DISTINCT FROM b.deparment_id
        AND a.job_id IS NOT DISTINCT FROM b.job_id AND a.overflow IS NOT DISTINCT FROM b.overflow
    GROUP BY p.src_file, p.original_file
), copies AS (
    SELECT p.*, row_number() OVER (PARTITION BY p.src_file ORDER BY p.original_landed_at, p.original_file) AS k
    FROM pairs p JOIN same s ON s.src_file = p.src_file AND s.original_file = p.original_file
    WHERE s.n_matched = p.n_lines
)
SELECT src_file, landed_at, CAST(n_lines AS BIGINT) AS n_lines, original_file, original_landed_at
FROM copies c
WHERE k = 1 AND NOT EXISTS (
    SELECT 1 FROM copies e WHERE e.src_file = c.original_file
)"""

HIRE_TIME_LAG_BY_FILE = f"""WITH timed AS (
    SELECT src_file, landed_at, {_time('datetime')} AS t FROM raw_hired_employees
)
SELECT src_file, max(landed_at) AS landed_at,
    CAST(count(t) AS BIGINT) AS n_timed,
    CAST(count(*) FILTER (WHERE t < landed_at - INTERVAL 90 DAY) AS BIGINT) AS n_late,
    CAST(count(*) FILTER (WHERE t > landed_at) AS BIGINT) AS n_future,
    CAST(max(date_diff('day', CAST(t AS DATE), CAST(landed_at AS DATE))) AS INTEGER) AS max_lag_days
FROM timed GROUP BY src_file"""

def _dim_counts(raw: str, name_col: str, table: str) -> str:
    return f"""{table}_counts AS (
    SELECT '{table}' AS table_name, count(*) AS n_read,
        count(*) FILTER (WHERE {_missing('id')} OR {_missing(name_col)}) AS n_rejected,
        count(*) FILTER (WHERE NOT ({_missing('id')} OR {_missing(name_col)}) AND ({_key('id', 'INTEGER')}) IS NULL) AS n_bad
    FROM {raw}
)"""


LOAD_HIRING_FILES = (
    HIRES_LINES.rstrip()
    + """, hired_employees_counts AS (
    SELECT 'hired_employees' AS table_name, count(*) AS n_read, count(*) FILTER (WHERE rejected) AS n_rejected,
           count(*) FILTER (WHERE bad) AS n_bad
    FROM classified
), """
    + _dim_counts("raw_jobs", "job", "jobs")
    + ", "
    + _dim_counts("raw_departments", "department", "departments")
    + """, ordered AS (
    SELECT 1 AS k, * FROM jobs_counts
    UNION ALL SELECT 2, * FROM departments_counts
    UNION ALL SELECT 3, * FROM hired_employees_counts
), runs AS (
    SELECT *, coalesce(sum(CASE WHEN n_bad > 0 THEN 1 ELSE 0 END) OVER (ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS failed_before
    FROM ordered
)
SELECT table_name,
    CASE WHEN failed_before > 0 THEN 'not_run' WHEN n_bad > 0 THEN 'failed' ELSE 'loaded' END AS status,
    CASE WHEN failed_before > 0 THEN NULL ELSE CAST(n_read AS BIGINT) END AS n_read,
    CASE WHEN failed_before > 0 THEN NULL ELSE CAST(n_rejected AS BIGINT) END AS n_rejected,
    CASE WHEN failed_before > 0 THEN NULL ELSE CAST(n_bad AS BIGINT) END AS n_bad,
    CASE WHEN failed_before > 0 THEN NULL WHEN n_bad > 0 THEN CAST(0 AS BIGINT) ELSE CAST(n_read - n_rejected AS BIGINT) END AS n_loaded
FROM runs ORDER BY k"""
)

MERGE_HIRES_FILES = HIRES_LINES + """, newest AS (
    SELECT * FROM classified WHERE valid
    QUALIFY row_number() OVER (PARTITION BY v_id ORDER BY landed_at DESC, src_file DESC, line_no DESC) = 1
)
SELECT v_id AS id, substr(name, 1, 255) AS name, v_dt AS fecha, v_dep AS departament_id, v_job AS job_id FROM newest
UNION ALL
SELECT id, name, fecha, departament_id, job_id FROM hired_employees WHERE id NOT IN (SELECT v_id FROM newest)"""

KEY_BREACHES_BY_FILE = HIRES_LINES + """, first AS (
    SELECT v_id, min((landed_at, src_file)) AS part FROM classified
    WHERE valid AND v_id NOT IN (SELECT id FROM hired_employees) GROUP BY v_id
), fresh AS (SELECT part, count(*) AS n FROM first GROUP BY part)
SELECT src_file, landed_at, CAST(count(*) FILTER (WHERE valid) AS BIGINT) AS n_appended,
    CAST(count(*) FILTER (WHERE valid) - coalesce(max(n), 0) AS BIGINT) AS n_breaches
FROM classified LEFT JOIN fresh ON part = (landed_at, src_file) GROUP BY src_file, landed_at"""

QUARTERLY_COUNT_REVISIONS = HIRES_LINES + """, counts AS (
    SELECT CAST(year(v_dt) AS INT) AS year, CAST(quarter(v_dt) AS INT) AS quarter,
           CAST(date_trunc('month', landed_at) AS DATE) AS landed_month, count(*) AS n_new
    FROM classified WHERE valid GROUP BY ALL
)
SELECT *, CAST(sum(n_new) OVER (PARTITION BY year, quarter ORDER BY landed_month) AS BIGINT) AS n_total FROM counts"""

STATEMENTS = {
    "merge_hires_files": MERGE_HIRES_FILES,
    "key_breaches_by_file": KEY_BREACHES_BY_FILE,
    "quarterly_count_revisions": QUARTERLY_COUNT_REVISIONS,
    "load_hiring_files": LOAD_HIRING_FILES,
    "resent_hire_files": RESENT_HIRE_FILES,
    "hire_time_lag_by_file": HIRE_TIME_LAG_BY_FILE,
    "read_raw_hires_csv": READ_RAW_HIRES_CSV,
    "load_staged_hires": LOAD_HIRES_REJECT_BAD_VALUES,
    "stream_load_hires": LOAD_HIRES_REJECT_BAD_VALUES,
    "load_hires_file": LOAD_HIRES_FILE,
    "load_hires_reject_bad_values": LOAD_HIRES_REJECT_BAD_VALUES,
    "quarantine_hire_rejects": QUARANTINE_HIRE_REJECTS,
    "stage_clean_hires": STAGE_CLEAN_HIRES,
    "reject_counts_by_file": REJECT_COUNTS_BY_FILE,
    "reject_reasons_by_column": REJECT_REASONS_BY_COLUMN,
    "bad_value_report": BAD_VALUE_REPORT,
    "normalize_date_columns": NORMALIZE_DATE_COLUMNS,
    "load_departments_file": LOAD_DEPARTMENTS_FILE,
    "load_jobs_file": LOAD_JOBS_FILE,
    "quarantine_department_rejects": QUARANTINE_DEPARTMENT_REJECTS,
    "quarantine_job_rejects": QUARANTINE_JOB_REJECTS,
    "raw_to_quarterly_report": RAW_TO_QUARTERLY_REPORT,
    "raw_to_above_mean_report": RAW_TO_ABOVE_MEAN_REPORT,
}
