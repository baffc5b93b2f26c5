"""Jobs over a folder of Parquet tables, one file or folder per table name.

Each function takes a session and the folder, reads the tables it needs as
``<folder>/<table>.parquet`` and returns the job's result as a DataFrame.
Jobs that write (loads, backups, restores, exports) work in a fresh folder
under the session's work root and a fresh warehouse database, so they never
touch the input folder and several runs never collide.
"""

from __future__ import annotations

from dataclasses import asdict
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.times import parse_whole_second_text
from hirelake.operators import audit, diagnostics, history, snapshot
from hirelake.operators.cleaning import VALID
from hirelake.plans import backup, report_docs, reports
from hirelake.plans.key_index import KeyIndex
from hirelake.plans.load import (
    FAIL,
    LOAD_ORDER,
    LOAD_RESULT_SCHEMA,
    REJECT,
    LoadJournal,
    Zones,
    load_lines,
    load_tables,
    load_tables_resumable,
    merge_lines,
    repair_duplicates,
    results_frame,
    stage_lines,
    typed_rows,
)
from hirelake.plans.whole_files import load_whole_files
from hirelake.session import run_id, scratch_path
from hirelake.sources.avro import read_avro
from hirelake.sources.increments import IncrementStore, record_changes
from hirelake.sources.json_docs import read_json_document, write_json_document
from hirelake.sources.landed import parse_landed_texts
from hirelake.sources.snapshots import SnapshotStore
from hirelake.sources.warehouse import SOURCE, fresh_warehouse
from hirelake.sources.zones import read_zone
from hirelake.specs import DEPARTMENTS, HIRED_EMPLOYEES, JOBS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _star(spark: SparkSession, folder: str):
    return (
        read_table(spark, folder, "hired_employees"),
        read_table(spark, folder, "departments"),
        read_table(spark, folder, "jobs"),
    )


# Reports ---------------------------------------------------------------------


def hires_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly hires per department and job name for the default year."""
    return reports.hires_by_quarter(*_star(spark, folder))


def hires_by_job_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly hires per job name over all departments for the default year."""
    return reports.hires_by_job_quarter(*_star(spark, folder))


def departments_above_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Departments hiring above the mean per department id in the default year."""
    hires, departments, _ = _star(spark, folder)
    return reports.departments_above_mean(hires, departments)


def _as_document(spark: SparkSession, doc: DataFrame) -> DataFrame:
    path = scratch_path(spark, "reports")
    write_json_document(doc, path)
    return read_json_document(spark, path)


def hires_by_quarter_json(spark: SparkSession, folder: str) -> DataFrame:
    """The quarterly report as one JSON array, written as a document and read back."""
    return _as_document(spark, report_docs.hires_by_quarter_json(*_star(spark, folder)))


def departments_above_mean_json(spark: SparkSession, folder: str) -> DataFrame:
    """The above-mean report as one JSON array, written as a document and read back."""
    hires, departments, _ = _star(spark, folder)
    return _as_document(spark, report_docs.departments_above_mean_json(hires, departments))


def hires_by_quarter_all_years(spark: SparkSession, folder: str) -> DataFrame:
    """The quarterly report for every calendar year."""
    return reports.hires_by_quarter_all_years(*_star(spark, folder))


def departments_above_mean_all_years(spark: SparkSession, folder: str) -> DataFrame:
    """The above-mean report for every calendar year against its own mean."""
    hires, departments, _ = _star(spark, folder)
    return reports.departments_above_mean_all_years(hires, departments)


def mean_hires_per_department(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, the mean hires per department id."""
    return reports.mean_hires_per_department(read_table(spark, folder, "hired_employees"))


def hires_per_department_year(spark: SparkSession, folder: str) -> DataFrame:
    """Hires per calendar year and department id."""
    return reports.hires_per_department_year(read_table(spark, folder, "hired_employees"))


# Loads -----------------------------------------------------------------------


def _fresh_run(spark: SparkSession):
    root = scratch_path(spark, "runs")
    return fresh_warehouse(spark, f"{root}/warehouse"), Zones(f"{root}/landing"), root


# Table of raw lines that each warehouse table is loaded from.
RAW_TABLES = {"jobs": "raw_jobs", "departments": "raw_departments", "hired_employees": "raw_hired_employees"}


def _raw_sources(spark: SparkSession, folder: str, names=LOAD_ORDER) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, RAW_TABLES[n]) for n in names}


def load_hires_file(spark: SparkSession, folder: str) -> DataFrame:
    """hired_employees after loading the raw hires lines with the default (fail on bad values) policy."""
    wh, zones, _ = _fresh_run(spark)
    load_lines(spark, wh, HIRED_EMPLOYEES, read_table(spark, folder, "raw_hired_employees"), zones, FAIL)
    return wh.table("hired_employees")


def load_hires_reject_bad_values(spark: SparkSession, folder: str) -> DataFrame:
    """hired_employees after loading the raw hires lines, quarantining bad lines too."""
    wh, zones, _ = _fresh_run(spark)
    load_lines(spark, wh, HIRED_EMPLOYEES, read_table(spark, folder, "raw_hired_employees"), zones, REJECT)
    return wh.table("hired_employees")


def quarantine_hire_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The reject zone a default hires load writes, read back."""
    wh, zones, _ = _fresh_run(spark)
    load_lines(spark, wh, HIRED_EMPLOYEES, read_table(spark, folder, "raw_hired_employees"), zones, FAIL)
    return read_zone(spark, zones.rejects("hired_employees"), HIRED_EMPLOYEES.file_names)


def stage_clean_hires(spark: SparkSession, folder: str) -> DataFrame:
    """The clean zone a hires load writes (bad lines quarantined), read back."""
    wh, zones, _ = _fresh_run(spark)
    load_lines(spark, wh, HIRED_EMPLOYEES, read_table(spark, folder, "raw_hired_employees"), zones, REJECT)
    return read_zone(spark, zones.clean("hired_employees"), HIRED_EMPLOYEES.file_names)


def load_departments_file(spark: SparkSession, folder: str) -> DataFrame:
    """departments after loading the raw departments lines (fail on bad ids)."""
    wh, zones, _ = _fresh_run(spark)
    load_lines(spark, wh, DEPARTMENTS, read_table(spark, folder, "raw_departments"), zones, FAIL)
    return wh.table("departments")


def load_jobs_file(spark: SparkSession, folder: str) -> DataFrame:
    """jobs after loading the raw jobs lines (fail on bad ids)."""
    wh, zones, _ = _fresh_run(spark)
    load_lines(spark, wh, JOBS, read_table(spark, folder, "raw_jobs"), zones, FAIL)
    return wh.table("jobs")


def quarantine_department_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The reject zone of the departments load, read back."""
    wh, zones, _ = _fresh_run(spark)
    load_lines(spark, wh, DEPARTMENTS, read_table(spark, folder, "raw_departments"), zones, FAIL)
    return read_zone(spark, zones.rejects("departments"), DEPARTMENTS.file_names)


def quarantine_job_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The reject zone of the jobs load, read back."""
    wh, zones, _ = _fresh_run(spark)
    load_lines(spark, wh, JOBS, read_table(spark, folder, "raw_jobs"), zones, FAIL)
    return read_zone(spark, zones.rejects("jobs"), JOBS.file_names)


def load_hiring_files(spark: SparkSession, folder: str) -> DataFrame:
    """The load action over the three raw files: a status and counts per table."""
    wh, zones, _ = _fresh_run(spark)
    results = load_tables(spark, wh, _raw_sources(spark, folder), zones, FAIL)
    return results_frame(spark, results)


def raw_to_quarterly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load the three raw files into empty tables, quarantining bad lines, then the quarterly report."""
    wh, zones, _ = _fresh_run(spark)
    load_tables(spark, wh, _raw_sources(spark, folder), zones, REJECT)
    return reports.hires_by_quarter(wh.table("hired_employees"), wh.table("departments"), wh.table("jobs"))


def raw_to_above_mean_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw hires and departments files into empty tables, quarantining bad lines, then the above-mean report."""
    wh, zones, _ = _fresh_run(spark)
    load_tables(spark, wh, _raw_sources(spark, folder, ("departments", "hired_employees")), zones, REJECT)
    return reports.departments_above_mean(wh.table("hired_employees"), wh.table("departments"))


# Null markers of a feed in which NA and None are names of people.
FEW_MARKERS = ("NULL", "N/A")


def load_hires_with_options(spark: SparkSession, folder: str) -> DataFrame:
    """hired_employees after a load with few null markers and names cut to 255 bytes, bad lines quarantined."""
    wh, zones, _ = _fresh_run(spark)
    lines = read_table(spark, folder, "raw_hired_employees")
    load_lines(spark, wh, HIRED_EMPLOYEES, lines, zones, REJECT, markers=FEW_MARKERS, width_unit="bytes")
    return wh.table("hired_employees")


def load_multiline_hires_files(spark: SparkSession, folder: str) -> DataFrame:
    """hired_employees after loading whole landed files, refusing each file that holds a bad record."""
    wh, zones, _ = _fresh_run(spark)
    records = parse_landed_texts(read_table(spark, folder, "landed_hires_files"), HIRED_EMPLOYEES.file_names)
    load_whole_files(spark, wh, HIRED_EMPLOYEES, records, zones)
    return wh.table("hired_employees")


def merge_hires_files(spark: SparkSession, folder: str) -> DataFrame:
    """hired_employees after merging the raw hires lines into it by id."""
    wh, _, root = _live_warehouse(spark, folder, ("hired_employees",))
    merge_lines(spark, wh, HIRED_EMPLOYEES, read_table(spark, folder, "raw_hired_employees"), Zones(f"{root}/landing"))
    return wh.table("hired_employees")


def key_breaches_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """By how many rows each raw hires file breaks the primary key when the files are appended in turn."""
    wh, zones, _ = _fresh_run(spark)
    wh.replace(HIRED_EMPLOYEES, read_table(spark, folder, "hired_employees"))
    index = KeyIndex(wh, HIRED_EMPLOYEES)
    index.ensure_current()
    lines = read_table(spark, folder, "raw_hired_employees")
    batch = run_id()
    load_lines(spark, wh, HIRED_EMPLOYEES, lines, zones, REJECT, batch)
    files = lines.groupBy("src_file").agg(F.max("landed_at").alias("landed_at"))
    rows = wh.batch_with_source(HIRED_EMPLOYEES, batch).withColumnRenamed(SOURCE, "src_file").join(files, "src_file")
    breaches = index.add(rows, batch, ["landed_at", "src_file"]).drop("landed_at")
    counted = files.join(breaches, "src_file", "left").fillna(0, ["n_appended", "n_breaches"])
    return counted.select("src_file", "landed_at", "n_appended", "n_breaches")


def compact_hires_table(spark: SparkSession, folder: str) -> DataFrame:
    """hired_employees after one append for each raw hires file and a rewrite by year, with the file of each row."""
    wh, _, root = _fresh_run(spark)
    wh.replace(HIRED_EMPLOYEES, read_table(spark, folder, "hired_employees"))
    staged, _ = stage_lines(spark, HIRED_EMPLOYEES, read_table(spark, folder, "raw_hired_employees"), f"{root}/lines")
    wh.append(HIRED_EMPLOYEES, typed_rows(staged.where(F.col("status") == VALID)), apart=True)
    wh.compact(HIRED_EMPLOYEES)
    return wh.table("hired_employees").select("*", F.col("_metadata.file_path").alias("data_file"))


def repair_duplicate_hires(spark: SparkSession, folder: str) -> DataFrame:
    """hired_employees with one row per id, ids with different rows quarantined."""
    wh, _, root = _live_warehouse(spark, folder, ("hired_employees",))
    repair_duplicates(wh, HIRED_EMPLOYEES, f"{root}/quarantine")
    return wh.table("hired_employees")


# Diagnostics and audits ------------------------------------------------------


def reject_counts_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed hires file: lines read, rejected, bad and valid."""
    return diagnostics.reject_counts_by_file(read_table(spark, folder, "raw_hired_employees"), HIRED_EMPLOYEES)


def reject_reasons_by_column(spark: SparkSession, folder: str) -> DataFrame:
    """Per hires file field: lines missing it and lines where it does not convert."""
    return diagnostics.reject_reasons_by_column(read_table(spark, folder, "raw_hired_employees"), HIRED_EMPLOYEES)


def bad_value_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete hires line and field that would fail the default load."""
    return diagnostics.bad_value_report(read_table(spark, folder, "raw_hired_employees"), HIRED_EMPLOYEES)


def quarterly_count_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """How each quarter's hire count grew as files landed."""
    return diagnostics.quarterly_count_revisions(read_table(spark, folder, "raw_hired_employees"), HIRED_EMPLOYEES)


def resent_hire_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed hires files that exactly repeat an earlier landed file."""
    return diagnostics.resent_files(read_table(spark, folder, "raw_hired_employees"), HIRED_EMPLOYEES.file_names + ["overflow"])


def hire_time_lag_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed hires file: late and future-dated hire times."""
    return diagnostics.hire_time_lag_by_file(read_table(spark, folder, "raw_hired_employees"))


def duplicate_hire_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Hire ids present on more than one row of hired_employees."""
    return diagnostics.duplicate_ids(read_table(spark, folder, "hired_employees"), "id")


def orphan_hires(spark: SparkSession, folder: str) -> DataFrame:
    """Hires pointing at unknown department or job ids."""
    return diagnostics.orphan_hires(*_star(spark, folder))


def department_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Department names held by more than one id."""
    return diagnostics.name_collisions(read_table(spark, folder, "departments"), "departament", "id")


def constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Breaches of the declared rules of the three live tables."""
    return audit.constraint_audit(
        [(read_table(spark, folder, spec.name), spec) for spec in (JOBS, DEPARTMENTS, HIRED_EMPLOYEES)]
    )


def audit_hires_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The hires snapshot checked against hired_employees' rules."""
    return audit.table_rule_counts(read_table(spark, folder, "hires_snapshot"), HIRED_EMPLOYEES, snapshot=True)


# Backup, restore and export ----------------------------------------------------

SNAPSHOT_TABLES = {"jobs": "jobs_snapshot", "departments": "departments_snapshot", "hired_employees": "hires_snapshot"}


def _live_warehouse(spark: SparkSession, folder: str, tables=LOAD_ORDER):
    """A fresh warehouse whose tables are the folder's live tables, registered in place (read only)."""
    wh, _, root = _fresh_run(spark)
    for t in tables:
        wh.attach(t, f"{folder.rstrip('/')}/{t}.parquet")
    return wh, SnapshotStore(spark, f"{root}/backup"), root


def backup_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The backup action over the three live tables: a status and record count per table."""
    wh, store, _ = _live_warehouse(spark, folder)
    return backup.backup_results_frame(spark, backup.backup_tables(wh, store))


def _snapshot_of(spark: SparkSession, folder: str, table: str) -> DataFrame:
    wh, store, _ = _live_warehouse(spark, folder, (table,))
    backup.backup_tables(wh, store, (table,))
    return store.read(table)


def backup_hires_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot records a backup writes for hired_employees, read back."""
    return _snapshot_of(spark, folder, "hired_employees")


def backup_departments_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot records a backup writes for departments, read back."""
    return _snapshot_of(spark, folder, "departments")


def backup_jobs_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot records a backup writes for jobs, read back."""
    return _snapshot_of(spark, folder, "jobs")


def _given_snapshots(spark: SparkSession, folder: str, tables) -> dict[str, DataFrame]:
    return {t: read_table(spark, folder, SNAPSHOT_TABLES[t]) for t in tables}


def restore_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The restore action for jobs, departments and hired_employees from the folder's snapshot tables."""
    wh, _, _ = _live_warehouse(spark, folder)
    results = backup.restore_tables(wh, _given_snapshots(spark, folder, LOAD_ORDER), list(LOAD_ORDER))
    return backup.restore_results_frame(spark, results)


def _restored(spark: SparkSession, folder: str, table: str) -> DataFrame:
    wh, _, _ = _live_warehouse(spark, folder, (table,))
    backup.restore_tables(wh, _given_snapshots(spark, folder, (table,)), [table])
    return wh.table(table)


def restore_hires_table(spark: SparkSession, folder: str) -> DataFrame:
    """hired_employees after restoring it from the hires snapshot."""
    return _restored(spark, folder, "hired_employees")


def restore_departments_table(spark: SparkSession, folder: str) -> DataFrame:
    """departments after restoring it from its snapshot."""
    return _restored(spark, folder, "departments")


def restore_jobs_table(spark: SparkSession, folder: str) -> DataFrame:
    """jobs after restoring it from its snapshot."""
    return _restored(spark, folder, "jobs")


# Records of the logged snapshots of each table.
BACKUP_TABLES = {"jobs": "jobs_backups", "departments": "departments_backups", "hired_employees": "hires_backups"}

# The moment to which a restore from an earlier snapshot goes back by default.
RESTORE_POINT = datetime(2023, 1, 1)


def snapshot_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete snapshot of each table with its time and record count."""
    records = {t: read_table(spark, folder, name) for t, name in BACKUP_TABLES.items()}
    return history.snapshot_history(read_table(spark, folder, "backup_log"), records)


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Hires added, removed or changed from each snapshot to the next."""
    log, records = (read_table(spark, folder, t) for t in ("backup_log", "hires_backups"))
    return history.snapshot_changes(log, records, "hired_employees")


def hire_record_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each hire's record with the period it held, from the snapshots."""
    log, records = (read_table(spark, folder, t) for t in ("backup_log", "hires_backups"))
    return history.record_history(log, records, "hired_employees")


# The two moments whose quarterly reports are compared by default.
COMPARED_POINTS = (datetime(2022, 2, 1), datetime(2024, 12, 31))


def explain_report_changes(spark: SparkSession, folder: str, points: tuple[datetime, datetime] = COMPARED_POINTS) -> DataFrame:
    """Every department and job whose counts differ between the quarterly reports at two past moments."""
    log = read_table(spark, folder, "backup_log")

    def report(point: datetime) -> DataFrame:
        state = {}
        for table, name in BACKUP_TABLES.items():
            records = read_table(spark, folder, name)
            found = history.snapshot_at(log, table, point)
            state[table] = records.where(F.lit(False) if found is None else F.col("backup_id") == found)
        hires = state["hired_employees"].withColumn("fecha", parse_whole_second_text(F.col("fecha")))
        return reports.hires_by_quarter(hires, state["departments"], state["jobs"])

    return reports.report_changes(*map(report, points))


def incremental_hires_backup(spark: SparkSession, folder: str) -> DataFrame:
    """Back each complete state of hired_employees up as an increment, and read the increments back."""
    store = IncrementStore(spark, scratch_path(spark, "increments"))
    log, records = (read_table(spark, folder, t) for t in ("backup_log", "hires_backups"))
    written = {}
    for backup_id in history.complete_snapshots(log, "hired_employees"):
        written[backup_id] = store.back_up("hired_employees", records.where(F.col("backup_id") == backup_id).drop("backup_id"))
    parts = [read_avro(spark, path).select(F.lit(i).cast("bigint").alias("backup_id"), "*") for i, path in written.items()]
    empty = record_changes(None, records.limit(0).withColumn("copies", F.lit(0))).select("backup_id", "change", *records.drop("backup_id").columns, "copies")
    return reduce(DataFrame.union, parts, empty)


def restore_from_point(spark: SparkSession, folder: str, point: datetime = RESTORE_POINT) -> DataFrame:
    """hired_employees after restoring it from its latest complete snapshot up to ``point``."""
    wh, _, _ = _live_warehouse(spark, folder, ("hired_employees",))
    log, records = (read_table(spark, folder, t) for t in ("backup_log", "hires_backups"))
    backup.restore_from_point(wh, HIRED_EMPLOYEES, log, records, point)
    return wh.table("hired_employees")


def backup_restore_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Back hired_employees up and restore it straight away; what a snapshot keeps."""
    wh, store, _ = _live_warehouse(spark, folder, ("hired_employees",))
    backup.backup_tables(wh, store, ("hired_employees",))
    backup.restore_from_store(wh, store, ["hired_employees"])
    return wh.table("hired_employees")


def _unloaded(spark: SparkSession, folder: str, fmt: str) -> DataFrame:
    rows = read_table(spark, folder, "hired_employees")
    path = backup.unload(rows, scratch_path(spark, "unload"), "hired_employees", fmt)
    return read_avro(spark, path) if fmt == "avro" else spark.read.parquet(path)


def unload_hires_avro(spark: SparkSession, folder: str) -> DataFrame:
    """hired_employees exported to an Avro folder without rewrites, read back."""
    return _unloaded(spark, folder, "avro")


def unload_hires_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """hired_employees exported to a Parquet folder, read back."""
    return _unloaded(spark, folder, "parquet")


def snapshot_record_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The record schema a backup derives for each live table."""
    rows = []
    for t in LOAD_ORDER:
        rows += snapshot.record_schema_rows(read_table(spark, folder, t).schema, t)
    return spark.createDataFrame(
        rows, "table_name string, position int, field string, avro_type string, nullable boolean"
    )


def normalize_date_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The backup's date rewrite applied to the raw hires lines."""
    return snapshot.normalize_dates(read_table(spark, folder, "raw_hired_employees"))


def resume_load_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole load, which stops at the hires file's bad values, then run it again.

    The second run resumes: jobs and departments, already loaded, are skipped
    rather than appended twice, and the hires file is loaded with its bad lines
    quarantined. Returns the second run's status per table with the rows each
    table then holds.
    """
    wh, zones, root = _fresh_run(spark)
    journal = LoadJournal(spark, f"{root}/load_journal")
    sources = _raw_sources(spark, folder)
    load_tables_resumable(spark, wh, sources, zones, journal, FAIL)
    second = load_tables_resumable(spark, wh, sources, zones, journal, REJECT)
    counts = {t: wh.table(t).count() for t in LOAD_ORDER if wh.exists(t)}
    rows = [(*asdict(r).values(), counts.get(r.table_name)) for r in second]
    return spark.createDataFrame(rows, LOAD_RESULT_SCHEMA + ", n_rows bigint")
