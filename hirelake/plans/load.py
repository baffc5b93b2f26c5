"""Loading landed lines into warehouse tables.

For one table the load:

1. creates the declared table if it does not exist;
2. classifies every line once (rejected, bad or valid) and writes the result,
   with the typed values, to a staging folder partitioned by status; the
   line counts are observed on that same write, so no extra pass is needed;
3. replaces the reject zone with the rejected lines (and, under
   ``on_bad_value="reject"``, the bad ones too), original text kept and
   missing fields null;
4. stops with status ``failed`` if bad lines remain under the default
   ``on_bad_value="fail"``, before anything is appended;
5. replaces the clean zone with the valid lines (keys as plain integers) and
   appends their typed rows to the table.

Staging once means the landed text is parsed once however many outputs
follow, and a lost executor recomputes from the staged files rather than from
the raw input. The staging folder is the job's own and is removed when the
table's load ends.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirelake.llm.tables import staged as set_aside
from hirelake.operators.cleaning import (
    BAD,
    REJECTED,
    VALID,
    classify_lines,
    clean_columns,
    quarantine_columns,
)
from hirelake.session import run_id, work_root
from hirelake.sources.files import path_exists, remove_own_folder
from hirelake.sources.landed import read_landed
from hirelake.sources.warehouse import SOURCE, Warehouse
from hirelake.sources.zones import read_zone, write_zone
from hirelake.specs import NULL_MARKERS, PRESETS, TableSpec

LOADED = "loaded"
FAILED = "failed"
NOT_RUN = "not_run"
SKIPPED = "skipped"

FAIL = "fail"
REJECT = "reject"

LOAD_RESULT_SCHEMA = (
    "table_name string, status string, n_read bigint, n_rejected bigint, n_bad bigint, n_loaded bigint"
)

# File name patterns of each table's landed files inside the landing folder.
LANDED_FILES = {
    "jobs": "jobs*.csv",
    "departments": "departments*.csv",
    "hired_employees": "hired_employees*.csv",
}

# Order in which the load action visits the tables: dimensions before facts.
LOAD_ORDER = ("jobs", "departments", "hired_employees")


@dataclass
class LoadResult:
    """What one table's load did."""

    table_name: str
    status: str
    n_read: int | None = None
    n_rejected: int | None = None
    n_bad: int | None = None
    n_loaded: int | None = None


class Zones:
    """Clean and reject zones of a landing area: ``<root>/clean/<table>``, ``<root>/rejects/<table>``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def clean(self, table: str) -> str:
        return f"{self.root}/clean/{table}"

    def rejects(self, table: str) -> str:
        return f"{self.root}/rejects/{table}"

    def files(self, table: str) -> str:
        """Line counts of each file of a load that takes files whole or not at all."""
        return f"{self.root}/files/{table}"


def results_frame(spark: SparkSession, results: Sequence[LoadResult]) -> DataFrame:
    """Load results as a DataFrame, one row per table in visiting order."""
    return spark.createDataFrame([tuple(asdict(r).values()) for r in results], LOAD_RESULT_SCHEMA)


def stage_lines(
    spark: SparkSession,
    spec: TableSpec,
    lines: DataFrame,
    stage_path: str,
    markers: Sequence[str] = NULL_MARKERS,
    width_unit: str = "chars",
) -> tuple[DataFrame, dict]:
    """Classify ``lines`` and write them to ``stage_path`` partitioned by status.

    Returns the staged lines and the observed counts ``n_read``, ``n_rejected``, ``n_bad``.
    """
    classified = classify_lines(lines, spec, markers, width_unit)
    obs = Observation(f"load_{spec.name}_{run_id()}")
    status = F.col("status")
    classified.observe(
        obs,
        F.count(F.lit(1)).alias("n_read"),
        F.count_if(status == REJECTED).alias("n_rejected"),
        F.count_if(status == BAD).alias("n_bad"),
    ).write.partitionBy("status").parquet(stage_path)
    counts = {k: int(v) for k, v in obs.get.items()}
    schema = StructType([f for f in classified.schema.fields])
    staged = spark.read.schema(schema).parquet(stage_path)
    return staged, counts


def typed_rows(valid: DataFrame) -> DataFrame:
    """Table rows of valid staged lines, with the landed file they came from where it is known."""
    source = [F.col("src_file").alias(SOURCE)] if "src_file" in valid.columns else []
    return valid.select("typed.*", *source)


def load_lines(
    spark: SparkSession,
    warehouse: Warehouse,
    spec: TableSpec,
    lines: DataFrame,
    zones: Zones,
    on_bad_value: str = FAIL,
    batch: str | None = None,
    markers: Sequence[str] = NULL_MARKERS,
    width_unit: str = "chars",
    file_counts: str | None = None,
) -> LoadResult:
    """Load one table's landed lines (its file columns as text, ``overflow`` optional).

    ``batch`` names the table batch the rows are appended as; loading the same
    batch again replaces it rather than appending twice. A field is missing when
    it is null or one of ``markers``. Text is cut to its column's width, counted
    in ``chars`` or, as some warehouses do, in UTF-8 ``bytes``. ``file_counts`` is
    a folder for the line counts of each ``src_file``, written once the rows are appended.
    """
    if on_bad_value not in (FAIL, REJECT):
        raise ValueError(f"on_bad_value must be {FAIL!r} or {REJECT!r}")
    warehouse.create_if_absent(spec)
    stage = f"{work_root(spark)}/hirelake/staging/{spec.name}-{run_id()}"
    try:
        staged, counts = stage_lines(spark, spec, lines, stage, markers, width_unit)
        status = F.col("status")
        quarantined = [REJECTED, BAD] if on_bad_value == REJECT else [REJECTED]
        write_zone(staged.where(status.isin(quarantined)).select(quarantine_columns(spec, markers)), zones.rejects(spec.name))
        n_read, n_rejected, n_bad = counts["n_read"], counts["n_rejected"], counts["n_bad"]
        valid = staged.where(status == VALID)
        write_zone(valid.select(clean_columns(spec)), zones.clean(spec.name))
        if n_bad and on_bad_value == FAIL:
            return LoadResult(spec.name, FAILED, n_read, n_rejected, n_bad, 0)
        batch = warehouse.append(spec, typed_rows(valid), batch)
        if file_counts:
            staged.groupBy("src_file").agg(
                F.count(F.lit(1)).alias("n_read"),
                F.count_if(status != VALID).alias("n_quarantined"),
                F.count_if(status == VALID).alias("n_appended"),
            ).withColumn("batch", F.lit(batch)).write.mode("overwrite").parquet(file_counts)
        return LoadResult(spec.name, LOADED, n_read, n_rejected, n_bad, n_read - n_rejected - n_bad)
    finally:
        remove_own_folder(spark, stage)


def merge_lines(spark: SparkSession, warehouse: Warehouse, spec: TableSpec, lines: DataFrame, zones: Zones) -> LoadResult:
    """Merge landed lines into a table by key, so that a re-sent or corrected line replaces its row.

    ``lines`` also names each line's ``landed_at``, ``src_file`` and ``line_no``.
    The newest valid line of a key gives its one row, in place of all rows that
    the table held under it. Other rows stay as they are. Incomplete and bad lines
    are quarantined. The table switches to the merged rows once they are complete.
    """
    warehouse.create_if_absent(spec)
    stage = f"{work_root(spark)}/hirelake/staging/{spec.name}-{run_id()}"
    try:
        staged, counts = stage_lines(spark, spec, lines, stage)
        invalid = staged.where(F.col("status") != VALID)
        write_zone(invalid.select(quarantine_columns(spec)), zones.rejects(spec.name))
        newest = (
            staged.where(F.col("status") == VALID)
            .groupBy(F.col(f"typed.{spec.key}").alias("_key"))
            .agg(F.max(F.struct("landed_at", "src_file", "line_no", "typed")).alias("line"))
        )
        others = warehouse.with_source(spec).join(newest, F.col(spec.key) == F.col("_key"), "left_anti")
        merged = newest.select("line.typed.*", F.col("line.src_file").alias(SOURCE))
        warehouse.replace(spec, others.select(*spec.names, SOURCE).union(merged))
        n_read, n_rejected, n_bad = counts["n_read"], counts["n_rejected"], counts["n_bad"]
        return LoadResult(spec.name, LOADED, n_read, n_rejected, n_bad, n_read - n_rejected - n_bad)
    finally:
        remove_own_folder(spark, stage)


# Repeated keys, at most, that are sent to every task of a repair.
FEW_KEYS = 2_000_000


def repair_duplicates(warehouse: Warehouse, spec: TableSpec, quarantine: str) -> None:
    """Give a table its primary key back after loads that ran twice.

    Equal rows of a key become one. A key with different rows can't be decided
    from the table, so all its rows go to a new Parquet folder ``quarantine``,
    which is written before the table changes. Only keys are shuffled to find the
    repeated ones; rows whose key is unique are copied as they are.
    """
    rows = warehouse.table(spec.name)
    whole = F.struct(*spec.names)
    keys = rows.groupBy(F.col(spec.key).alias("_key")).agg(F.count(F.lit(1)).alias("n"))
    repeated = set_aside(keys.where("n > 1").select("_key"), "repeated-keys")
    if repeated.count() <= FEW_KEYS:
        repeated = F.broadcast(repeated)
    same = F.col(spec.key).eqNullSafe(F.col("_key"))
    several = set_aside(rows.join(repeated, same, "left_semi"), "repeated-rows")
    per_key = several.groupBy(F.col(spec.key).alias("_key")).agg(F.min(whole).alias("low"), F.max(whole).alias("high"))
    several.join(per_key.where("low <> high"), same, "left_semi").write.parquet(quarantine)
    unique = rows.join(repeated, same, "left_anti").select(*spec.names)
    warehouse.replace(spec, unique.union(per_key.where("low = high").select("low.*")))


def load_tables(
    spark: SparkSession,
    warehouse: Warehouse,
    sources: Mapping[str, DataFrame],
    zones: Zones,
    on_bad_value: str | Mapping[str, str] = FAIL,
    order: Sequence[str] = LOAD_ORDER,
    specs: Mapping[str, TableSpec] = PRESETS,
) -> list[LoadResult]:
    """Load each table of ``order`` that has a source, in turn; stop after the first failure.

    Tables after a failure get status ``not_run``; tables loaded before it stay loaded.
    """
    results: list[LoadResult] = []
    failed = False
    for name in order:
        if name not in sources:
            continue
        if failed:
            results.append(LoadResult(name, NOT_RUN))
            continue
        policy = on_bad_value if isinstance(on_bad_value, str) else on_bad_value.get(name, FAIL)
        result = load_lines(spark, warehouse, specs[name], sources[name], zones, policy)
        results.append(result)
        failed = result.status == FAILED
    return results


def landed_sources(
    spark: SparkSession, landing: str, patterns: Mapping[str, str] = LANDED_FILES
) -> dict[str, DataFrame]:
    """Lines of each table's landed files found in ``landing`` (tables without files are left out)."""
    out = {}
    for table, pattern in patterns.items():
        path = f"{landing.rstrip('/')}/{pattern}"
        if path_exists(spark, path):
            out[table] = read_landed(spark, path, PRESETS[table].file_names, with_line_numbers=False)
    return out


def load_landing(
    spark: SparkSession,
    warehouse: Warehouse,
    landing: str,
    zones: Zones,
    on_bad_value: str = FAIL,
) -> list[LoadResult]:
    """The load action: every table's landed files, dimensions first; nothing when the landing is missing."""
    if not path_exists(spark, landing):
        return [LoadResult(name, NOT_RUN) for name in LOAD_ORDER]
    return load_tables(spark, warehouse, landed_sources(spark, landing), zones, on_bad_value)


def load_staged(spark: SparkSession, warehouse: Warehouse, spec: TableSpec, zone_path: str) -> LoadResult:
    """Append a clean zone staged by an earlier run, binding fields by position.

    Each file's header is skipped and its names ignored. Lines that no longer
    convert make the load fail before anything is appended.
    """
    warehouse.create_if_absent(spec)
    classified = classify_lines(read_zone(spark, zone_path, spec.file_names), spec)
    stage = f"{work_root(spark)}/hirelake/staging/{spec.name}-{run_id()}"
    obs = Observation(f"staged_{spec.name}_{run_id()}")
    status = F.col("status")
    classified.observe(
        obs,
        F.count(F.lit(1)).alias("n_read"),
        F.count_if(status == REJECTED).alias("n_rejected"),
        F.count_if(status == BAD).alias("n_bad"),
    ).write.partitionBy("status").parquet(stage)
    try:
        counts = {k: int(v) for k, v in obs.get.items()}
        if counts["n_rejected"] or counts["n_bad"]:
            return LoadResult(spec.name, FAILED, counts["n_read"], counts["n_rejected"], counts["n_bad"], 0)
        staged = spark.read.schema(classified.schema).parquet(stage)
        warehouse.append(spec, staged.where(status == VALID).select("typed.*"))
        return LoadResult(spec.name, LOADED, counts["n_read"], 0, 0, counts["n_read"])
    finally:
        remove_own_folder(spark, stage)


# Resuming a load that stopped part way ---------------------------------------

BATCH_SCHEMA = "table_name string, run_no int, batch string, finished boolean"
FILES_SCHEMA = "src_file string, n_read bigint, n_quarantined bigint, n_appended bigint, batch string"


class LoadJournal:
    """Which landed files each load took, kept as small Parquet folders.

    A table load records its batch before it appends, then the counts of each
    file, then that the batch is finished. Only files of finished batches count
    as taken. A load that stopped in between is done again under its batch name,
    which replaces the rows that it may have appended instead of adding them twice.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _batches(self) -> DataFrame:
        path = f"{self.path}/batches"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], BATCH_SCHEMA)
        return self.spark.read.schema(BATCH_SCHEMA).parquet(path)

    def record(self, table: str, run_no: int, batch: str, finished: bool) -> None:
        """Note that a batch of ``table`` starts or is finished."""
        row = self.spark.createDataFrame([(table, run_no, batch, finished)], BATCH_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(f"{self.path}/batches")

    def next_run(self) -> int:
        """The number of a new run, from 1."""
        return (self._batches().agg(F.max("run_no")).first()[0] or 0) + 1

    def unfinished(self, table: str) -> str | None:
        """The batch of a load of ``table`` that started but never finished."""
        per_batch = self._batches().where(F.col("table_name") == table).groupBy("batch").agg(F.bool_or("finished").alias("done"))
        return per_batch.where("NOT done").agg(F.max("batch")).first()[0]

    def files_path(self, batch: str) -> str:
        """Where the file counts of a batch are kept."""
        return f"{self.path}/files/{batch}"

    def history(self) -> DataFrame:
        """``run_no, table_name, src_file, n_read, n_quarantined, n_appended`` for each file taken."""
        root = f"{self.path}/files"
        files = self.spark.createDataFrame([], FILES_SCHEMA)
        if path_exists(self.spark, root):
            files = self.spark.read.schema(FILES_SCHEMA).option("recursiveFileLookup", "true").parquet(root)
        return (
            files.join(self._batches().where("finished"), "batch")
            .select("run_no", "table_name", "src_file", "n_read", "n_quarantined", "n_appended")
        )


def load_tables_resumable(
    spark: SparkSession,
    warehouse: Warehouse,
    sources: Mapping[str, DataFrame],
    zones: Zones,
    journal: LoadJournal,
    on_bad_value: str | Mapping[str, str] = FAIL,
    order: Sequence[str] = LOAD_ORDER,
    skip_loaded: bool = True,
    markers: Sequence[str] = NULL_MARKERS,
    width_unit: str = "chars",
) -> list[LoadResult]:
    """Like :func:`load_tables`, journaling each file; with ``skip_loaded`` only files not taken yet are loaded.

    Files are told apart by ``src_file``; lines without that column count as one
    file named like their table. A table without new files gets status
    ``skipped``. A load that started but never finished lands exactly once.
    """
    run_no = journal.next_run()
    results: list[LoadResult] = []
    failed = False
    for name in order:
        if name not in sources:
            continue
        lines = sources[name]
        if "src_file" not in lines.columns:
            lines = lines.withColumn("src_file", F.lit(name))
        if skip_loaded:
            taken = journal.history().where(F.col("table_name") == name).select("src_file")
            lines = lines.join(taken, "src_file", "left_anti")
            if lines.isEmpty():
                warehouse.create_if_absent(PRESETS[name])
                results.append(LoadResult(name, SKIPPED))
                continue
        if failed:
            results.append(LoadResult(name, NOT_RUN))
            continue
        batch = journal.unfinished(name) or run_id()
        journal.record(name, run_no, batch, finished=False)
        policy = on_bad_value if isinstance(on_bad_value, str) else on_bad_value.get(name, FAIL)
        result = load_lines(
            spark, warehouse, PRESETS[name], lines, zones, policy, batch, markers, width_unit, journal.files_path(batch)
        )
        failed = result.status == FAILED
        if not failed:
            journal.record(name, run_no, batch, finished=True)
        results.append(result)
    return results
