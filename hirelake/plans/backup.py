"""Backup, restore and lossless export of warehouse tables.

* **Backup** snapshots each existing table: one pass that rewrites dates,
  narrows integers and writes Avro records into a new snapshot folder. The
  record count is observed on that write. A missing table is skipped.
* **Restore** replaces each listed table from its latest snapshot. The
  snapshot is checked first (null fields, over-long text, unreadable times);
  only a clean snapshot is written as a new table version and swapped in, so
  a missing, refused or unreadable snapshot leaves the table as it was.
  Repeated ids are reported, never refused.
* **Unload** exports a table without any rewrite, to Avro or Parquet.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hirelake.operators.audit import PRIMARY_KEY, restore_check, snapshot_rows, table_rule_counts
from hirelake.operators.history import snapshot_at
from hirelake.operators.snapshot import DATE_HINTS, reader_schema, snapshot_records
from hirelake.session import run_id
from hirelake.sources.avro import read_avro, write_avro
from hirelake.sources.snapshots import SnapshotStore
from hirelake.sources.warehouse import Warehouse
from hirelake.specs import PRESETS, TableSpec

BACKED_UP = "backed_up"
SKIPPED = "skipped"
RESTORED = "restored"
REFUSED = "refused"
MISSING = "missing"
UNKNOWN = "unknown"

# Tables the backup action visits, in order.
BACKUP_ORDER = ("jobs", "departments", "hired_employees")

BACKUP_RESULT_SCHEMA = "table_name string, status string, n_records bigint"
RESTORE_RESULT_SCHEMA = (
    "table_name string, status string, n_records bigint, n_violations bigint, n_repeated_ids bigint"
)


@dataclass
class BackupResult:
    table_name: str
    status: str
    n_records: int | None = None


@dataclass
class RestoreResult:
    table_name: str
    status: str
    n_records: int | None = None
    n_violations: int | None = None
    n_repeated_ids: int | None = None


def backup_table(store: SnapshotStore, table: str, rows: DataFrame, hints: Sequence[str] = DATE_HINTS) -> BackupResult:
    """Write a snapshot of ``rows`` for ``table``; raises, keeping the previous snapshot, on unfit values."""
    records, schema = snapshot_records(rows, table, hints)
    obs = Observation(f"backup_{table}_{run_id()}")
    store.write(table, records.observe(obs, F.count(F.lit(1)).alias("n")), schema)
    return BackupResult(table, BACKED_UP, int(obs.get["n"]))


def backup_tables(
    warehouse: Warehouse, store: SnapshotStore, tables: Sequence[str] = BACKUP_ORDER, hints: Sequence[str] = DATE_HINTS
) -> list[BackupResult]:
    """The backup action: snapshot every listed table that exists, skip the others."""
    results = []
    for table in tables:
        if not warehouse.exists(table):
            results.append(BackupResult(table, SKIPPED))
            continue
        results.append(backup_table(store, table, warehouse.table(table), hints))
    return results


def restore_table(warehouse: Warehouse, spec: TableSpec, snapshot: DataFrame | None) -> RestoreResult:
    """Validate a snapshot and, when every record passes, make it the table's rows."""
    if snapshot is None:
        return RestoreResult(spec.name, MISSING)
    check = restore_check(snapshot, spec).first()
    n_records, n_violations, n_repeated = check["n_records"], check["n_violations"], check["n_repeated_ids"]
    if n_violations:
        return RestoreResult(spec.name, REFUSED, n_records, n_violations, n_repeated)
    warehouse.replace(spec, snapshot_rows(snapshot, spec))
    return RestoreResult(spec.name, RESTORED, n_records, n_violations, n_repeated)


def restore_from_point(
    warehouse: Warehouse, spec: TableSpec, log: DataFrame, records: DataFrame, point: datetime
) -> RestoreResult:
    """Restore a table from its latest complete snapshot taken at or before ``point``.

    ``log`` lists the snapshots and ``records`` holds theirs, by ``backup_id``.
    Without such a snapshot, or when a record fails, the table stays as it is.
    """
    found = snapshot_at(log, spec.name, point)
    return restore_table(warehouse, spec, None if found is None else records.where(F.col("backup_id") == found))


def restore_older_declaration(
    warehouse: Warehouse, spec: TableSpec, path: str, renamed: Mapping[str, str], added: Mapping[str, object]
) -> tuple[RestoreResult, str | None]:
    """Restore a table from the Avro snapshot at ``path``, taken before columns were renamed or added.

    ``renamed`` maps today's column names to the old ones, ``added`` gives a value for
    each column that the snapshot lacks. The table stays as it is when a column can't
    be filled or a record breaks a rule; the second result then says which.
    """
    spark = warehouse.spark
    held = read_avro(spark, path).columns
    lacking = [n for n in spec.names if renamed.get(n, n) not in held and n not in added]
    if lacking:
        return RestoreResult(spec.name, REFUSED), f"the snapshot has no column for {', '.join(lacking)}"
    snapshot = read_avro(spark, path, json.dumps(reader_schema(spec, renamed, added)))
    result = restore_table(warehouse, spec, snapshot)
    if result.status != REFUSED:
        return result, None
    broken = table_rule_counts(snapshot, spec, snapshot=True).where((F.col("rule") != PRIMARY_KEY) & (F.col("n_violations") > 0))
    return result, "; ".join(f"{r['column_name']} breaks {r['rule']} in {r['n_violations']} records" for r in broken.collect())


def restore_tables(
    warehouse: Warehouse,
    snapshots: Mapping[str, DataFrame | None],
    tables: Sequence[str],
    specs: Mapping[str, TableSpec] = PRESETS,
) -> list[RestoreResult]:
    """Restore each listed table, in list order, from ``snapshots`` (None or absent: no snapshot).

    A refusal or a missing snapshot does not stop the later tables; a name
    without a declaration is reported as unknown.
    """
    results = []
    for table in tables:
        if table not in specs:
            results.append(RestoreResult(table, UNKNOWN))
            continue
        results.append(restore_table(warehouse, specs[table], snapshots.get(table)))
    return results


def restore_from_store(warehouse: Warehouse, store: SnapshotStore, tables: Sequence[str]) -> list[RestoreResult]:
    """The restore action: each listed table from its latest snapshot in ``store``."""
    snapshots = {t: store.read(t) for t in tables if t in PRESETS}
    return restore_tables(warehouse, snapshots, tables)


def unload(rows: DataFrame, prefix: str, table: str, fmt: str = "avro") -> str:
    """Export rows unchanged to ``<prefix>/<table>`` as Avro or Parquet; returns the folder."""
    path = f"{prefix.rstrip('/')}/{table}"
    if fmt == "avro":
        write_avro(rows, path)
    elif fmt == "parquet":
        rows.write.parquet(path)
    else:
        raise ValueError("fmt must be 'avro' or 'parquet'")
    return path


def backup_results_frame(spark: SparkSession, results: Sequence[BackupResult]) -> DataFrame:
    return spark.createDataFrame([tuple(asdict(r).values()) for r in results], BACKUP_RESULT_SCHEMA)


def restore_results_frame(spark: SparkSession, results: Sequence[RestoreResult]) -> DataFrame:
    return spark.createDataFrame([tuple(asdict(r).values()) for r in results], RESTORE_RESULT_SCHEMA)
