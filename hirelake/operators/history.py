"""What a series of snapshots holds, and how it changes from one snapshot to the next.

A log lists the snapshots: ``backup_id``, ``table_name``, ``taken_at`` and
``finished_at``, which is null for a backup that stopped before its end. Such
a snapshot is incomplete and never used, even if it left records.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def snapshot_history(log: DataFrame, records: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, backup_id, taken_at, n_records`` of every complete snapshot, empty ones included.

    ``records`` holds each table's snapshot records with their ``backup_id``.
    """
    counts = reduce(
        DataFrame.union,
        [
            df.groupBy("backup_id").agg(F.count(F.lit(1)).alias("n")).select(F.lit(t).alias("table_name"), "backup_id", "n")
            for t, df in records.items()
        ],
    )
    return (
        log.where("finished_at IS NOT NULL")
        .join(counts, ["table_name", "backup_id"], "left")
        .select("table_name", "backup_id", "taken_at", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_records"))
    )


def snapshot_at(log: DataFrame, table: str, point: datetime) -> int | None:
    """The latest complete snapshot of ``table`` taken at or before ``point``; at equal times the highest id."""
    taken = log.where((F.col("table_name") == table) & F.col("finished_at").isNotNull() & (F.col("taken_at") <= F.lit(point)))
    found = taken.orderBy(F.desc("taken_at"), F.desc("backup_id")).select("backup_id").first()
    return None if found is None else found[0]


def complete_snapshots(log: DataFrame, table: str) -> list[int]:
    """Ids of the complete snapshots of ``table``, oldest first; at equal times by id."""
    complete = log.where((F.col("table_name") == table) & F.col("finished_at").isNotNull())
    return [r["backup_id"] for r in complete.orderBy("taken_at", "backup_id").select("backup_id").collect()]


def snapshot_changes(log: DataFrame, records: DataFrame, table: str, key: str = "id") -> DataFrame:
    """``backup_id, <key>, change`` for each key that differs between a snapshot and the complete one before it.

    ``change`` is ``added``, ``removed`` or ``changed``; the last means that the
    sets of distinct records under the key differ. Each record counts once for
    its own snapshot and once for the next. All counts combine before the
    shuffle, so a key with very many records needs no task of its own.
    """
    order = Window.partitionBy("table_name").orderBy("taken_at", "backup_id")
    complete = log.where((F.col("table_name") == table) & F.col("finished_at").isNotNull()).select(
        "backup_id", F.lag("backup_id").over(order).alias("_before"), F.lead("backup_id").over(order).alias("_next")
    )
    own = F.when(F.col("_before").isNotNull(), F.struct(F.col("backup_id").alias("at"), F.lit(True).alias("new")))
    following = F.when(F.col("_next").isNotNull(), F.struct(F.col("_next").alias("at"), F.lit(False).alias("new")))
    fields = [c for c in records.columns if c != "backup_id"]
    versions = (
        records.join(complete, "backup_id")
        .select(*fields, F.explode(F.array_compact(F.array(own, following))).alias("_side"))
        .groupBy(F.col("_side.at").alias("backup_id"), *fields)
        .agg(F.bool_or("_side.new").alias("_new"), F.bool_or(~F.col("_side.new")).alias("_old"))
    )
    change = (
        F.when(~F.col("_old"), "added").when(~F.col("_new"), "removed").when(F.col("_differs"), "changed").alias("change")
    )
    return (
        versions.groupBy("backup_id", key)
        .agg(
            F.bool_or("_new").alias("_new"),
            F.bool_or("_old").alias("_old"),
            F.bool_or(F.col("_new") != F.col("_old")).alias("_differs"),
        )
        .select("backup_id", key, change)
        .where("change IS NOT NULL")
    )


def record_history(log: DataFrame, records: DataFrame, table: str) -> DataFrame:
    """Every version of a record, with ``from_backup_id``, ``valid_from`` and ``valid_to`` of each period it held.

    A version is a distinct record. Its period lasts over consecutive complete
    snapshots that hold it, and ends when the next one, even an empty one, is taken.
    """
    taken = log.where((F.col("table_name") == table) & F.col("finished_at").isNotNull()).select(
        "backup_id", "taken_at", F.row_number().over(Window.partitionBy("table_name").orderBy("taken_at", "backup_id")).alias("_k")
    )
    fields = [c for c in records.columns if c != "backup_id"]
    held = records.join(taken, "backup_id").select(*fields, "_k").distinct()
    run = F.col("_k") - F.row_number().over(Window.partitionBy(*fields).orderBy("_k"))
    runs = held.withColumn("_run", run).groupBy(*fields, "_run").agg(F.min("_k").alias("_first"), F.max("_k").alias("_last"))
    start = taken.select(F.col("_k").alias("_first"), F.col("backup_id").alias("from_backup_id"), F.col("taken_at").alias("valid_from"))
    end = taken.select((F.col("_k") - 1).alias("_last"), F.col("taken_at").alias("valid_to"))
    return runs.join(start, "_first").join(end, "_last", "left").select(*fields, "from_backup_id", "valid_from", "valid_to")
