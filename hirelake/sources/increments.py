"""Incremental backups: each holds only the records that came or went since the one before.

An increment is a folder ``<root>/<table>/increment-<run>/`` of Avro files with
the record's fields, ``change`` (``added`` or ``removed``) and ``copies``, the
number of copies that came or went. Adding up the increments in order gives the
records of any backup, repeats included. Spark marks a folder complete only once
all its files are written, and only complete increments take part, so a backup
that stopped is made good by the next one. Earlier increments are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.session import run_id
from hirelake.sources.avro import read_avro, write_avro
from hirelake.sources.files import list_children, path_exists

_PREFIX = "increment-"

ADDED = "added"
REMOVED = "removed"


def record_changes(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Each distinct record whose number of copies differs, with ``change`` and ``copies``.

    Both inputs hold ``copies`` besides the record's fields. They are summed by
    record, which Spark combines before the shuffle, so repeats cost nothing.
    """
    fields = [c for c in after.columns if c != "copies"]
    sides = after.select(*fields, "copies")
    if before is not None:
        sides = sides.union(before.select(*fields, -F.col("copies")))
    total = sides.groupBy(*fields).agg(F.sum("copies").cast("bigint").alias("_n")).where("_n <> 0")
    return total.select(F.when(F.col("_n") > 0, ADDED).otherwise(REMOVED).alias("change"), *fields, F.abs("_n").alias("copies"))


class IncrementStore:
    """The incremental backups of all tables under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def increments(self, table: str) -> list[str]:
        """Paths of the table's complete increments, oldest first."""
        folder = f"{self.root}/{table}"
        names = sorted(n for n, is_dir in list_children(self.spark, folder) if is_dir and n.startswith(_PREFIX))
        return [f"{folder}/{n}" for n in names if path_exists(self.spark, f"{folder}/{n}/_SUCCESS")]

    def _counted(self, table: str, upto: str | None = None) -> DataFrame | None:
        """The distinct records of the backup ``upto`` (default: the latest), with their copies."""
        paths = [p for p in self.increments(table) if upto is None or p <= upto]
        if not paths:
            return None
        changes = read_avro(self.spark, paths)
        fields = [c for c in changes.columns if c not in ("change", "copies")]
        signed = F.when(F.col("change") == ADDED, F.col("copies")).otherwise(-F.col("copies"))
        return changes.groupBy(*fields).agg(F.sum(signed).cast("bigint").alias("copies")).where("copies <> 0")

    def back_up(self, table: str, records: DataFrame) -> str:
        """Write what changed since the latest complete backup of ``table``; returns the increment's path."""
        counted = records.groupBy(*records.columns).agg(F.count(F.lit(1)).alias("copies"))
        path = f"{self.root}/{table}/{_PREFIX}{run_id()}"
        write_avro(record_changes(self._counted(table), counted), path)
        return path

    def records(self, table: str, upto: str | None = None) -> DataFrame | None:
        """All records of the backup ``upto`` (default: the latest), repeats included; None without a backup."""
        counted = self._counted(table, upto)
        if counted is None:
            return None
        return counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("_copy", "copies")
