"""Snapshot folders: ``<root>/<table>/snapshot-<run>/`` holding Avro part files.

A backup writes a new snapshot folder beside the earlier ones. Spark marks a
folder complete (``_SUCCESS``) only once every part file is committed, and the
latest complete folder is the table's snapshot, so a backup that fails part
way never replaces the previous snapshot. Earlier snapshots stay on storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake.session import run_id
from hirelake.sources.avro import read_avro, write_avro
from hirelake.sources.files import list_children, path_exists

_PREFIX = "snapshot-"


class SnapshotStore:
    """The snapshots of all tables under one backup root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_root(self, table: str) -> str:
        return f"{self.root}/{table}"

    def write(self, table: str, records: DataFrame, avro_schema: str) -> str:
        """Write a new snapshot of ``table``; it becomes the latest once complete."""
        path = f"{self.table_root(table)}/{_PREFIX}{run_id()}"
        write_avro(records, path, avro_schema)
        return path

    def latest(self, table: str) -> str | None:
        """Path of the newest complete snapshot of ``table``, or None."""
        folders = sorted(
            (name for name, is_dir in list_children(self.spark, self.table_root(table)) if is_dir and name.startswith(_PREFIX)),
            reverse=True,
        )
        for name in folders:
            path = f"{self.table_root(table)}/{name}"
            if path_exists(self.spark, f"{path}/_SUCCESS"):
                return path
        return None

    def read(self, table: str) -> DataFrame | None:
        """The latest snapshot's records, or None when the table has no snapshot."""
        path = self.latest(table)
        return None if path is None else read_avro(self.spark, path)
