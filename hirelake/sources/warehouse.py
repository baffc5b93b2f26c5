"""Warehouse tables kept in a Spark catalog database.

Every table is an external Parquet table whose data lives in a version
folder ``<location>/<table>/<version>``, read recursively. Each append writes
its rows into a batch sub-folder of the current version, replacing that
sub-folder if it exists, so appending the same batch twice (say, when a load
is resumed after a crash) never doubles its rows. Replacing a table writes a
complete new version first and then points the table at it with one
``ALTER TABLE ... SET LOCATION``, so a failure while writing leaves the old
rows in place and readers never see a half-written table. Earlier versions
stay on storage for recovery; the jobs never delete them.

A table's files may hold the column ``_src_file`` besides the declared ones: the
landed file each row came from. Readers of the table never see it.

Summaries are counts that the warehouse keeps with a table. Each append stores
the counts of its own rows beside its batch, and a reader adds up those of the
batches that are complete. Both thus change together, even if a job stops in
between. A replaced table is written as a whole, so its counts are taken from the
rows written.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hirelake.session import run_id
from hirelake.sources.files import is_file, list_children, path_exists, read_text_file, write_text_file
from hirelake.specs import TableSpec

# The landed file of each row, kept in a table's files but not part of the table.
SOURCE = "_src_file"

# Folders of a compacted version, one for each calendar year of the column that the table is clustered by.
_YEAR = "in_year"

# Table property of tables registered over data that the warehouse doesn't own.
_ATTACHED = "hirelake.attached"

# Folders within a batch whose rows are kept apart.
_PART = "part_of_batch"

# Names of the batches whose rows came into a version when it was written.
_TAKEN = "_taken_batches"


@dataclass(frozen=True)
class Summary:
    """Counts kept with a table: ``build`` turns rows into ``counts`` for each of ``keys``."""

    name: str
    build: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    counts: tuple[str, ...]


class Warehouse:
    """A catalog database holding the declared tables, with the ``summaries`` kept for each."""

    def __init__(
        self, spark: SparkSession, database: str, location: str, summaries: Mapping[str, Sequence[Summary]] | None = None
    ):
        self.spark = spark
        self.summaries = summaries or {}
        self.database = database
        self.location = location.rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.location}'")

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def _new_version_path(self, table: str) -> str:
        return f"{self.location}/{table}/v-{run_id()}"

    def create_if_absent(self, spec: TableSpec) -> bool:
        """Create the declared table, empty, unless it exists. True when it was created."""
        if self.exists(spec.name):
            return False
        path = self._new_version_path(spec.name)
        self.spark.createDataFrame([], spec.schema).write.parquet(path)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(spec.name)} ({spec.ddl()}) "
            f"USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION '{path}'"
        )
        return True

    def attach(self, table: str, path: str) -> None:
        """Register existing Parquet data at ``path`` as ``table`` (read as is, never written)."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} USING parquet "
            f"OPTIONS (recursiveFileLookup 'true') TBLPROPERTIES ('{_ATTACHED}' = 'true') LOCATION '{path}'"
        )

    @staticmethod
    def _typed(spec: TableSpec, rows: DataFrame) -> DataFrame:
        source = [F.col(SOURCE).cast("string").alias(SOURCE)] if SOURCE in rows.columns else []
        typed = rows.select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns], *source)
        return typed.sortWithinPartitions(spec.cluster_by) if spec.cluster_by else typed

    def table_location(self, table: str) -> str:
        """The folder the table currently reads."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(table)}").collect()
        for r in rows:
            if r["col_name"] == "Location":
                return r["data_type"]
        raise ValueError(f"{table} has no location")

    def _attached(self, table: str) -> bool:
        return not self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)}").where(F.col("key") == _ATTACHED).isEmpty()

    def append(self, spec: TableSpec, rows: DataFrame, batch: str | None = None, apart: bool = False) -> str:
        """Append rows, taken by column name and cast to the declared types; returns the batch name.

        The rows go to the batch sub-folder ``batch-<batch>`` of the current
        version, replacing it if present: appending a batch again is a no-op
        for the table's contents. Without ``batch`` a fresh one is used.
        With ``spec.cluster_by`` each task sorts its rows by that column before
        writing (no shuffle), which keeps row-group ranges tight for range filters.
        With ``apart`` the rows of each ``_src_file`` are appended to files of their
        own, so that very many landed files take one job and not one each.
        """
        self.create_if_absent(spec)
        batch = batch or run_id()
        if self._attached(spec.name):
            raise ValueError(f"{spec.name} reads attached data, which is never written; replace the table first")
        location = self.table_location(spec.name).rstrip("/")
        if is_file(self.spark, location):
            raise ValueError(
                f"{spec.name} is registered over the single file {location} and cannot take appends; "
                "replace it first so it has a version folder"
            )
        if batch in (read_text_file(self.spark, f"{location}/{_TAKEN}") or "").split():
            return batch
        typed = self._typed(spec, rows)
        for summary in self.summaries.get(spec.name, ()):
            summary.build(typed).write.mode("overwrite").parquet(f"{location}/_{summary.name}/batch-{batch}")
        writer = typed.write
        if apart:
            parted = typed.withColumn(_PART, F.col(SOURCE))
            order = [_PART, spec.cluster_by] if spec.cluster_by else [_PART]
            writer = parted.sortWithinPartitions(*order).write.partitionBy(_PART)
        writer.mode("overwrite").parquet(f"{location}/batch-{batch}")
        self.spark.sql(f"REFRESH TABLE {self.qualified(spec.name)}")
        return batch

    def _complete_batches(self, location: str) -> list[str]:
        folders = [name for name, is_dir in list_children(self.spark, location) if is_dir and name.startswith("batch-")]
        return [name for name in folders if path_exists(self.spark, f"{location}/{name}/_SUCCESS")]

    def summary(self, table: str, summary: Summary) -> DataFrame:
        """The table's current counts: one row for each of the summary's keys that has rows."""
        location = self.table_location(table).rstrip("/")
        parts = [f"{location}/_{summary.name}/{part}" for part in ["all", *self._complete_batches(location)]]
        parts = [p for p in parts if path_exists(self.spark, p)]
        if not parts:
            return summary.build(self.table(table))
        totals = self.spark.read.parquet(*parts).groupBy(*summary.keys)
        return totals.agg(*[F.sum(c).cast("bigint").alias(c) for c in summary.counts])

    def with_source(self, spec: TableSpec) -> DataFrame:
        """The table's rows with ``_src_file``, which is null where it isn't known."""
        return self._read_with_source(spec, self.table_location(spec.name))

    def batch_with_source(self, spec: TableSpec, batch: str) -> DataFrame:
        """The rows of one appended batch of the current version, with ``_src_file``."""
        return self._read_with_source(spec, f"{self.table_location(spec.name).rstrip('/')}/batch-{batch}")

    def _read_with_source(self, spec: TableSpec, path: str) -> DataFrame:
        schema = spec.schema.add(SOURCE, StringType())
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)

    def _switch(self, spec: TableSpec, path: str) -> None:
        """Make the complete version at ``path`` the table's current one."""
        exists = self.exists(spec.name)
        if exists and not self._attached(spec.name):
            # A batch that is loaded again after this must not add its rows once more.
            old = self.table_location(spec.name).rstrip("/")
            taken = [name.removeprefix("batch-") for name in self._complete_batches(old)]
            earlier = read_text_file(self.spark, f"{old}/{_TAKEN}") or ""
            write_text_file(self.spark, f"{path}/{_TAKEN}", "\n".join([*earlier.split(), *taken]))
        written = self.spark.read.schema(spec.schema).option("recursiveFileLookup", "true").parquet(path)
        for summary in self.summaries.get(spec.name, ()):
            summary.build(written).write.parquet(f"{path}/_{summary.name}/all")
        if exists:
            self.spark.sql(f"ALTER TABLE {self.qualified(spec.name)} SET LOCATION '{path}'")
            self.spark.sql(f"ALTER TABLE {self.qualified(spec.name)} UNSET TBLPROPERTIES IF EXISTS ('{_ATTACHED}')")
            self.spark.sql(f"REFRESH TABLE {self.qualified(spec.name)}")
        else:
            self.spark.sql(
                f"CREATE TABLE {self.qualified(spec.name)} ({spec.ddl()}) "
                f"USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION '{path}'"
            )

    def replace(self, spec: TableSpec, rows: DataFrame) -> str:
        """Replace the table's rows by writing a new version and switching to it.

        Returns the new version's path. The old version is kept on storage.
        """
        path = self._new_version_path(spec.name)
        self._typed(spec, rows).write.parquet(path)
        self._switch(spec, path)
        return path

    def compact(self, spec: TableSpec) -> str:
        """Rewrite a table of many appends so that each file holds rows of one calendar year.

        The year is that of the column the table is clustered by. Rows are
        range-partitioned by it, so a busy year is written by several tasks and
        small files are joined. Later appends go beside the compacted files.
        """
        path = self._new_version_path(spec.name)
        rows = self.with_source(spec).withColumn(_YEAR, F.year(spec.cluster_by))
        ranges = rows.repartitionByRange(spec.cluster_by).sortWithinPartitions(_YEAR, spec.cluster_by)
        ranges.write.partitionBy(_YEAR).parquet(path)
        self._switch(spec, path)
        return path


def in_files_of_year(year: int) -> Column:
    """True for rows in files that may hold the year; in a filter, Spark never opens the other files."""
    path = F.col("_metadata.file_path")
    return ~path.contains(f"/{_YEAR}=") | path.contains(f"/{_YEAR}={year}/")


def fresh_warehouse(
    spark: SparkSession, root: str, summaries: Mapping[str, Sequence[Summary]] | None = None
) -> Warehouse:
    """A new, empty warehouse database with a unique name under ``root``."""
    name = "hirelake_" + run_id().replace("-", "_").lower()
    return Warehouse(spark, name, f"{root.rstrip('/')}/{name}", summaries)
