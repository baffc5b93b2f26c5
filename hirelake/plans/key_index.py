"""Primary-key breaches known at once when rows are appended.

The index holds every key of a table, bucketed by key. A new batch is dealt into
the same buckets and compared with them, so only the batch is shuffled, however
large the table is. A key that is new is noted with the batch that brought it;
a batch that is loaded again is compared with the keys of all others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.session import run_id
from hirelake.sources.warehouse import Warehouse
from hirelake.specs import TableSpec

_VERSION = "hirelake.indexed_version"


class KeyIndex:
    """The keys of one warehouse table, kept in the catalog as ``<table>_keys``."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec, buckets: int = 64):
        self.warehouse, self.spec, self.buckets = warehouse, spec, buckets
        self.name = f"{spec.name}_keys"

    def _save(self, keys: DataFrame, mode: str, **options: str) -> None:
        writer = keys.repartition(self.buckets, "key").write.bucketBy(self.buckets, "key").sortBy("key")
        writer.mode(mode).options(**options).saveAsTable(self.warehouse.qualified(self.name))

    def ensure_current(self) -> None:
        """Build the index unless it covers the version that the table reads now."""
        spark, name = self.warehouse.spark, self.warehouse.qualified(self.name)
        version = self.warehouse.table_location(self.spec.name)
        if self.warehouse.exists(self.name):
            known = spark.sql(f"SHOW TBLPROPERTIES {name}").where(F.col("key") == _VERSION).first()
            if known and known["value"] == version:
                return
            # Only the catalog entry goes; the files of an external table stay.
            spark.sql(f"DROP TABLE {name}")
        keys = self.warehouse.table(self.spec.name).select(F.col(self.spec.key).alias("key")).distinct()
        path = f"{self.warehouse.location}/{self.name}/v-{run_id()}"
        self._save(keys.withColumn("batch", F.lit("")), "errorifexists", path=path)
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{_VERSION}' = '{version}')")

    def unseen(self, keys: DataFrame, batch: str) -> DataFrame:
        """Rows of ``keys`` whose ``key`` is filled and has come with no other batch."""
        held = self.warehouse.table(self.name).where(F.col("batch") != batch).select(F.col("key").alias("_held"))
        return keys.where("key IS NOT NULL").join(held, F.col("key") == F.col("_held"), "left_anti")

    def add(self, rows: DataFrame, batch: str, part: Sequence[str]) -> DataFrame:
        """Note the keys of an appended batch; returns ``part, n_appended, n_breaches``.

        ``part`` names columns that tell the parts of the batch apart and give their
        order. A key counts as a breach wherever the table, an earlier part or
        the same part already holds it.
        """
        order = F.struct(*part)
        first = rows.groupBy(F.col(self.spec.key).alias("key")).agg(F.min(order).alias("part"))
        new = self.unseen(first, batch).groupBy("part").agg(F.count(F.lit(1)).alias("n_new"))
        appended = rows.groupBy(order.alias("part")).agg(F.count(F.lit(1)).alias("n_appended"))
        report = appended.join(new, "part", "left").select(
            "part.*", "n_appended", (F.col("n_appended") - F.coalesce("n_new", F.lit(0))).alias("n_breaches")
        )
        path = f"{self.warehouse.location}/{self.name}/breaches-{run_id()}"
        report.write.parquet(path)
        self._save(self.unseen(first, batch).select("key", F.lit(batch).alias("batch")), "append")
        return self.warehouse.spark.read.schema(report.schema).parquet(path)
