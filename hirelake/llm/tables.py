"""Reading tables of a folder and keeping intermediate results in the session's shared folder."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from hirelake.session import scratch_path
from hirelake.sources.files import remove_own_folder

# Makes Spark delete the shuffle files of a job when the job ends, not when the driver collects garbage.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders staged within the innermost ``concluded`` call.
_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and the next joins are planned from the real size. The shuffle files behind
    the result are deleted at once.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)
    steps = _steps.get()
    if steps is not None:
        steps.append(path)
    return spark.read.schema(df.schema).parquet(path)


def concluded(build: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Stage the result of ``build`` and remove the folders that ``build`` staged on the way to it.

    Nothing else that ``build`` made may be read afterwards.
    """
    steps: list[str] = []
    outer = _steps.set(steps)
    try:
        result = build()
    finally:
        _steps.reset(outer)
    result = staged(result, purpose)
    for path in steps:
        remove_own_folder(result.sparkSession, path)
    return result


def with_fields(schema: StructType, **types: DataType) -> StructType:
    """``schema`` with further nullable fields."""
    return StructType([*schema.fields, *[StructField(name, kind) for name, kind in types.items()]])


def sampled_labels(labels: DataFrame, column: str, size: int) -> DataFrame:
    """At most ``size`` rows ``(doc_id, <column>)`` with a label, those with the lowest hash of their id.

    One row is kept for each id. Choosing ids first means that only the chosen
    texts are read for training.
    """
    usable = labels.where(F.col(column).isNotNull() & F.col("doc_id").isNotNull())
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    # Twice as many as needed pass this bar, so that tasks don't all send full samples to the last step.
    bar = int((1 << 40) * min(1.0, (2 * size + 1000) / max(1, usable.count())))
    one = usable.where(place < bar).groupBy("doc_id").agg(F.max(column).alias(column))
    return one.orderBy(place, "doc_id").limit(size)
