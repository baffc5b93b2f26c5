"""Reports as JSON documents: one array of flat objects in report order.

The array is built inside Spark: rows are gathered with their sort keys,
sorted with ``array_sort`` and turned into text with ``to_json``. This suits
report-sized results (one row per department and job at most); the fact
table never passes through it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def json_array(df: DataFrame, fields: Sequence[str], sort_keys: Sequence[Column]) -> DataFrame:
    """One row, one column ``json``: the rows of ``df`` as an ordered JSON array.

    ``fields`` fixes the keys and their order in each object; ``sort_keys`` are
    ascending expressions (negate a number to sort it descending). An empty
    input gives ``[]``.
    """
    keyed = df.select(
        F.struct(
            *[k.alias(f"k{i}") for i, k in enumerate(sort_keys)],
            F.struct(*[F.col(f) for f in fields]).alias("obj"),
        ).alias("e")
    )
    ordered = F.transform(F.array_sort(F.collect_list("e")), lambda e: e["obj"])
    return keyed.agg(F.to_json(ordered, {"ignoreNullFields": "false"}).alias("json"))


def json_records(df: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """One JSON object per row, keys in ``fields`` order (default: all columns), nulls kept."""
    names = list(fields or df.columns)
    return df.select(F.to_json(F.struct(*[F.col(f) for f in names]), {"ignoreNullFields": "false"}).alias("json"))


def write_json_records(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines under ``path`` (a folder of part files), replacing it."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def write_json_document(doc: DataFrame, path: str) -> None:
    """Write the one-row ``json`` column as a text document at ``path`` (a folder), replacing it."""
    doc.select("json").write.mode("overwrite").text(path)


def read_json_document(spark: SparkSession, path: str) -> DataFrame:
    """Read back a document written by :func:`write_json_document` as column ``json``."""
    return spark.read.text(path).select(F.col("value").alias("json"))
