"""Clean and reject zones: pipe-separated text files with a header line.

Both zones are folders of part files written by Spark. A zone is always
replaced as a whole, so an empty result leaves an empty zone rather than the
rows of an earlier run. Fields keep every space and quote: the writer quotes
fields that need it and doubles quotes inside them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Options that make pipe-separated text round-trip exactly: header, quotes doubled, spaces kept.
ZONE_CSV_OPTIONS = {
    "sep": "|",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
}


def write_zone(df: DataFrame, path: str) -> None:
    """Replace the zone at ``path`` with the rows of ``df`` (all columns as text)."""
    out = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    out.write.mode("overwrite").options(**ZONE_CSV_OPTIONS).csv(path)


def read_zone(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """Read a zone, skipping each file's header and binding fields by position to ``names``."""
    schema = ", ".join(f"`{n}` string" for n in names)
    # Quoted fields may hold line breaks; each part file is then read by one task.
    read_options = {"multiLine": "true"} | {k: v for k, v in ZONE_CSV_OPTIONS.items() if k != "emptyValue"}
    return (
        spark.read.schema(schema)
        .options(**read_options)
        .option("enforceSchema", "true")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
