"""Incremental load: files are loaded as they land, each exactly once, into the same table as batch loads.

The landing folder is read as a stream of text files; a file's lines always
arrive together in one micro-batch. Each micro-batch goes through the batch
load: the same rules, the same quarantine, the same append. It is appended under
its own number. Spark's file source records in the checkpoint which files a
micro-batch took, and a restart repeats an unfinished one with the same files
and number, which replaces its rows instead of adding them twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hirelake.plans.load import REJECT, Zones, load_lines
from hirelake.sources.landed import landed_records, located_lines, parse_landed_lines
from hirelake.sources.warehouse import Warehouse
from hirelake.specs import HIRED_EMPLOYEES, TableSpec


def start_file_load(
    spark: SparkSession,
    warehouse: Warehouse,
    landing_glob: str,
    zones_root: str,
    checkpoint: str,
    spec: TableSpec = HIRED_EMPLOYEES,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
    name: str = "stream",
) -> StreamingQuery:
    """Start loading files that land under ``landing_glob``; with ``available_now`` it stops once caught up.

    Incomplete and bad lines are quarantined under ``<zones_root>/<name>-<number>``.
    Streams that feed one table need different names. A micro-batch takes at most
    ``max_files_per_trigger`` files, or files of about ``max_bytes_per_trigger`` bytes
    in all, so that many small files don't cost a micro-batch for every few.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))

    def load(lines: DataFrame, number: int) -> None:
        batch = f"{name}-{number}"
        records = landed_records(lines.sparkSession, lines)
        parsed = parse_landed_lines(records, spec.file_names)
        load_lines(lines.sparkSession, warehouse, spec, parsed, Zones(f"{zones_root}/{batch}"), REJECT, batch)

    return (
        located_lines(reader.load(landing_glob))
        .writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(**({"availableNow": True} if available_now else {"processingTime": "1 minute"}))
        .start()
    )


def run_file_load_until_caught_up(*args, **options) -> None:
    """Load every file landed so far, then stop; call again after more files land. Takes what ``start_file_load`` takes."""
    query = start_file_load(*args, **options)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
