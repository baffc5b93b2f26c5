"""Quarterly hire counts kept current while hire rows keep arriving.

Hire rows stream in, in any order; no row is dropped for arriving late, it
simply updates its own year and quarter. The streaming state holds one row of
quarterly counts per (year, department id, job id), so it grows with the
number of department and job pairs, not with the hires. After every batch the
complete counts are named with the current departments and jobs (summed
again by name, so shared names merge and repeated dimension rows count
twice) and published by replacing the report table's version, which a
restart simply publishes again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType

from hirelake.operators.aggregates import QUARTERS, count_by_quarter, sum_quarters
from hirelake.sources.warehouse import Warehouse
from hirelake.specs import Column, TableSpec

QUARTERLY_COUNTS = TableSpec(
    "hires_by_quarter_all_years",
    (
        Column("year", IntegerType(), "year"),
        Column("departament", StringType(), "departament"),
        Column("job", StringType(), "job"),
        *[Column(q, LongType(), q) for q in QUARTERS],
    ),
    key="year",
)


def quarterly_counts_by_ids(hires: DataFrame) -> DataFrame:
    """Streaming aggregate: ``year, departament_id, job_id, Q1..Q4`` over every hire seen."""
    return count_by_quarter(
        hires.where(F.col("fecha").isNotNull()),
        ["departament_id", "job_id"],
        "fecha",
        extra=[F.year("fecha").cast("int").alias("year")],
    )


def name_counts(counts: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Quarterly counts by department and job name, from counts by ids."""
    d = departments.select(F.col("id").alias("departament_id"), "departament")
    j = jobs.select(F.col("id").alias("job_id"), "job")
    named = counts.join(d, "departament_id").join(j, "job_id")
    return sum_quarters(named, ["year", "departament", "job"])


def start_quarter_counts(
    spark: SparkSession,
    hires_stream: DataFrame,
    departments: DataFrame,
    jobs: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    available_now: bool = True,
    spec: TableSpec = QUARTERLY_COUNTS,
) -> StreamingQuery:
    """Start keeping ``spec``'s table in ``warehouse`` equal to the quarterly counts of all hires so far."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        warehouse.replace(spec, name_counts(batch, departments, jobs))

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (
        quarterly_counts_by_ids(hires_stream)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
