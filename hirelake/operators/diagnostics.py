"""Diagnostics over landed lines and live tables.

Everything here is a grouping with counts that Spark combines before the
shuffle, so hot keys (a department holding a large share of the hires, an id
loaded many times) cost no more than others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions import parse_time_text
from hirelake.operators.cleaning import (
    BAD,
    OVERFLOW,
    REJECTED,
    VALID,
    bad_flags,
    classify_lines,
    line_status,
    missing_flags,
)
from hirelake.specs import NULL_MARKERS, TableSpec


def reject_counts_by_file(lines: DataFrame, spec: TableSpec, markers=NULL_MARKERS) -> DataFrame:
    """Per ``src_file``: its ``landed_at``, lines read, rejected, bad and valid."""
    status = line_status(spec, OVERFLOW in lines.columns, markers)
    return (
        lines.select("src_file", "landed_at", status.alias("status"))
        .groupBy("src_file")
        .agg(
            F.max("landed_at").alias("landed_at"),
            F.count(F.lit(1)).alias("n_read"),
            F.count_if(F.col("status") == REJECTED).alias("n_rejected"),
            F.count_if(F.col("status") == BAD).alias("n_bad"),
            F.count_if(F.col("status") == VALID).alias("n_valid"),
        )
    )


def reject_reasons_by_column(lines: DataFrame, spec: TableSpec, markers=NULL_MARKERS) -> DataFrame:
    """Per file field (and ``overflow``): lines where it is missing and lines where it does not convert."""
    has_overflow = OVERFLOW in lines.columns
    missing = missing_flags(spec, markers)
    bad = bad_flags(spec, has_overflow, markers)
    fields = [c.file_name for c in spec.columns] + ([OVERFLOW] if has_overflow else [])
    aggs = []
    for i, f in enumerate(fields):
        m = F.count_if(missing[f]) if f in missing else F.lit(0).cast("bigint")
        aggs += [m.alias(f"m{i}"), F.count_if(bad[f]).alias(f"b{i}")]
    totals = lines.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(f).alias("column_name"), F.col(f"m{i}").alias("n_missing"), F.col(f"b{i}").alias("n_bad"))
            for i, f in enumerate(fields)
        ]
    )
    return totals.select(F.inline(rows))


def bad_value_report(lines: DataFrame, spec: TableSpec, markers=NULL_MARKERS) -> DataFrame:
    """One row per complete line and field that fails conversion: ``src_file, line_no, column_name, value``."""
    has_overflow = OVERFLOW in lines.columns
    missing = missing_flags(spec, markers)
    bad = bad_flags(spec, has_overflow, markers)
    complete = ~F.greatest(*[missing[spec.column(n).file_name] for n in spec.required_columns])
    candidates = F.array(
        *[
            F.struct(F.lit(f).alias("column_name"), F.col(f).alias("value"), flag.alias("is_bad"))
            for f, flag in bad.items()
        ]
    )
    found = F.filter(candidates, lambda e: e["is_bad"])
    return (
        lines.where(complete)
        .select("src_file", "line_no", F.explode(found).alias("e"))
        .select("src_file", "line_no", "e.column_name", "e.value")
    )


def quarterly_count_revisions(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """How each quarter's hire count grew: ``year, quarter, landed_month, n_new, n_total``.

    Counts the loadable lines, repeats included, by the quarter of their hire
    time and the month in which they landed; ``n_total`` adds up to that month.
    """
    valid = classify_lines(lines, spec).where(F.col("status") == VALID)
    hired = F.col("typed.fecha")
    counts = valid.groupBy(
        F.year(hired).alias("year"),
        F.quarter(hired).alias("quarter"),
        F.trunc("landed_at", "month").alias("landed_month"),
    ).agg(F.count(F.lit(1)).alias("n_new"))
    so_far = Window.partitionBy("year", "quarter").orderBy("landed_month")
    return counts.withColumn("n_total", F.sum("n_new").over(so_far))


def duplicate_ids(table: DataFrame, key: str = "id") -> DataFrame:
    """Ids on two or more rows: ``n_rows`` rows carry it, ``n_versions`` of them are distinct rows.

    Rows are first counted per distinct row (exact copies combine before the
    shuffle), then per id.
    """
    versions = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        versions.groupBy(key)
        .agg(F.sum("copies").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_rows") > 1)
    )


def orphan_hires(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Hires whose department or job id is unknown: ``kind, missing_id, n_hires``.

    Hires are counted once per pair of ids; each pair then counts for both of its ids.
    """
    pairs = hires.groupBy("departament_id", "job_id").agg(F.count(F.lit(1)).alias("n"))
    ids = F.create_map(F.lit("department"), F.col("departament_id"), F.lit("job"), F.col("job_id"))
    per_id = pairs.select("n", F.explode(ids).alias("kind", "id")).groupBy("kind", "id").agg(F.sum("n").alias("n_hires"))
    known = departments.select(F.lit("department").alias("kind"), "id").union(jobs.select(F.lit("job"), "id"))
    return per_id.join(known, ["kind", "id"], "left_anti").select(
        "kind", F.col("id").cast("int").alias("missing_id"), "n_hires"
    )


def name_collisions(dim: DataFrame, name_col: str, key: str = "id") -> DataFrame:
    """Names held by two or more distinct ids, compared exactly, with the number of ids."""
    return (
        dim.select(name_col, key)
        .distinct()
        .groupBy(name_col)
        .agg(F.count(F.col(key)).alias("n_ids"))
        .where(F.col("n_ids") > 1)
    )


def resent_files(lines: DataFrame, fields) -> DataFrame:
    """Landed files whose lines exactly repeat those of an earlier landed file.

    Each file gets an order-free fingerprint (line count and the sum of 64-bit
    line hashes, line numbers included). Files sharing a fingerprint are
    candidate copies of the earliest of them; every candidate is then checked
    line by line against that one original only, so a file sent many times
    costs one comparison per copy, never one per pair.
    Columns: ``src_file, landed_at, n_lines, original_file, original_landed_at``.
    """
    line_hash = F.xxhash64("line_no", *fields).cast("decimal(38,0)")
    per_file = lines.groupBy("src_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(line_hash).alias("fingerprint"),
    )
    group = Window.partitionBy("n_lines", "fingerprint").orderBy("landed_at", "src_file")
    candidates = (
        per_file.withColumn("original_file", F.first("src_file").over(group))
        .withColumn("original_landed_at", F.first("landed_at").over(group))
        .where(F.col("src_file") != F.col("original_file"))
        .select("src_file", "landed_at", "n_lines", "original_file", "original_landed_at")
    )
    copy_lines = lines.join(candidates.select("src_file", "original_file"), "src_file")
    originals = candidates.select(F.col("original_file").alias("src_file")).distinct()
    original = lines.join(originals, "src_file", "left_semi").select(
        F.col("src_file").alias("original_file"), "line_no", *[F.col(f).alias(f"o_{f}") for f in fields]
    )
    same = reduce(lambda a, b: a & b, [F.col(f).eqNullSafe(F.col(f"o_{f}")) for f in fields])
    matched = (
        copy_lines.join(original, ["original_file", "line_no"])
        .where(same)
        .groupBy("src_file")
        .agg(F.count(F.lit(1)).alias("n_matched"))
    )
    return (
        candidates.join(matched, "src_file")
        .where(F.col("n_matched") == F.col("n_lines"))
        .select("src_file", "landed_at", "n_lines", "original_file", "original_landed_at")
    )


def hire_time_lag_by_file(lines: DataFrame, late_days: int = 90) -> DataFrame:
    """Per landed file: lines with a readable hire time, how many are late or future-dated, and the largest lag.

    A hire time is late when it lies more than ``late_days`` days before the
    file's ``landed_at`` and future-dated when it lies after it.
    Columns: ``src_file, landed_at, n_timed, n_late, n_future, max_lag_days``.
    """
    t = parse_time_text(F.col("datetime"))
    lag_days = F.datediff(F.col("landed_at"), t)
    timed = lines.select("src_file", "landed_at", t.alias("t"), lag_days.alias("lag"))
    return timed.groupBy("src_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.count("t").alias("n_timed"),
        F.count_if(F.col("t") < F.col("landed_at") - F.expr(f"INTERVAL {int(late_days)} DAYS")).alias("n_late"),
        F.count_if(F.col("t") > F.col("landed_at")).alias("n_future"),
        F.max("lag").alias("max_lag_days"),
    )
