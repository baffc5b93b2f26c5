"""Grouping building blocks of the reports.

Each aggregate is written so Spark can combine rows before the shuffle:
counts are ``count``/``count_if`` and sums of counts, never collected lists,
so a department or job that holds a large share of the hires costs no more
than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUARTERS = ("Q1", "Q2", "Q3", "Q4")


def year_start(year: int) -> Column:
    """``TIMESTAMP_NTZ`` literal for 1 January of ``year``, 00:00:00."""
    return F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")


def in_year(df: DataFrame, ts: str, year: int) -> DataFrame:
    """Rows whose ``ts`` lies in the calendar year: from 1 January inclusive to the next exclusive.

    Written as a range on the bare column so both bounds reach the Parquet scan.
    """
    return df.where((F.col(ts) >= year_start(year)) & (F.col(ts) < year_start(year + 1)))


def with_year_quarter(df: DataFrame, ts: str) -> DataFrame:
    """Add the calendar ``year`` and ``quarter`` (1 to 4) of ``ts``."""
    return df.withColumn("year", F.year(ts)).withColumn("quarter", F.quarter(ts))


def count_by_quarter(df: DataFrame, keys: Sequence[str], ts: str, extra: Sequence[Column] = ()) -> DataFrame:
    """Per ``keys``, the number of rows whose ``ts`` falls in each calendar quarter.

    A quarter without rows counts 0, never null.
    """
    q = F.quarter(F.col(ts))
    counts = [F.count_if(q == i + 1).alias(name) for i, name in enumerate(QUARTERS)]
    return df.groupBy(*keys, *extra).agg(*counts)


def sum_quarters(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add up quarterly counts per ``keys``."""
    return df.groupBy(*keys).agg(*[F.sum(q).cast("bigint").alias(q) for q in QUARTERS])


def group_count(df: DataFrame, keys: Sequence[str], name: str = "n", column: str | None = None) -> DataFrame:
    """Rows per key, or non-null values of ``column`` per key."""
    counted = F.count(F.lit(1)) if column is None else F.count(F.col(column))
    return df.groupBy(*keys).agg(counted.alias(name))


def mean_group_size(count_col: str = "n") -> Column:
    """The mean of per-group counts, beside each group, so the counted rows are read once.

    Only groups that have rows take part. All groups meet in one task; they are
    as many as the keys, not the rows.
    """
    return F.avg(F.col(count_col).cast("double")).over(Window.partitionBy())


def having_above(groups: DataFrame, metric: str, threshold: Column) -> DataFrame:
    """Groups whose ``metric`` is strictly greater than ``threshold``."""
    return groups.where(F.col(metric) > threshold)


def join_dimension(fact: DataFrame, dim: DataFrame, fk: str, pk: str) -> DataFrame:
    """Inner equi-join of a fact to a dimension; orphan facts drop out, repeated dimension rows repeat."""
    return fact.join(dim, fact[fk] == dim[pk], "inner")


def join_star(fact: DataFrame, dims: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Inner equi-joins of a fact to several dimensions ``(dim, fk, pk)``; a fact must match all of them."""
    out = fact
    for dim, fk, pk in dims:
        out = join_dimension(out, dim, fk, pk)
    return out


def project(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select columns under new names, in ``mapping`` order (``{source: target}``)."""
    return df.select(*[F.col(a).alias(b) for a, b in mapping.items()])


def sort_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending sort on text or number keys; text compares by code point."""
    return df.orderBy(*[F.asc(k) for k in keys])


def sort_by_metric(df: DataFrame, metric: str, tie_break: Sequence[str] = ()) -> DataFrame:
    """Descending sort on ``metric``, ties broken by ``tie_break`` ascending."""
    return df.orderBy(F.desc(metric), *[F.asc(k) for k in tie_break])
