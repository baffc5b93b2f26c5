"""Rule checks for live tables and for snapshots before a restore.

Spark's Parquet tables do not enforce NOT NULL, widths or primary keys, so
these audits count the breaches instead. Each table is read once: rows are
grouped by key (partial aggregation combines repeated keys before the
shuffle) and every other rule is a conditional count on the same pass.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, TimestampNTZType, TimestampType

from hirelake.functions.times import parse_whole_second_text
from hirelake.specs import TableSpec

NOT_NULL = "not_null"
MAX_WIDTH = "max_width"
PRIMARY_KEY = "primary_key"
BAD_VALUE = "bad_value"


def _is_time(dtype) -> bool:
    return isinstance(dtype, (TimestampNTZType, TimestampType))


def _rows(items: list[tuple[str, str, Column]]) -> Column:
    return F.array(
        *[
            F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"), n.cast("bigint").alias("n_violations"))
            for rule, col, n in items
        ]
    )


def _field(df: DataFrame, spec: TableSpec, name: str) -> Column:
    """A spec column of ``df`` by name, or a typed null when ``df`` lacks it."""
    if name in df.columns:
        return F.col(name)
    return F.lit(None).cast(spec.column(name).dtype if not _is_time(spec.column(name).dtype) else "string")


def table_rule_counts(df: DataFrame, spec: TableSpec, snapshot: bool = False) -> DataFrame:
    """``rule, column_name, n_violations`` for one table (or, with ``snapshot``, its snapshot records).

    Rules: ``not_null`` per column, ``max_width`` per text column with a width,
    ``bad_value`` per time column of a snapshot (text that is not a valid
    ``yyyy-MM-dd HH:mm:ss``), and ``primary_key``: rows minus distinct keys,
    or for snapshots, records with a key minus distinct keys.
    """
    cols = {c.name: _field(df, spec, c.name) for c in spec.columns}
    partial = []
    for c in spec.columns:
        partial.append(F.count_if(cols[c.name].isNull()).alias(f"null_{c.name}"))
    widths = [c for c in spec.columns if isinstance(c.dtype, StringType) and c.width is not None]
    for c in widths:
        partial.append(F.count_if(F.length(cols[c.name]) > c.width).alias(f"width_{c.name}"))
    times = [c for c in spec.columns if _is_time(c.dtype)] if snapshot else []
    for c in times:
        v = cols[c.name]
        partial.append(F.count_if(v.isNotNull() & parse_whole_second_text(v.cast("string")).isNull()).alias(f"bad_{c.name}"))
    per_key = df.groupBy(cols[spec.key].alias("_key")).agg(F.count(F.lit(1)).alias("_rows"), *partial)
    keyed_rows = F.sum(F.when(F.col("_key").isNotNull(), F.col("_rows"))) if snapshot else F.sum("_rows")
    totals = per_key.agg(
        F.coalesce(keyed_rows, F.lit(0)).alias("_keyed"),
        F.count("_key").alias("_distinct"),
        *[F.coalesce(F.sum(f"null_{c.name}"), F.lit(0)).alias(f"null_{c.name}") for c in spec.columns],
        *[F.coalesce(F.sum(f"width_{c.name}"), F.lit(0)).alias(f"width_{c.name}") for c in widths],
        *[F.coalesce(F.sum(f"bad_{c.name}"), F.lit(0)).alias(f"bad_{c.name}") for c in times],
    )
    items = [(NOT_NULL, c.name, F.col(f"null_{c.name}")) for c in spec.columns]
    items += [(MAX_WIDTH, c.name, F.col(f"width_{c.name}")) for c in widths]
    items += [(BAD_VALUE, c.name, F.col(f"bad_{c.name}")) for c in times]
    items += [(PRIMARY_KEY, spec.key, F.col("_keyed") - F.col("_distinct"))]
    return totals.select(F.inline(_rows(items)))


def constraint_audit(tables: Iterable[tuple[DataFrame, TableSpec]]) -> DataFrame:
    """``table_name, rule, column_name, n_violations`` over live tables, zero counts included."""
    parts = [
        table_rule_counts(df, spec).select(F.lit(spec.name).alias("table_name"), "*") for df, spec in tables
    ]
    return reduce(DataFrame.unionByName, parts)


def record_violation(df: DataFrame, spec: TableSpec) -> Column:
    """True for a snapshot record that breaks a rule: a null field, a number too large for its column, text over its width, a bad time text."""
    checks = []
    for c in spec.columns:
        v = _field(df, spec, c.name)
        checks.append(v.try_cast(c.dtype).isNull() if isinstance(c.dtype, IntegralType) else v.isNull())
        if isinstance(c.dtype, StringType) and c.width is not None:
            checks.append(F.length(v) > c.width)
        if _is_time(c.dtype):
            checks.append(parse_whole_second_text(v.cast("string")).isNull())
    return reduce(or_, checks)


def restore_check(snapshot: DataFrame, spec: TableSpec) -> DataFrame:
    """One row: ``n_records``, ``n_violations`` (records breaking a rule), ``n_repeated_ids``."""
    key = _field(snapshot, spec, spec.key)
    per_key = snapshot.groupBy(key.alias("_key")).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(record_violation(snapshot, spec)).alias("_bad")
    )
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("n_records"),
        F.coalesce(F.sum("_bad"), F.lit(0)).cast("bigint").alias("n_violations"),
        F.count_if(F.col("_key").isNotNull() & (F.col("_rows") > 1)).alias("n_repeated_ids"),
    )


def snapshot_rows(snapshot: DataFrame, spec: TableSpec) -> DataFrame:
    """Snapshot records as table rows: fields by name, times read from whole-second text."""
    out = []
    for c in spec.columns:
        v = _field(snapshot, spec, c.name)
        if _is_time(c.dtype):
            out.append(parse_whole_second_text(v.cast("string")).alias(c.name))
        else:
            out.append(v.cast(c.dtype).alias(c.name))
    return snapshot.select(*out)


def audit_after_append(before: DataFrame, batch: DataFrame, spec: TableSpec, n_breaches: int) -> DataFrame:
    """The constraint audit after ``batch`` was appended to ``spec``'s table, from the one before.

    Only the batch is read. ``n_breaches`` tells by how many rows it breaks the primary key.
    """
    added = table_rule_counts(batch, spec).select(
        F.lit(spec.name).alias("table_name"),
        "rule",
        "column_name",
        F.when(F.col("rule") == PRIMARY_KEY, F.lit(n_breaches)).otherwise(F.col("n_violations")).alias("n_violations"),
    )
    totals = before.unionByName(added).groupBy("table_name", "rule", "column_name")
    return totals.agg(F.sum("n_violations").cast("bigint").alias("n_violations"))
