"""Classifying landed lines against a table declaration.

A line is **rejected** when a required field is missing (null or a null
marker). A complete line is **bad** when it has fields past the declared ones
or a value that does not convert: an integer key that is no ASCII decimal
number or does not fit its column, or a time that is no valid time. Every
other line is **valid** and converts to one typed row, with text cut to its
declared width.

All tests are built-in column expressions, so classification is one narrow
pass inside whole-stage code generation (an input with fewer splits than
cores is first spread over all of them).
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, TimestampNTZType, TimestampType

from hirelake.functions import (
    integer_value,
    is_missing,
    parse_time_text,
    truncate_bytes,
    truncate_chars,
)
from hirelake.specs import NULL_MARKERS, TableSpec

REJECTED = "rejected"
BAD = "bad"
VALID = "valid"

OVERFLOW = "overflow"


def missing_flags(spec: TableSpec, markers=NULL_MARKERS) -> dict[str, Column]:
    """Per file column: is the field missing."""
    return {c.file_name: is_missing(F.col(c.file_name), markers) for c in spec.columns}


def converted_values(spec: TableSpec, width_unit: str = "chars") -> dict[str, Column]:
    """Per table column: the typed value of its file field (null when it does not convert)."""
    out: dict[str, Column] = {}
    for c in spec.columns:
        raw = F.col(c.file_name)
        if isinstance(c.dtype, IntegralType):
            out[c.name] = integer_value(raw, c.dtype)
        elif isinstance(c.dtype, (TimestampNTZType, TimestampType)):
            out[c.name] = parse_time_text(raw)
        elif isinstance(c.dtype, StringType):
            if c.width is None:
                out[c.name] = raw
            elif width_unit == "bytes":
                out[c.name] = truncate_bytes(raw, c.width)
            else:
                out[c.name] = truncate_chars(raw, c.width)
        else:
            out[c.name] = raw.try_cast(c.dtype)
    return out


def bad_flags(spec: TableSpec, has_overflow: bool, markers=NULL_MARKERS) -> dict[str, Column]:
    """Per file column (and ``overflow``): is a present field unconvertible.

    Text columns are never bad; ``overflow`` is bad whenever it is not null.
    """
    missing = missing_flags(spec, markers)
    values = converted_values(spec)
    flags: dict[str, Column] = {}
    for c in spec.columns:
        if isinstance(c.dtype, StringType):
            flags[c.file_name] = F.lit(False)
        else:
            flags[c.file_name] = ~missing[c.file_name] & values[c.name].isNull()
    if has_overflow:
        flags[OVERFLOW] = F.col(OVERFLOW).isNotNull()
    return flags


def line_status(spec: TableSpec, has_overflow: bool, markers=NULL_MARKERS) -> Column:
    """``rejected``, ``bad`` or ``valid`` for each line."""
    missing = missing_flags(spec, markers)
    required = [missing[spec.column(n).file_name] for n in spec.required_columns]
    any_missing = reduce(or_, required)
    any_bad = reduce(or_, bad_flags(spec, has_overflow, markers).values())
    return F.when(any_missing, F.lit(REJECTED)).when(any_bad, F.lit(BAD)).otherwise(F.lit(VALID))


def classify_lines(
    lines: DataFrame, spec: TableSpec, markers=NULL_MARKERS, width_unit: str = "chars"
) -> DataFrame:
    """Add ``status`` and a ``typed`` struct (table columns) to landed lines.

    ``lines`` holds the file columns of ``spec`` as text and, optionally,
    ``overflow`` and any other columns, which are kept. Every field is
    converted once; the status reads those conversions, so each line costs
    one pass over its fields.
    """
    has_overflow = OVERFLOW in lines.columns
    missing = missing_flags(spec, markers)
    values = converted_values(spec, width_unit)
    kept = lines.columns
    step = lines.select(
        "*",
        *[missing[c.file_name].alias(f"_m{i}") for i, c in enumerate(spec.columns)],
        *[values[c.name].alias(f"_v{i}") for i, c in enumerate(spec.columns)],
    )
    required = set(spec.required_columns)
    any_missing = reduce(or_, [F.col(f"_m{i}") for i, c in enumerate(spec.columns) if c.name in required])
    bad = [
        ~F.col(f"_m{i}") & F.col(f"_v{i}").isNull()
        for i, c in enumerate(spec.columns)
        if not isinstance(c.dtype, StringType)
    ]
    if has_overflow:
        bad.append(F.col(OVERFLOW).isNotNull())
    any_bad = reduce(or_, bad) if bad else F.lit(False)
    status = F.when(any_missing, F.lit(REJECTED)).when(any_bad, F.lit(BAD)).otherwise(F.lit(VALID))
    typed = F.struct(*[F.col(f"_v{i}").alias(c.name) for i, c in enumerate(spec.columns)])
    return step.select(*kept, status.alias("status"), typed.alias("typed"))


def normalize_nulls(df: DataFrame, columns=None, markers=NULL_MARKERS) -> DataFrame:
    """Replace null markers by null in ``columns`` (default: every text column)."""
    names = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.select(
        *[F.when(~is_missing(F.col(c), markers), F.col(c)).alias(c) if c in names else F.col(c) for c in df.columns]
    )


def complete_rows(df: DataFrame, required, markers=NULL_MARKERS) -> DataFrame:
    """Rows where no required column is missing."""
    return df.where(~reduce(or_, [is_missing(F.col(c), markers) for c in required]))


def rejected_rows(df: DataFrame, required, markers=NULL_MARKERS) -> DataFrame:
    """Rows where some required column is missing; with :func:`complete_rows` it splits the input exactly."""
    return df.where(reduce(or_, [is_missing(F.col(c), markers) for c in required]))


def conform(df: DataFrame, spec: TableSpec, width_unit: str = "chars") -> DataFrame:
    """Bind the i-th column of ``df`` to the i-th table column and convert it to the declared type.

    Values that do not convert become null; use :func:`classify_lines` to tell them apart.
    """
    if len(df.columns) < len(spec.columns):
        raise ValueError(f"{spec.name} needs {len(spec.columns)} columns, got {len(df.columns)}")
    bound = df.select(*df.columns[: len(spec.columns)]).toDF(*spec.file_names)
    values = converted_values(spec, width_unit)
    return bound.select(*[values[c.name].alias(c.name) for c in spec.columns])


def quarantine_columns(spec: TableSpec, markers=NULL_MARKERS) -> list[Column]:
    """File columns as a reject zone keeps them: original text, missing fields null."""
    missing = missing_flags(spec, markers)
    return [
        F.when(~missing[c.file_name], F.col(c.file_name)).alias(c.file_name) for c in spec.columns
    ]


def clean_columns(spec: TableSpec) -> list[Column]:
    """File columns as the clean zone keeps them: integers as plain digits, other text as landed."""
    out = []
    for c in spec.columns:
        if isinstance(c.dtype, IntegralType):
            out.append(F.col(f"typed.{c.name}").cast("string").alias(c.file_name))
        else:
            out.append(F.col(c.file_name).alias(c.file_name))
    return out
