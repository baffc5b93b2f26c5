"""Turning table rows into snapshot records.

A snapshot keeps four field types: 32-bit ``int`` for every integer column,
``float`` for floating columns, ``boolean`` and ``string`` for everything
else. Columns that hold timestamps or dates, or whose lower-cased name
contains one of the date hints, are rewritten as ``yyyy-MM-dd HH:mm:ss`` text
of their wall clock with the fraction truncated; text in such columns is
first read as a time under the landed-file rules. Every field may be null.

A value that a snapshot cannot hold (an integer outside 32 bits, or a
non-null date-named value that is no readable time) fails the job that
writes the records, inside the same pass, so no extra scan is needed and
nothing is committed.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from hirelake.functions.times import parse_time_text, whole_second_text
from hirelake.specs import TableSpec

# Lower-cased column-name fragments that mark a column as holding dates.
DATE_HINTS = ("fecha", "date", "datetime")
# Namespace of every snapshot record schema.
SNAPSHOT_NAMESPACE = "hirelake.backup"

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def is_date_column(name: str, dtype: DataType, hints: Sequence[str] = DATE_HINTS) -> bool:
    """True for columns that get the date rewrite: time types, or a hint in the lower-cased name."""
    if isinstance(dtype, (TimestampType, TimestampNTZType, DateType)):
        return True
    lowered = name.lower()
    return any(h in lowered for h in hints)


def snapshot_type(name: str, dtype: DataType, hints: Sequence[str] = DATE_HINTS) -> str:
    """The snapshot field type of a column: ``int``, ``float``, ``boolean`` or ``string``."""
    if is_date_column(name, dtype, hints):
        return "string"
    if isinstance(dtype, IntegralType):
        return "int"
    if isinstance(dtype, (FloatType, DoubleType)):
        return "float"
    if isinstance(dtype, BooleanType):
        return "boolean"
    return "string"


def record_schema(schema: StructType, table: str, hints: Sequence[str] = DATE_HINTS) -> dict:
    """The Avro record schema a snapshot of a table with ``schema`` uses."""
    return {
        "type": "record",
        "name": table,
        "namespace": SNAPSHOT_NAMESPACE,
        "doc": f"Snapshot of table {table}",
        "fields": [{"name": f.name, "type": [snapshot_type(f.name, f.dataType, hints), "null"]} for f in schema.fields],
    }


def reader_schema(spec: TableSpec, renamed: Mapping[str, str], added: Mapping[str, object]) -> dict:
    """The Avro schema that reads a snapshot of an older declaration under today's column names.

    ``renamed`` gives the old name of a column as an alias, ``added`` the value of a
    column that the snapshot doesn't have.
    """
    schema = record_schema(spec.schema, spec.name)
    for entry in schema["fields"]:
        name = entry["name"]
        if name in renamed:
            entry["aliases"] = [renamed[name]]
        if name in added:
            entry["default"] = added[name]
    return schema


def record_schema_rows(schema: StructType, table: str, hints: Sequence[str] = DATE_HINTS) -> list[tuple]:
    """``(table_name, position, field, avro_type, nullable)`` per column, positions from 1."""
    return [
        (table, i + 1, f.name, snapshot_type(f.name, f.dataType, hints), True)
        for i, f in enumerate(schema.fields)
    ]


def _date_text(col: Column, dtype: DataType) -> Column:
    if isinstance(dtype, (TimestampType, TimestampNTZType, DateType)):
        return whole_second_text(col)
    return whole_second_text(parse_time_text(col.cast("string")))


def normalize_dates(df: DataFrame, hints: Sequence[str] = DATE_HINTS) -> DataFrame:
    """Rewrite date columns as whole-second text; unreadable values become null, other columns stay."""
    return df.select(
        *[
            _date_text(F.col(f.name), f.dataType).alias(f.name) if is_date_column(f.name, f.dataType, hints) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def snapshot_records(df: DataFrame, table: str, hints: Sequence[str] = DATE_HINTS) -> tuple[DataFrame, str]:
    """Records to write for a snapshot of ``df``, and their Avro schema as JSON.

    Values a snapshot cannot hold raise an error when the records are computed.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        kind = snapshot_type(f.name, f.dataType, hints)
        if is_date_column(f.name, f.dataType, hints):
            text = _date_text(c, f.dataType)
            out = F.when(
                c.isNotNull() & text.isNull(),
                F.raise_error(F.concat(F.lit(f"{table}.{f.name}: not a readable time: "), c.cast("string"))),
            ).otherwise(text)
        elif kind == "int":
            out = F.when(
                (c < INT_MIN) | (c > INT_MAX),
                F.raise_error(F.concat(F.lit(f"{table}.{f.name}: outside 32 bits: "), c.cast("string"))),
            ).otherwise(c.cast("int"))
        elif kind == "float":
            out = c.cast("float")
        elif kind == "boolean":
            out = c.cast("boolean")
        else:
            out = c.cast("string")
        cols.append(out.alias(f.name))
    return df.select(*cols), json.dumps(record_schema(df.schema, table, hints))
