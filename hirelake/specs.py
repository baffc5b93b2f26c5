"""Table declarations of the hiring warehouse.

A :class:`TableSpec` holds everything the jobs need to know about a table:
its typed columns in order, the names its landed CSV file uses for the same
positions, which columns are required, how wide text may be, and the key.
Spark's Parquet tables do not enforce NOT NULL, widths or keys, so the load,
audit and restore jobs apply these rules themselves.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Width of every text column, in characters (VARCHAR(255)).
DEFAULT_WIDTH = 255

# Field values that count as missing in landed files, compared exactly (case and
# spaces matter). The empty string stands for an empty field.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


@dataclass(frozen=True)
class Column:
    """One table column and the name its landed file gives the same position."""

    name: str
    dtype: DataType
    file_name: str
    width: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """A declared table: ordered columns, required columns, text widths and key."""

    name: str
    columns: tuple[Column, ...]
    key: str = "id"
    required: tuple[str, ...] = field(default=())
    # Column each written file is sorted by, so Parquet row-group statistics let range
    # filters on it skip most of the table; None to write rows as they come.
    cluster_by: str | None = None

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def file_names(self) -> list[str]:
        return [c.file_name for c in self.columns]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def required_columns(self) -> list[str]:
        return list(self.required) if self.required else self.names

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.dtype.simpleString()}" for c in self.columns)


JOBS = TableSpec(
    "jobs",
    (
        Column("id", IntegerType(), "id"),
        Column("job", StringType(), "job", DEFAULT_WIDTH),
    ),
)

DEPARTMENTS = TableSpec(
    "departments",
    (
        Column("id", IntegerType(), "id"),
        Column("departament", StringType(), "department", DEFAULT_WIDTH),
    ),
)

HIRED_EMPLOYEES = TableSpec(
    "hired_employees",
    (
        Column("id", LongType(), "id"),
        Column("name", StringType(), "name", DEFAULT_WIDTH),
        Column("fecha", TimestampNTZType(), "datetime"),
        Column("departament_id", IntegerType(), "deparment_id"),
        Column("job_id", IntegerType(), "job_id"),
    ),
    cluster_by="fecha",
)

# The shipped tables, in the order the load and backup actions visit them.
PRESETS: dict[str, TableSpec] = {s.name: s for s in (JOBS, DEPARTMENTS, HIRED_EMPLOYEES)}


def spec_for(name: str) -> TableSpec:
    """Return the declaration of a shipped table; unknown names raise KeyError."""
    if name not in PRESETS:
        raise KeyError(f"no declaration for table {name!r}")
    return PRESETS[name]
