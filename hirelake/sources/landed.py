"""Reading landed files: headerless comma-separated text, every field as text.

Each line is bound by position to the table's file column names. Spark's own
CSV parser (``from_csv``) splits the fields, honouring quotes and doubled
quotes; a short line gets nulls for its missing fields, and an empty field is
null. Text after the comma that ends the last expected field is kept whole in
``overflow`` (null when the line has no further field), so lines with extra
fields can be quarantined instead of silently shifting columns.

A record ends at a line break outside quotes; a quoted field keeps its line
breaks. Whether a quote is open at some place depends on all quotes before it, so
each piece of a file reports how many of its lines hold an odd number of quotes,
and a running sum tells every piece how it begins. Many tasks can thus read one
large file. Files without such lines are read line by line.

Line numbers come from the scan itself: within one file split, lines keep
their order, so a line's number is its position in the split plus the number
of lines in the earlier splits of the same file. The per-split counts are
written first, so Spark knows their size when it joins them back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.session import scratch_path

# One CSV field: a quoted field with doubled quotes inside, or plain text up to a comma
# that does not start with a quote (so a quoted field is never re-read as plain text).
_FIELD = r'(?:"(?:[^"]++|"")*+"|(?:[^,"][^,]*+)?)'

# Options for Spark's CSV parser on landed lines: quotes escape themselves, spaces are kept.
# The parser sets up an input buffer for every line it is given; a small one keeps
# that cheap (longer lines are simply read in several chunks).
LANDED_CSV_OPTIONS = {
    "inputBufferSize": "4096",
    "multiLine": "true",
    "lineSep": "\n",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def overflow_text(line, n_fields: int):
    """Text after the comma that ends field ``n_fields``; null when the line has no more fields."""
    prefix = f"^(?:{_FIELD},){{{n_fields}}}"
    return F.when(line.rlike(prefix), F.regexp_extract(line, "(?s)" + prefix + r"(.*)\z", 1))


def parse_landed_lines(lines: DataFrame, names: Sequence[str], line_col: str = "value") -> DataFrame:
    """Split each text line into ``names`` (all strings) plus ``overflow``.

    Other columns of ``lines`` are kept in front. Blank lines are dropped.
    """
    schema = ", ".join(f"`{n}` string" for n in names)
    line = F.col(line_col)
    parsed = F.from_csv(line, schema, LANDED_CSV_OPTIONS)
    keep = [c for c in lines.columns if c != line_col]
    return lines.where(line != "").select(
        *keep,
        *[parsed[n].alias(n) for n in names],
        overflow_text(line, len(names)).alias("overflow"),
    )


# Lines of a file's text that one task puts together.
PIECE_LINES = 100_000


def _odd_quotes(line):
    """1 for a line with an odd number of quotes, else 0."""
    return (F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))) % 2


def join_broken_lines(lines: DataFrame) -> DataFrame:
    """Put records back together whose quoted fields hold line breaks.

    ``lines`` names the file by ``path``, its ``piece`` in file order, ``line_no`` and
    ``value``; other columns are kept from a record's first line. From a line with an
    odd number of quotes to the next such line, all lines are one record. A last
    quote that never closes joins nothing, so it can't hide the rest of the file.
    """
    marked = lines.withColumn("_odd", _odd_quotes(F.col("value")))
    so_far = Window.partitionBy("path").orderBy("piece")
    pieces = marked.groupBy("path", "piece").agg(F.sum("_odd").alias("_n"))
    pieces = pieces.select(
        "path",
        "piece",
        (F.sum("_n").over(so_far) - F.col("_n")).alias("_earlier"),
        F.sum("_n").over(Window.partitionBy("path")).alias("_total"),
    )
    here = Window.partitionBy("path", "piece").orderBy("line_no")
    counted = marked.withColumn("_here", F.sum("_odd").over(here)).join(pieces, ["path", "piece"])
    counted = counted.withColumn("_odds", F.col("_earlier") + F.col("_here"))
    never_closed = (F.col("_odds") == F.col("_total")) & (F.col("_total") % 2 == 1)
    broken = ((F.col("_odd") == 1) | (F.col("_odds") % 2 == 1)) & ~never_closed
    first_line = ["line_no", *[c for c in lines.columns if c not in ("path", "line_no", "value")]]
    parts = F.sort_array(F.collect_list(F.struct("line_no", "value")))
    joined = (
        counted.where(broken)
        .groupBy("path", F.floor((F.col("_odds") + 1) / 2).alias("_record"))
        .agg(
            F.min(F.struct(*first_line)).alias("_first"),
            F.array_join(F.transform(parts, lambda p: p["value"]), "\n").alias("value"),
        )
        .select("path", *[F.col(f"_first.{c}").alias(c) for c in first_line], "value")
    )
    return counted.where(~broken).select("path", *first_line, "value").unionByName(joined)


def _without_return(line):
    """The record without the carriage return of a CRLF line end."""
    return F.when(F.endswith(line, F.lit("\r")), F.substr(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def located_lines(text: DataFrame) -> DataFrame:
    """Lines of text files, read with ``lineSep`` LF, with their file and the split they stand in."""
    return text.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("src_file"),
        F.col("_metadata.file_block_start").alias("piece"),
        "value",
    )


def landed_records(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """``src_file, line_no, value`` of every record of whole files, given as :func:`located_lines`."""
    pos = lines.withColumn("_pos", F.monotonically_increasing_id())
    splits = pos.groupBy("path", "piece").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"), F.sum(_odd_quotes(F.col("value"))).alias("_odd")
    )
    before = Window.partitionBy("path").orderBy("piece")
    splits = splits.select("path", "piece", "_first", "_odd", (F.sum("_n").over(before) - F.col("_n")).alias("_offset"))
    kept = scratch_path(spark, "landed-splits")
    splits.write.parquet(kept)
    splits = spark.read.schema(splits.schema).parquet(kept)
    lines = pos.join(splits, ["path", "piece"]).select(
        "path", "piece", "src_file", (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).alias("line_no"), "value"
    )
    if not splits.where("_odd > 0").isEmpty():
        lines = join_broken_lines(lines)
    return lines.select("src_file", "line_no", _without_return(F.col("value")).alias("value"))


def read_landed(
    spark: SparkSession,
    path: str | Sequence[str],
    names: Sequence[str],
    with_line_numbers: bool = True,
) -> DataFrame:
    """Read landed files (a file, folder or glob) as rows of text fields.

    Columns: ``src_file`` (the file's name), ``line_no`` (from 1, the physical line
    on which the record begins; only with ``with_line_numbers``), then ``names`` in
    order and ``overflow``. Records end in LF or CRLF. No type is inferred.
    """
    paths = [path] if isinstance(path, str) else list(path)
    records = landed_records(spark, located_lines(spark.read.option("lineSep", "\n").text(paths)))
    return parse_landed_lines(records if with_line_numbers else records.drop("line_no"), names)


def parse_landed_texts(files: DataFrame, names: Sequence[str]) -> DataFrame:
    """Like :func:`read_landed` for files whose whole text is the column ``content``, by ``src_file``."""
    lines = files.select(F.col("src_file").alias("path"), F.posexplode(F.split("content", "\n")).alias("_at", "value"))
    pieces = lines.select(
        "path",
        F.floor(F.col("_at") / PIECE_LINES).alias("piece"),
        F.col("path").alias("src_file"),
        (F.col("_at") + 1).cast("long").alias("line_no"),
        "value",
    )
    records = join_broken_lines(pieces).select("src_file", "line_no", _without_return(F.col("value")).alias("value"))
    return parse_landed_lines(records, names)
