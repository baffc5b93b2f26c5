"""Remove lines that occur, exactly or nearly, more than once in a corpus.

Lines are compared by their character shingles. The MinHash signature samples the
shingles that begin at a word start and keeps the smallest hashes. Lines with few or
long words have too few of those, so they get a second signature from all their
shingles. Bands of the hashes propose pairs of lines, the pairs are compared by the
Jaccard similarity of all their shingles, and connected components of similar lines
keep their first occurrence only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.similar_sets import similar_groups
from hirelake.llm.tables import concluded, read, staged

# Length of a character shingle when lines are compared.
SHINGLE = 5

# A sampled shingle runs from a word start this many characters into the next word.
RUN_ON = 4

# Signature length, and how many neighbours in the order of the signature make a band. Two lines that
# have 0.8 of the hashed shingles in common share a band with probability 0.98, two with 0.2 in 0.08.
SMALLEST = 12
BAND = 3

# Lines of fewer words, or of more characters a word, are also signed by all their shingles.
FEW_WORDS = 12
LONG_WORDS = 10

SIMILARITY = 0.8

# In bands with more lines than this outside the largest group, pairs are found by the lines' rarest shingles
# instead of comparing all.
CROWD = 5000

# Scripts written without spaces; there every character starts a word.
UNSPACED = r"[฀-໿က-႟ក-៿぀-ヿ㐀-鿿]"


def _words(line: Column) -> Column:
    # Plain ASCII lines, as long in bytes as in characters, need no search for such scripts.
    return F.when((F.octet_length(line) > F.length(line)) & line.rlike(UNSPACED), F.split(line, f" |(?={UNSPACED})")).otherwise(F.split(line, " "))


def _smallest(hashes: Column) -> Column:
    """The smallest hashes in their order, shortened to 32 bits; a band joins several, so that is enough."""
    return F.transform(F.slice(F.sort_array(hashes), 1, SMALLEST), lambda h: F.hash(h))


def _signature(words: Column) -> Column:
    """The smallest hashes of the shingles that begin at the words."""
    following = F.slice(words, 2, F.greatest(F.size(words), F.lit(1)))
    return _smallest(F.array_distinct(F.zip_with(words, following, lambda a, b: F.xxhash64(a, F.left(b, F.lit(RUN_ON))))))


def _full_signature(line: Column, words: Column) -> Column:
    """The smallest hashes of all shingles of a line with few or long words; empty for other lines."""
    sparse = (F.size(words) < FEW_WORDS) | (F.length(line) > LONG_WORDS * F.size(words))
    return F.when(sparse, _smallest(_shingles(line))).otherwise(F.array().cast("array<int>"))


def _bands(signature: Column) -> Column:
    """A key for each run of ``BAND`` neighbours, or null; a shorter signature is one band."""
    runs = [
        F.when(F.size(signature) >= at + BAND, F.xxhash64(*[signature[at + i] for i in range(BAND)]))
        for at in range(SMALLEST - BAND + 1)
    ]
    short = F.when(F.size(signature).between(1, BAND - 1), F.xxhash64(signature))
    return F.array(short, *runs)


def _shingles(line: Column) -> Column:
    """Hashes of all character shingles of a line; a shorter line is one shingle."""
    parts = F.when(F.length(line) <= SHINGLE, F.array(line)).otherwise(
        F.regexp_extract_all(line, F.lit(f"(?s)(?=(.{{{SHINGLE}}}))"), F.lit(1))
    )
    return F.array_distinct(F.transform(parts, lambda p: F.xxhash64(p)))


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def repeated_lines(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``(row, lines)``: per row of ``docs``, by hash of id and text, the numbers of the lines to remove (from 0)."""
    return concluded(lambda: _repeated_lines(docs, threshold), "repeated-lines")


def _repeated_lines(docs: DataFrame, threshold: float) -> DataFrame:
    # The key is taken before the lines are spread out, so that no line carries the whole text.
    split = docs.where("text IS NOT NULL").select("doc_id", _row_key().alias("row"), F.split("text", "\n").alias("lines"))
    lines = split.select("doc_id", "row", F.posexplode("lines").alias("at", "line"))
    filled = lines.where(F.trim("line") != "").withColumn("node", F.xxhash64("line"))
    place = F.struct(F.isnull("doc_id").alias("none"), "doc_id", "row", "at")
    distinct = filled.groupBy("node").agg(F.min(place).alias("first"), F.count("*").alias("times"), F.first("line").alias("line"))
    nodes = staged(
        distinct.withColumn("words", _words(F.col("line"))).select(
            "node",
            "first",
            "times",
            "line",
            _signature(F.col("words")).alias("signature"),
            _full_signature(F.col("line"), F.col("words")).alias("full"),
        ),
        "distinct-lines",
    )

    def items_of(wanted: DataFrame) -> DataFrame:
        return nodes.join(wanted, "node", "left_semi").select("node", F.col("line").alias("item"))

    bands = F.concat(_bands(F.col("signature")), _bands(F.col("full")))
    groups = similar_groups(nodes.select("node", bands.alias("bands")), items_of, _shingles, threshold, CROWD)
    placed = nodes.select("node", "first", "times").join(groups, "node", "left").withColumn("class", F.coalesce("component", "node"))
    kept = placed.groupBy("class").agg(F.min("first").alias("kept"), F.sum("times").alias("all"))
    repeated = placed.join(kept.where("all > 1"), "class").select("node", "kept")
    return (
        filled.select("row", "at", "node")
        .join(repeated, "node")
        .where((F.col("row") != F.col("kept.row")) | (F.col("at") != F.col("kept.at")))
        .groupBy("row")
        .agg(F.collect_set("at").alias("lines"))
    )


def deduplicate_lines(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``docs`` without repeated lines, and ``removed_lines``, the number of lines taken out of each.

    Of each group of equal or similar lines (linked by a Jaccard similarity of at
    least ``threshold``) the first by document id and line number stays. Blank
    lines stay. A document all of whose lines are repeated keeps an empty text.
    Null text stays null. Rows equal in id and text count as one document, and
    null ids come last. A column named ``removed_lines`` is replaced. An empty table gives no rows.
    """
    repeated = repeated_lines(docs, threshold).select(F.col("row").alias("_row"), F.col("lines").alias("_lines"))
    rest = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(F.col("_lines"), i))
    return (
        docs.withColumn("_row", _row_key())
        .join(repeated, "_row", "left")
        .withColumn("text", F.when(F.col("_lines").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")))
        .select(*[c for c in docs.columns if c != "removed_lines"], F.coalesce(F.size("_lines"), F.lit(0)).alias("removed_lines"))
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder with its text freed of repeated lines."""
    docs = read(spark, folder, "documents")
    return deduplicate_lines(docs.select("doc_id", "text"))
