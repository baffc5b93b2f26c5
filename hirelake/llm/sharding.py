"""Cut a corpus into shards of near-equal size without parting equal texts.

Documents are ordered by a hash of their text and summed into slices of the hash
range. A slice is atomic, so equal texts share a shard. Over the ordered slice
sizes, a binary search finds the smallest shard capacity for which filling
shards in order needs no more shards than asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.llm.tables import read, staged

# Slices of the hash range. They bound the search, however many documents there are.
SLICES = 16384

# Documents of a shard are numbered in this many separate cells.
CELLS = 1024

# Bytes a stored row takes besides its text.
ROW_BYTES = 16


def _shards_needed(sizes: Column, capacity: Column) -> Column:
    """Shards that filling in order takes; each holds at most ``capacity``."""
    start = F.struct(F.lit(1).alias("shards"), F.lit(0).cast("long").alias("fill"))

    def put(state: Column, size: Column) -> Column:
        fits = state["fill"] + size <= capacity
        return F.struct(
            (state["shards"] + F.when(fits, 0).otherwise(1)).alias("shards"),
            (F.when(fits, state["fill"]).otherwise(F.lit(0).cast("long")) + size).alias("fill"),
        )

    return F.aggregate(sizes, start, put, lambda s: s["shards"])


def smallest_capacity(sizes: Column, shards: int) -> Column:
    """The least capacity with which the ordered ``sizes`` fit into ``shards`` contiguous shards."""
    total = F.aggregate(sizes, F.lit(0).cast("long"), lambda a, x: a + x)
    largest = F.array_max(sizes)
    even = F.ceil(total / shards)
    bounds = F.struct(F.greatest(largest, even).alias("low"), (even + largest).alias("high"))

    def halve(b: Column, _: Column) -> Column:
        middle = F.floor((b["low"] + b["high"]) / 2)
        enough = _shards_needed(sizes, middle) <= shards
        done = b["low"] >= b["high"]
        return F.when(done, b).otherwise(
            F.struct(
                F.when(enough, b["low"]).otherwise(middle + 1).alias("low"),
                F.when(enough, middle).otherwise(b["high"]).alias("high"),
            )
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(62)), bounds, halve, lambda b: b["high"])


def _tail_needs(sizes: Column, capacity: Column) -> Column:
    """For each place, the fewest shards that hold everything from there to the end."""
    start = F.struct(
        F.lit(1).alias("shards"), F.lit(0).cast("long").alias("fill"), F.array().cast("array<int>").alias("needs")
    )

    def put(state: Column, size: Column) -> Column:
        fits = state["fill"] + size <= capacity
        count = state["shards"] + F.when(fits, 0).otherwise(1)
        return F.struct(
            count.alias("shards"),
            (F.when(fits, state["fill"]).otherwise(F.lit(0).cast("long")) + size).alias("fill"),
            F.array_append(state["needs"], count).alias("needs"),
        )

    return F.reverse(F.aggregate(F.reverse(sizes), start, put, lambda s: s["needs"]))


def _cuts(slices: Column, shards: int) -> Column:
    """The slices at which a new shard starts.

    A shard ends when the next slice would exceed the capacity, or once it has
    its fair part of what is left and the rest still fits into the other shards.
    """
    start = F.struct(
        F.array().cast("array<bigint>").alias("cuts"),
        F.lit(0).cast("long").alias("fill"),
        F.col("_total").alias("left"),
    )

    def put(state: Column, s: Column) -> Column:
        others = F.lit(shards - 1) - F.size(state["cuts"])
        fair = state["left"] / (others + 1)
        full = state["fill"] + s["bytes"] > F.col("_capacity")
        served = (state["fill"] + s["bytes"] / 2 > fair) & (s["needs"] <= others)
        cut = (state["fill"] > 0) & (others > 0) & (full | served)
        return F.struct(
            F.when(cut, F.array_append(state["cuts"], s["slice"])).otherwise(state["cuts"]).alias("cuts"),
            (F.when(cut, F.lit(0).cast("long")).otherwise(state["fill"]) + s["bytes"]).alias("fill"),
            F.when(cut, state["left"] - state["fill"]).otherwise(state["left"]).alias("left"),
        )

    return F.aggregate(slices, start, put, lambda s: s["cuts"])


def slice_shards(sizes: DataFrame, shards: int) -> DataFrame:
    """``(slice, shard)`` for the slice sizes ``(slice, bytes)``; as few rows as there are slices."""
    in_order = sizes.agg(F.array_sort(F.collect_list(F.struct("slice", "bytes"))).alias("_slices"))
    needs = F.arrays_zip(
        F.col("_slices.slice").alias("slice"), F.col("_bytes").alias("bytes"), F.col("_needs").alias("needs")
    )
    return (
        in_order.where(F.size("_slices") > 0)
        .withColumn("_bytes", F.col("_slices.bytes"))
        .withColumn("_total", F.aggregate("_bytes", F.lit(0).cast("long"), lambda a, x: a + x))
        .withColumn("_capacity", smallest_capacity(F.col("_bytes"), shards))
        .withColumn("_needs", _tail_needs(F.col("_bytes"), F.col("_capacity")))
        .withColumn("_cuts", _cuts(needs, shards))
        .select("_cuts", F.explode("_slices.slice").alias("slice"))
        .select("slice", F.size(F.filter("_cuts", lambda c: c <= F.col("slice"))).alias("shard"))
    )


def shard(docs: DataFrame, shards: int, slices: int = SLICES, cells: int = CELLS) -> DataFrame:
    """Put every document into one of ``shards`` shards and number the documents of each.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus ``ROW_BYTES``),
    ``text_crc32``, ``shard`` and ``slot`` (0, 1, 2... within the shard). Equal
    texts share a shard; null counts as the empty text. A text that alone
    exceeds an even part makes its shard larger. Equal rows get slots of their
    own, and an empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = staged(
        docs.select(
            "doc_id",
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.pmod(F.xxhash64(text), F.lit(slices)).alias("slice"),
            F.pmod(F.xxhash64("doc_id"), F.lit(cells)).alias("_cell"),
        ),
        "shard-sizes",
    )
    places = staged(slice_shards(sized.groupBy("slice").agg(F.sum("size").alias("bytes")), shards), "shard-slices")
    placed = sized.join(places, "slice")
    earlier = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "_cell")
        .count()
        .select("shard", "_cell", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    )
    within = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy("doc_id", "text_crc32", "size"))
    return (
        placed.withColumn("_within", within - 1)
        .join(starts, ["shard", "_cell"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("_start") + F.col("_within")).alias("slot"))
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the folder in 40 shards of near-equal bytes."""
    placed = shard(read(spark, folder, "documents"), 40)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
