"""Mix sources to target weights along a time-varying curriculum.

Every source has a schedule of weights over the training run, from 0 (start)
to 1 (end). The integral of a schedule is the source's share of the mix. Within
a source, documents stand in a fixed shuffled order on a ring of words. The mix
walks that ring until the source's target is met, so a source is repeated or cut
short as its target asks. The cumulative demand for the source's words, inverted,
gives each document its position in the run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.llm.tables import read, staged

WORD = r"[^\x20\x09-\x0D]+"

# Weights at the start and the end of the run, dealt to the sources in turn. Their means are 1, 2 and 3.
CURRICULUM = ((1.5, 0.5), (2.0, 2.0), (1.5, 4.5))

# A source's words are used at most this often.
MAX_REPEATS = 3

# Running sums over a source are split into this many hash cells, so that no task holds a whole source.
CELLS = 1024


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _source_key(source: Column) -> Column:
    # Sorts by code point with null last, and joins null with null.
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source.cast("string")))


def repeating_schedule(sources: DataFrame, curriculum: Sequence[tuple[float, float]] = CURRICULUM) -> DataFrame:
    """``(source, at, weight)``: sources by code point, null last, take the ramps of ``curriculum`` in turn."""
    named = sources.select("source").distinct().withColumn("_key", _source_key(F.col("source")))
    turn = (F.row_number().over(Window.orderBy("_key")) - 1) % len(curriculum)
    ramps = F.array(*[F.array(F.lit(float(a)), F.lit(float(b))) for a, b in curriculum])
    ramp = F.element_at(ramps, (turn + 1).cast("int"))
    return named.withColumn("_ramp", ramp).select("source", F.posexplode("_ramp").alias("at", "weight")).withColumn(
        "at", F.col("at").cast("double")
    )


def _integrated(schedule: DataFrame) -> DataFrame:
    """Per source: its weight (the integral) and the linear segments of its schedule."""
    by_time = Window.partitionBy("_key").orderBy("at")
    length = F.col("until") - F.col("at")
    segments = (
        schedule.withColumn("_key", _source_key(F.col("source")))
        .withColumn("until", F.lead("at").over(by_time))
        .withColumn("then", F.lead("weight").over(by_time))
        .where("until IS NOT NULL")
        .withColumn("area", length * (F.col("weight") + F.col("then")) / 2)
        .withColumn("before", F.sum("area").over(by_time) - F.col("area"))
        .withColumn("slope", (F.col("then") - F.col("weight")) / length)
    )
    return segments.groupBy("_key").agg(
        F.sum("area").alias("_weight"),
        F.array_sort(F.collect_list(F.struct("before", "at", "weight", "slope"))).alias("_segments"),
    )


def _targets(sizes: DataFrame, schedule: DataFrame, max_repeats: int) -> DataFrame:
    """Split all words over the sources by weight, none above ``max_repeats`` times its size.

    The excess of capped sources goes to the others by weight. That ends at one
    level L with target = min(cap, L * weight). With the sources ordered by
    cap / weight, L is the largest level that any number of leading capped sources gives.
    """
    cap = F.col("_source_size") * max_repeats
    everything = Window.partitionBy()
    earlier = Window.orderBy(F.col("_cap") / F.col("_weight"), "_key").rowsBetween(Window.unboundedPreceding, -1)
    return (
        sizes.groupBy("_key")
        .agg(F.sum("_words").alias("_source_size"))
        .join(_integrated(schedule), "_key")
        .where("_weight > 0")
        .withColumn("_cap", cap)
        .withColumn("_capped", F.coalesce(F.sum("_cap").over(earlier), F.lit(0)))
        .withColumn("_passed", F.coalesce(F.sum("_weight").over(earlier), F.lit(0.0)))
        .withColumn("_total", F.sum("_source_size").over(everything))
        .withColumn("_weights", F.sum("_weight").over(everything))
        .withColumn(
            "_level",
            F.max((F.col("_total") - F.col("_capped")) / (F.col("_weights") - F.col("_passed"))).over(everything),
        )
        .select(
            "_key",
            "_source_size",
            "_segments",
            "_weight",
            F.least(F.col("_cap").cast("double"), F.col("_level") * F.col("_weight")).alias("_target"),
        )
    )


def _moment(share: Column) -> Column:
    """The time at which ``share`` (0 to 1) of a source's demand has been met."""
    area = share * F.col("_weight")
    reached = F.filter("_segments", lambda s: s["before"] <= area)
    last = F.element_at(reached, -1)
    rest = area - last["before"]
    root = F.sqrt(F.greatest(last["weight"] * last["weight"] + 2 * last["slope"] * rest, F.lit(0.0)))
    divisor = last["weight"] + root
    return last["at"] + F.when(divisor > 0, 2 * rest / divisor).otherwise(0.0)


def measured(docs: DataFrame) -> DataFrame:
    """Add to each document its words (``_words``) and its place in the shuffled order (``_order``)."""
    return docs.select("*", word_count(F.col("text")).alias("_words"), F.xxhash64("doc_id", "text").alias("_order"))


def plan_mix(
    docs: DataFrame, schedule: DataFrame | None = None, max_repeats: int = MAX_REPEATS, cells: int = CELLS
) -> DataFrame:
    """Add to each document, as ``measured`` returns it, what the mix takes of it.

    Adds ``size`` (words), ``source_size``, ``target`` (words the mix takes of
    the source), ``taken`` (words it takes of this document, repeats counted),
    ``copies`` (times it is begun) and ``position`` (time of its first copy,
    null when it isn't used). ``schedule`` has rows ``(source, at, weight)``
    with ``at`` from 0 to 1; by default the sources take the ramps of
    ``CURRICULUM`` in turn. Sources without a positive weight are left out.

    Null text has no words; null sources form a source of their own. Equal rows
    are documents of their own, each with its place in the order. An empty
    table gives an empty result. Other columns pass through; one named like an
    added column is replaced.
    """
    added = ["size", "source_size", "target", "taken", "copies", "position"]
    keyed = docs.drop(*added).select(
        "*", _source_key(F.col("source")).alias("_key"), F.pmod("_order", F.lit(cells)).alias("_cell")
    )
    sums = staged(keyed.groupBy("source", "_key", "_cell").agg(F.sum("_words").alias("_words")), "mix-cells")
    targets = _targets(sums, repeating_schedule(sums) if schedule is None else schedule, max_repeats)
    before_cell = Window.partitionBy("_key").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    places = sums.select(
        "_key", "_cell", F.coalesce(F.sum("_words").over(before_cell), F.lit(0)).alias("_cell_start")
    ).join(targets, "_key")
    before = Window.partitionBy("_key", "_cell").orderBy("_order", "doc_id", "_words")
    budget = F.round("_target").cast("long")
    full = F.when(F.col("_source_size") > 0, F.floor(budget / F.col("_source_size"))).otherwise(0).cast("long")
    return (
        keyed.withColumn("_within", F.sum("_words").over(before.rowsBetween(Window.unboundedPreceding, 0)))
        .join(places, ["_key", "_cell"])
        .withColumn("_start", F.col("_cell_start") + F.col("_within") - F.col("_words"))
        .withColumn("_full", full)
        .withColumn("_rest", budget - F.col("_full") * F.col("_source_size"))
        .withColumn("size", F.col("_words"))
        .withColumn("source_size", F.col("_source_size"))
        .withColumn("target", F.col("_target"))
        .withColumn(
            "taken",
            F.col("_full") * F.col("size")
            + F.greatest(F.lit(0), F.least(F.col("size"), F.col("_rest") - F.col("_start"))),
        )
        .withColumn("copies", F.col("_full") + (F.col("_start") < F.col("_rest")).cast("long"))
        .withColumn("position", F.when(F.col("copies") > 0, _moment(F.col("_start") / F.col("_target"))))
        .select(*[c for c in docs.columns if c not in added], *added, "_start", "_weight", "_segments")
    )


def mix(docs: DataFrame, schedule: DataFrame | None = None, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The training order: one row per copy the mix uses, range-sorted by position.

    Returns the columns of ``docs``. A copy that the target cuts short is kept whole.
    """
    rows = docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("_document"))
    pass_start = F.col("_pass") * F.col("source_size") + F.col("_start")
    return (
        plan_mix(measured(rows), schedule, max_repeats)
        .where("copies > 0")
        .withColumn("_pass", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
        .withColumn("_at", _moment(F.least(pass_start / F.col("target"), F.lit(1.0))))
        .orderBy("_at", F.xxhash64("doc_id"))
        .select("_document.*")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document of the folder, in training order; unused documents come last."""
    docs = staged(measured(read(spark, folder, "documents")).select("doc_id", "source", "_words", "_order"), "mix-sizes")
    columns = ["doc_id", "size", "source_size", "target", "taken", "copies", "position"]
    return plan_mix(docs).select(*columns).orderBy(F.col("position").asc_nulls_last(), F.xxhash64("doc_id"))
