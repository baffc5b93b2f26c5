"""Group sets whose Jaccard similarity reaches a threshold, given signature bands that similar sets tend to share.

A band shared by many sets isn't expanded into all its pairs. First each set is
compared with one leader of each of its bands: the member that shares bands with
the most others, which stands near the middle of its group. Links found that way
join most members. Those that are still outside are compared with a few more members
of the band, which joins groups whose sets are barely similar enough. Afterwards only
pairs that share a band and are still in different groups are compared, all of them,
so no link that the bands show is lost. A short mask of each set gives a lower bound
of the difference of two sets, so that only pairs that may be similar leave these
comparisons. Where a passage common to many
sets fills bands with unlike ones, all pairs would still be too many. The sets of such
crowded bands are joined on their rarest elements: similar sets must have one of them
in common, so this finds every similar pair.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.components import connected_components
from hirelake.llm.tables import concluded, staged

# Keeps rounding errors from cutting off a pair exactly at the threshold.
SLACK = 1e-6

# Members of a band with which all that are outside its largest group are compared, before pairs of those are.
DELEGATES = 16

# Columns of 64 bits each that make up the mask of a set.
MASK = [f"mask{i}" for i in range(16)]


def _links(pairs: DataFrame, items: DataFrame, as_set: Callable[[Column], Column], threshold: float) -> DataFrame:
    """The pairs ``(a, b)`` whose sets have at least the Jaccard similarity ``threshold``."""
    left = items.select(F.col("node").alias("a"), F.col("item").alias("_a"))
    right = items.select(F.col("node").alias("b"), F.col("item").alias("_b"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .select("a", "b", as_set(F.col("_a")).alias("_a"), as_set(F.col("_b")).alias("_b"))
        .withColumn("_common", F.size(F.array_intersect("_a", "_b")))
        .where(F.col("_common") >= threshold * (F.size("_a") + F.size("_b") - F.col("_common")))
        .select("a", "b")
    )


def _pair(one: str, other: str) -> list:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def _rare_pairs(crowded: DataFrame, items: DataFrame, as_set: Callable[[Column], Column], threshold: float) -> DataFrame:
    """Pairs ``(a, b)`` of different components, among them all with at least the similarity ``threshold``.

    All sets order their elements alike, from the rarest to the most frequent.
    Similar sets have so much in common that their first common element stands
    near the beginning of both, and nearer still in the smaller set. Only these
    beginnings are joined.
    """
    sets = items.join(crowded, "node").select("node", "component", as_set(F.col("item")).alias("set"))
    elements = staged(
        sets.select("node", "component", F.size("set").alias("size"), F.explode("set").alias("element")), "crowded-elements"
    )
    times = elements.groupBy("element").agg(F.count("*").alias("times")).where("times > 1")
    ordered = (
        elements.join(times, "element")
        .groupBy("node", "component", "size")
        .agg(F.sort_array(F.collect_list(F.struct("times", "element"))).alias("shared"))
        # Elements that no other set has come first in the order, but can't match.
        .withColumn("alone", F.col("size") - F.size("shared"))
    )
    reach = F.floor((1 - threshold) * F.col("size") + SLACK).cast("int") + 1 - F.col("alone")
    beginnings = staged(
        ordered.where(reach > 0)
        .select("node", "component", "size", "alone", F.posexplode(F.slice("shared", F.lit(1), reach)).alias("turn", "entry"))
        .select("node", "component", "size", F.col("entry.element").alias("element"), (F.col("alone") + F.col("turn")).alias("at")),
        "rare-elements",
    )
    spread = beginnings.groupBy("element").agg(F.min("component").alias("_low"), F.max("component").alias("_high"))
    larger = beginnings.join(spread.where("_low < _high"), "element", "left_semi")
    smaller = larger.where(F.col("at") <= (1 - threshold) / (1 + threshold) * F.col("size") + SLACK).select(
        "element", *[F.col(c).alias(f"_{c}") for c in ("node", "component", "size", "at")]
    )
    # The first common element and all that follow it must suffice for the similarity.
    most = F.least(F.col("size") - F.col("at"), F.col("_size") - F.col("_at"))
    needed = threshold / (1 + threshold) * (F.col("size") + F.col("_size")) - SLACK
    return (
        larger.join(smaller, "element")
        .where("component <> _component AND (_size < size OR (_size = size AND _node < node))")
        .where(most >= needed)
        .select(*_pair("node", "_node"))
        .distinct()
    )


def _masks(items: DataFrame, as_set: Callable[[Column], Column]) -> DataFrame:
    """``node, size`` and the mask of each set; every element turns over one bit of the mask."""
    elements = items.select("node", F.explode(as_set(F.col("item"))).alias("element"))
    word = F.shiftright("element", 6).bitwiseAND(len(MASK) - 1)
    bit = F.expr("shiftleft(1L, cast(element & 63 AS int))")
    words = [F.bit_xor(F.when(word == i, bit).otherwise(F.lit(0).cast("long"))).alias(m) for i, m in enumerate(MASK)]
    return elements.groupBy("node").agg(F.count("*").alias("size"), *words)


def _gap() -> Column:
    """How many elements two sets differ in at least: the bits in which their masks differ."""
    return sum((F.bit_count(F.col(m).bitwiseXOR(F.col(f"_{m}"))) for m in MASK), F.lit(0))


def _may_be_similar(threshold: float) -> Column:
    """False for sets that differ in more elements than similar ones of their sizes can."""
    return _gap() <= (1 - threshold) / (1 + threshold) * (F.col("size") + F.col("_size")) + SLACK


def _side(sets: DataFrame, *keys: str) -> DataFrame:
    """The other set of a pair: its columns with an underscore before their names, except ``keys``."""
    return sets.select(*keys, *[F.col(c).alias(f"_{c}") for c in ("node", "component", "size", *MASK)])


def _candidate() -> list:
    groups = [F.least("component", "_component").alias("one"), F.greatest("component", "_component").alias("other")]
    return [*_pair("node", "_node"), *groups, (_gap() / (F.col("size") + F.col("_size"))).alias("gap")]


def _mixed_bands(members: DataFrame, links: DataFrame) -> DataFrame:
    """``band, node, component, home, outside`` of the bands whose members are in different groups.

    ``home`` is the group with most members of the band, ``outside`` the number of its other members.
    """
    placed = members.join(connected_components(links), "node", "left").select(
        "band", "node", F.coalesce("component", "node").alias("component")
    )
    groups = placed.groupBy("band", "component").agg(F.count("*").alias("n"))
    mixed = groups.groupBy("band").agg(
        F.max(F.struct("n", "component"))["component"].alias("home"), (F.sum("n") - F.max("n")).alias("outside")
    )
    return staged(placed.join(mixed.where("outside > 0"), "band").select("band", "node", "component", "home", "outside"), "mixed-bands")


def _apart_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs of different groups that share a band and may be similar: ``a, b``, their groups and the gap of their masks.

    One set of such a pair is outside the band's home group, so only those are compared with all.
    """
    outside = _side(sets.where("component <> home"), "band")
    return (
        sets.join(outside, "band")
        .where("component <> _component AND (component = home OR component < _component)")
        .where(_may_be_similar(threshold))
        .select(*_candidate())
    )


def _delegate_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``(a, b)`` that may be similar, of sets outside their band's home group with delegates of the band.

    Each set is paired with the nearest delegate of each other group.
    """
    turn = F.pmod(F.xxhash64("node"), F.lit(DELEGATES))
    chosen = sets.groupBy("band", turn.alias("turn")).agg(F.min("node").alias("node")).select("band", "node")
    delegates = _side(sets.join(chosen, ["band", "node"], "left_semi"), "band")
    return (
        sets.where("component <> home")
        .join(delegates, "band")
        .where("component <> _component")
        .where(_may_be_similar(threshold))
        .groupBy("node", "_component")
        .agg(F.min(F.struct(_gap().alias("gap"), "_node"))["_node"].alias("_node"))
        .select(*_pair("node", "_node"))
        .distinct()
    )


def _links_of_groups(
    apart: DataFrame, items: DataFrame, as_set: Callable[[Column], Column], threshold: float
) -> DataFrame:
    """Links among the candidate pairs ``apart`` that join all groups which any of the pairs joins.

    First each group is compared with the nearest other one, by their nearest pair.
    Most groups are joined by that, and only pairs of groups that are still apart remain.
    """
    group = F.explode(F.array("one", "other")).alias("group")
    nearest = apart.select("*", group).groupBy("group").agg(F.min(F.struct("gap", "a", "b", "one", "other")).alias("pair"))
    closest = staged(nearest.select("pair.a", "pair.b", "pair.one", "pair.other").distinct(), "closest-pairs")
    found = staged(_links(closest.select("a", "b"), items, as_set, threshold), "closest-links")
    joined = connected_components(closest.join(found, ["a", "b"]).select(F.col("one").alias("a"), F.col("other").alias("b")))
    one = joined.select(F.col("node").alias("one"), F.col("component").alias("_one"))
    other = joined.select(F.col("node").alias("other"), F.col("component").alias("_other"))
    rest = (
        apart.join(closest, ["a", "b"], "left_anti")
        .join(one, "one", "left")
        .join(other, "other", "left")
        .where(F.coalesce("_one", "one") != F.coalesce("_other", "other"))
    )
    return found.union(_links(rest.select("a", "b"), items, as_set, threshold))


def similar_groups(
    nodes: DataFrame,
    items_of: Callable[[DataFrame], DataFrame],
    as_set: Callable[[Column], Column],
    threshold: float,
    crowd: int | None = None,
) -> DataFrame:
    """``(node, component)`` for every node that has a similar one; the component is its smallest node.

    ``nodes`` has ``(node, bands)``: a unique long and its band keys.
    ``items_of`` gets a table of ``node`` and returns ``(node, item)``, and
    ``as_set`` turns an item into the array of distinct elements to compare.
    ``items_of`` is called once, for nodes that share a band. Bands in which more than
    ``crowd`` members are still outside the largest group count as crowded.
    """
    return concluded(lambda: _groups(nodes, items_of, as_set, threshold, crowd), "similar-groups")


def _groups(
    nodes: DataFrame,
    items_of: Callable[[DataFrame], DataFrame],
    as_set: Callable[[Column], Column],
    threshold: float,
    crowd: int | None,
) -> DataFrame:
    banded = nodes.select("node", F.explode(F.array_distinct("bands")).alias("band")).where("band IS NOT NULL")
    shared = banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    members = staged(banded.join(shared, "band"), "shared-bands")
    reach = members.groupBy("node").agg(F.sum("members").alias("reach"))
    items = staged(items_of(reach.select("node")), "shared-items")

    leaders = (
        members.join(reach, "node").groupBy("band").agg(F.max(F.struct("reach", "node"))["node"].alias("leader"))
    )
    led = staged(
        members.join(leaders, "band").where("node <> leader").select(*_pair("node", "leader")).distinct(), "leader-pairs"
    )
    first = staged(_links(led, items, as_set, threshold), "leader-links")
    placed = _mixed_bands(members, first)
    masks = staged(_masks(items.join(placed.select("node").distinct(), "node", "left_semi"), as_set), "masks")
    # Columns known to be filled are compared faster.
    masks = masks.select("node", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("size", *MASK)])
    more = _delegate_pairs(placed.join(masks, "node"), threshold).join(led, ["a", "b"], "left_anti")
    more = staged(more, "delegate-pairs")
    first = first.union(staged(_links(more, items, as_set, threshold), "delegate-links"))
    led = led.union(more)
    placed = _mixed_bands(members, first)
    crowded = None if crowd is None else placed.where(F.col("outside") > crowd).select("node", "component").distinct()
    if crowded is None or crowded.isEmpty():
        apart = _apart_pairs(placed.join(masks, "node"), threshold)
    else:
        apart = _apart_pairs(placed.where(F.col("outside") <= crowd).join(masks, "node"), threshold)
        sets = crowded.join(masks, "node")
        rare = _rare_pairs(crowded, items, as_set, threshold)
        rare = rare.join(sets, F.col("a") == F.col("node")).join(_side(sets), F.col("b") == F.col("_node"))
        apart = apart.union(rare.where(_may_be_similar(threshold)).select(*_candidate()))
    apart = staged(apart.dropDuplicates(["a", "b"]).join(led, ["a", "b"], "left_anti"), "pairs-apart")
    return connected_components(first.union(_links_of_groups(apart, items, as_set, threshold)))
