"""The prefix trie of conversations, with totals of every subtree by parallel tree contraction.

Conversations that begin with the same turns share a node for each common
beginning. How much text they share decides what a cache of prefixes saves. A
node is named by two 64-bit hashes that combine its turns with their positions,
so it needs no walk from the root: running hashes are combined across the parts
of a long conversation.

Subtree totals come from contracting the tree. Each round rakes its leaves into
their parents and cuts nodes with a single child out of their chains, so that
deep chains vanish as fast as wide branches. The cut nodes get their totals
afterwards, from the last round back to the first. All steps are joins and sums
by node, whose rows Spark combines before the shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm.tables import staged

# Conversation ids joined into one piece of text before hashing, at most.
PIECE_IDS = 50_000

ROOT = "root"


def _running(rows: DataFrame, order: Sequence[Column], columns: Sequence[str], combine: Callable, merge: Callable) -> DataFrame:
    """Add ``<column>_to``: the column combined from the start of each conversation up to each row.

    Rows combine within their part first, then with the totals of the
    conversation's earlier parts, so that a long conversation is spread over many tasks.
    """
    here = Window.partitionBy("conv_id", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "part").agg(*[combine(c).alias(c) for c in columns])
    parts = parts.select("conv_id", "part", *[F.coalesce(combine(c).over(before), F.lit(0)).alias(f"{c}_before") for c in columns])
    own = rows.select("*", *[combine(c).over(here).alias(f"{c}_here") for c in columns]).join(parts, ["conv_id", "part"])
    return own.select(*rows.columns, *[merge(F.col(f"{c}_here"), F.col(f"{c}_before")).alias(f"{c}_to") for c in columns])


def _name(first: Column, second: Column) -> Column:
    return F.concat_ws("-", F.hex(first), F.hex(second))


def prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, node, parent, length`` for each turn: the beginning that ends with it, and its code points."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.xxhash64(role, text).alias("first"),
        F.xxhash64(F.lit(1), text, role).alias("second"),
        F.length(text).cast("long").alias("length"),
        F.lit(1).cast("long").alias("depth"),
    )
    order = [F.asc_nulls_first("turn"), F.asc("first"), F.asc("second")]
    rows = staged(rows.repartitionByRange("conv_id", *order).withColumn("part", F.spark_partition_id()), "trie-turns")
    rows = _running(rows, order, ["depth"], F.sum, lambda a, b: a + b).select(
        "conv_id",
        "part",
        F.col("depth_to").alias("depth"),
        F.xxhash64("depth_to", "first", "second").alias("first"),
        F.xxhash64("second", "first", "depth_to").alias("second"),
        "length",
    )
    rows = _running(rows, [F.asc("depth")], ["first", "second"], F.bit_xor, lambda a, b: a.bitwiseXOR(b))
    above = [F.col(f"{c}_to").bitwiseXOR(F.col(c)) for c in ("first", "second")]
    return rows.select(
        "conv_id",
        "depth",
        _name(F.col("first_to"), F.col("second_to")).alias("node"),
        F.when(F.col("depth") == 1, ROOT).otherwise(_name(*above)).alias("parent"),
        "length",
    )


def subtree_totals(tree: DataFrame, values: Sequence[str]) -> DataFrame:
    """``node`` with each of ``values`` summed over its subtree, its own row included.

    ``tree`` has one row for each node: ``node``, ``parent`` (null for a root) and
    the values, whole numbers. Every round takes all leaves, and of the nodes with
    one child those whose hash is lower than that of both neighbours, so that no
    two neighbours are cut out at once.
    """
    start = [F.col(v).cast("long").alias(v) for v in values] + [F.lit(0).cast("long").alias(f"{v}_up") for v in values]
    left = staged(tree.select("node", "parent", *start), "trie-contraction")
    rounds = []
    while not left.isEmpty():
        salt = F.lit(len(rounds))
        children = left.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node"))
        seen = left.join(children.agg(F.count("*").alias("_children"), F.min("node").alias("_child")), "node", "left")
        mark = F.xxhash64("node", salt)
        chained = (F.col("_children") == 1) & (mark < F.xxhash64("parent", salt)) & (mark < F.xxhash64("_child", salt))
        seen = seen.withColumn("cut", F.coalesce(chained & F.col("parent").isNotNull(), F.lit(False)))
        cut = seen.where("cut").select(
            F.col("_child").alias("node"),
            F.col("node").alias("cut_node"),
            F.col("parent").alias("new_parent"),
            *[F.col(v).alias(f"{v}_cut") for v in values],
            *[F.col(f"{v}_up").alias(f"{v}_cut_up") for v in values],
        )
        # The child of a cut node hangs on the node above it and carries the cut node's values up there.
        step = staged(
            seen.where("NOT cut").join(cut, "node", "left").select(
                "node",
                F.coalesce("new_parent", "parent").alias("parent"),
                F.isnull("_children").alias("leaf"),
                "cut_node",
                *values,
                *[(F.col(f"{v}_up") + F.coalesce(F.col(f"{v}_cut") + F.col(f"{v}_cut_up"), F.lit(0))).alias(f"{v}_up") for v in values],
                *[(F.col(f"{v}_cut") + F.col(f"{v}_up")).alias(f"{v}_rest") for v in values],
            ),
            "trie-contraction",
        )
        rounds.append(step)
        raked = step.where("leaf AND parent IS NOT NULL").groupBy(F.col("parent").alias("node"))
        raked = raked.agg(*[F.sum(F.col(v) + F.col(f"{v}_up")).alias(f"{v}_raked") for v in values])
        left = staged(
            step.where("NOT leaf").join(raked, "node", "left").select(
                "node", "parent", *[(F.col(v) + F.coalesce(f"{v}_raked", F.lit(0))).alias(v) for v in values], *[f"{v}_up" for v in values]
            ),
            "trie-contraction",
        )
    known = left.select("node", *values)
    for step in reversed(rounds):
        known = known.union(step.where("leaf").select("node", *values))
        cut = step.where("cut_node IS NOT NULL").select("node", "cut_node", *[f"{v}_rest" for v in values])
        restored = cut.join(known, "node").select(F.col("cut_node").alias("node"), *[(F.col(v) + F.col(f"{v}_rest")).alias(v) for v in values])
        known = staged(known.union(restored), "trie-totals")
    return known


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids in order, joined by commas: one piece of text for each node and up to ``PIECE_IDS`` ids."""
    node, ids = None, []

    def piece() -> pa.RecordBatch:
        columns = [pa.array([node]), pa.array([ids[0]], pa.int64()), pa.array([",".join(map(str, ids))])]
        return pa.RecordBatch.from_arrays(columns, ["node", "start", "ids"])

    for batch in batches:
        for name, conv_id in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
            if ids and (name != node or len(ids) == PIECE_IDS):
                yield piece()
                ids = []
            node = name
            ids.append(conv_id)
    if ids:
        yield piece()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each node's pieces in order; one piece is held at a time."""
    node, digest = None, None

    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    for batch in batches:
        for name, ids in zip(batch.column("node"), batch.column("ids")):
            if name.as_py() == node:
                digest.update(b"," + ids.as_py().encode())
                continue
            if digest:
                yield result()
            node, digest = name.as_py(), hashlib.sha256(ids.as_py().encode())
    if digest:
        yield result()


def id_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: the SHA-256 of each node's ``conv_id`` values, ascending and joined by commas.

    A node with very many ids is sorted and joined in pieces by many tasks; only
    the hashing itself, which has to follow the order, runs in one.
    """
    pieces = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    pieces = pieces.select("node", "conv_id").mapInArrow(_pieces, "node string, start long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "start").mapInArrow(_digests, "node string, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    ``turns`` names ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. ``conversations`` lists ids that may have no turn. Turns go by number,
    null first; equal numbers keep a fixed order that depends on their content, and
    repeated rows are turns of their own. A null role or text is empty. Rows without
    ``conv_id`` belong to no conversation. Without conversations there are no rows.

    Columns: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``, ``n_convs``
    (members), ``n_children``, ``n_leaves`` (childless nodes below, or the node
    itself), ``saved_tokens`` (code points that members needn't repeat, summed over
    the subtree) and ``ends_sha256`` of the members that end here.
    """
    steps = prefixes(turns)
    ids = steps.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")))
    roots = ids.distinct().select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("length")
    )
    steps = staged(steps.union(roots), "trie-prefixes")
    nodes = staged(
        steps.groupBy("node").agg(
            F.min("conv_id").alias("conv_id"),
            F.max("depth").alias("depth"),
            F.max("parent").alias("parent"),
            F.count("*").alias("n_convs"),
            F.max("length").alias("length"),
        ),
        "trie-nodes",
    )
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node"))
    children = children.agg(F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("n_private"))
    nodes = staged(nodes.join(children, "node", "left").fillna(0, ["n_children", "n_private"]), "trie-nodes")
    # Below a node with one member there is a single path that saves nothing, so only shared nodes need contraction.
    shared = nodes.where("n_convs > 1").select(
        "node",
        "parent",
        F.when(F.col("n_children") == 0, 1).otherwise(F.col("n_private")).alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("length")).alias("saved_tokens"),
    )
    totals = subtree_totals(shared, ["n_leaves", "saved_tokens"])
    last = steps.groupBy("conv_id").agg(F.max(F.struct("depth", "node"))["node"].alias("node"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(totals, "node", "left")
        .join(id_digests(last), "node", "left")
        .join(above, "parent", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            F.coalesce("n_leaves", F.lit(1)).cast("long").alias("n_leaves"),
            F.coalesce("saved_tokens", F.lit(0)).cast("long").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
        )
    )
