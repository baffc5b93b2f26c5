"""Links between nearly parallel vectors, by a subspace pigeonhole join.

Two unit vectors with cosine c have the squared distance 2 - 2c. Split into blocks
of coordinates, at least one block holds no more than its proportional part of
that distance. So each block is range-joined on its own: vectors fall into cells
along the block's strongest direction, and only equal and neighbouring cells are
compared. The union of what the blocks find is verified in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.components import connected_components
from hirelake.llm.tables import concluded, read, staged
from hirelake.llm.vectors import matrix, rotation, usable

BLOCKS = 4

# Vectors of a cell compared in one task, about. Larger cells are split, and the parts compared pair by pair.
PART = 32768

# How often each vector is shuffled at once, about. More comparisons are done in several rounds, one after the other.
VISITS = 24

# Rows and columns of a comparison matrix held at once.
STRIP, TILE = 512, 2048


def _block_axes(axes: np.ndarray, blocks: int) -> list[np.ndarray]:
    """The rotated directions dealt to the blocks in turn, so that each gets its part of the variance."""
    return [axes[:, b::blocks] for b in range(min(blocks, axes.shape[1]))]


def _links(
    left: np.ndarray, right: np.ndarray | None, block: int, axes: list[np.ndarray], cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs of two sets (or of one set) that are near in this block, in none before it, and link."""
    budget = (2 - 2 * cosine) / len(axes) + 1e-9
    other = left if right is None else right
    mine, theirs = left @ axes[block], other @ axes[block]
    size = (theirs**2).sum(axis=1)
    for start in range(0, len(left), STRIP):
        strip = mine[start : start + STRIP]
        length = (strip**2).sum(axis=1)[:, None]
        for first in range(start if right is None else 0, len(other), TILE):
            tile = slice(first, first + TILE)
            i, j = np.nonzero(length + size[tile] - 2 * (strip @ theirs[tile].T) <= budget)
            i, j = i + start, j + first
            if right is None:
                i, j = i[i < j], j[i < j]
            near = np.einsum("ij,ij->i", left[i], other[j]) >= cosine
            i, j = i[near], j[near]
            for before in axes[:block]:
                fresh = (((left[i] - other[j]) @ before) ** 2).sum(axis=1) > budget
                i, j = i[fresh], j[fresh]
            if len(i):
                yield i, j


def _joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root``, the first row of each row's group, after the groups of linked rows are joined."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        if not apart.any():
            return root
        step = np.arange(len(root))
        np.minimum.at(step, high[apart], low[apart])
        while (step[step] != step).any():
            step = step[step]
        root = step[root]


def _compare(table: pa.Table, axes: list[np.ndarray], cosine: float) -> pa.Table:
    """Links of each vector within a task, and one link that leads towards its group."""
    table = table.sort_by("node")
    unit = matrix(table.column("vector"))
    unit /= np.sqrt((unit**2).sum(axis=1))[:, None]
    nodes, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
    guest = table.column("guest").to_numpy(zero_copy_only=False).astype(bool)
    block = table.column("block")[0].as_py()
    home, away = np.flatnonzero(~guest), np.flatnonzero(guest)
    if table.column("alone")[0].as_py():
        away, found = home, _links(unit, None, block, axes, cosine)
    else:
        found = _links(unit[home], unit[away], block, axes, cosine)
    links, root = np.zeros(len(nodes)), np.arange(len(nodes))
    for i, j in found:
        a, b = home[i], away[j]
        links += np.bincount(a, copies[b], len(nodes)) + np.bincount(b, copies[a], len(nodes))
        root = _joined(root, a, b)
    linked = np.flatnonzero(links)
    return pa.table({"node": nodes[linked], "links": links[linked].astype(np.int64), "towards": nodes[root[linked]]})


def _tasks(nodes: DataFrame, axes: list[np.ndarray], cosine: float, part: int, visits: int) -> Iterator[DataFrame]:
    """Each vector once for every comparison it takes part in, in rounds of about ``visits`` rows for each vector."""
    width = float(np.sqrt((2 - 2 * cosine) / len(axes))) * (1 + 1e-6)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))

    def cell(block: np.ndarray) -> Column:
        lead = F.array(*[F.lit(float(v)) for v in block[:, 0]])
        along = F.aggregate(F.zip_with("vector", lead, lambda x, v: x.cast("double") * v), F.lit(0.0), lambda s, x: s + x)
        return F.floor(along / F.col("_length") / width)

    cells = staged(
        nodes.withColumn("_length", length).select("node", "copies", "vector", F.array(*[cell(b) for b in axes]).alias("cells")),
        "vector-cells",
    )
    counts = cells.select(F.posexplode("cells").alias("block", "cell")).groupBy("block", "cell").agg(F.count("*").alias("n"))
    parts = staged(counts.withColumn("parts", F.ceil(F.col("n") / part).cast("int")), "vector-parts")
    above = parts.select("block", (F.col("cell") - 1).alias("cell"), F.col("parts").alias("above"))
    below = parts.select("block", (F.col("cell") + 1).alias("cell"), F.col("parts").alias("below"))
    parts = parts.join(above, ["block", "cell"], "left").join(below, ["block", "cell"], "left").fillna(0, ["above", "below"])
    rows, vectors = parts.agg(F.sum(F.col("n") * (F.col("parts") + F.col("above") + F.col("below"))), F.sum("n")).first()
    rounds = -(-(rows or 0) * len(axes) // (visits * (vectors or 1)))
    split = (
        cells.select("node", "copies", "vector", F.posexplode("cells").alias("block", "cell"))
        .join(F.broadcast(parts.drop("n")), ["block", "cell"])
        .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    )

    def numbers(first: Column, end: Column) -> Column:
        return F.when(first < end, F.sequence(first, end - 1)).otherwise(F.array().cast("array<int>"))

    zero, own = F.lit(0), F.col("part")

    def task(cell: Column, home: Column, step: int, away: Column, guest: bool) -> Column:
        return F.struct(
            cell.alias("cell"), home.alias("home"), F.lit(step).alias("step"), away.alias("away"), F.lit(guest).alias("guest")
        )

    at = F.col("cell")
    tasks = F.concat(
        # With the parts of the same cell, and with those of the next cell on either side.
        F.transform(numbers(own, F.col("parts")), lambda p: task(at, own, 0, p, False)),
        F.transform(numbers(zero, own), lambda p: task(at, p, 0, own, True)),
        F.transform(numbers(zero, F.col("above")), lambda p: task(at, own, 1, p, False)),
        F.transform(numbers(zero, F.col("below")), lambda p: task(at - 1, p, 1, own, True)),
    )
    visiting = split.withColumn("task", F.explode(tasks)).select(
        "node", "copies", "vector", "block", "task.*", F.expr("task.step = 0 AND task.home = task.away").alias("alone")
    )
    turn = F.pmod(F.xxhash64("block", "cell", "home", "step", "away"), F.lit(max(1, rounds)))
    for number in range(rounds):
        yield visiting.where(turn == number) if rounds > 1 else visiting


def _linked_nodes(rows: DataFrame, cosine: float, blocks: int, part: int, visits: int) -> DataFrame:
    """``(node, n_links, component_id)`` for each distinct vector of ``rows``."""
    nodes = staged(
        rows.where("node IS NOT NULL")
        .groupBy("node")
        .agg(F.count("*").alias("copies"), F.min("id").alias("first_id"), F.first("vector").alias("vector")),
        "distinct-vectors",
    )
    axes = _block_axes(rotation(nodes, "vector"), blocks)
    found = nodes.select("node", F.lit(0).cast("long").alias("links"), F.col("node").alias("towards")).limit(0)
    for tasks in _tasks(nodes, axes, cosine, part, visits):
        links = tasks.groupBy("block", "cell", "home", "step", "away").applyInArrow(
            lambda t: _compare(t, axes, cosine), "node long, links long, towards long"
        )
        found = found.union(staged(links, "vector-links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("towards").alias("b")).distinct())
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    placed = (
        nodes.select("node", "copies", "first_id")
        .join(counts, "node", "left")
        .join(groups, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    first = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return placed.join(first, "component").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )


def linked_vectors(vectors: DataFrame, cosine: float, blocks: int = BLOCKS, part: int = PART, visits: int = VISITS) -> DataFrame:
    """``(id, n_links, component_id, kept)`` for each row ``(id, vector)``.

    ``n_links`` counts the other rows whose vector has at least the cosine
    ``cosine``, ``component_id`` is the smallest id that links lead to, and
    ``kept`` marks the row with that id. Null, empty and zero vectors and those
    with null or non-finite components link with nothing. Equal vectors are
    compared once and counted as often as they occur. An empty table gives no rows.
    """
    sound = usable("vector") & F.exists("vector", lambda x: x != 0)
    rows = vectors.select("id", F.when(sound, F.xxhash64("vector")).alias("node"), "vector")
    known = concluded(lambda: _linked_nodes(rows, cosine, blocks, part, visits), "vector-groups")
    component = F.coalesce("component_id", "id")
    return (
        rows.select("id", "node")
        .join(known, "node", "left")
        .select(
            "id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            F.col("id").eqNullSafe(component).alias("kept"),
        )
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links of cosine 0.95 or more among all embeddings of the folder."""
    vectors = read(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return linked_vectors(vectors, 0.95).withColumnRenamed("id", "vec_id")
