"""Exact search for the largest inner products.

Candidates are visited by descending length. By the Cauchy-Schwarz inequality a
product can't exceed the product of the lengths, so a query is done once that
bound falls below its k-th best score. Before that, the leading coordinates after
an SVD rotation give most of each product, and the lengths of what is left bound
the rest; only candidates that can still enter some result are scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.llm.tables import read, staged
from hirelake.llm.vectors import matrix, rotation, usable

# Rows of a task's two sides, about.
QUERIES = 2048
CANDIDATES = 8192

# Candidates scored at once within a task.
BLOCK = 1024


def _best(query: np.ndarray, score: np.ndarray, row: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best entries of each query: highest score first, then the smallest id."""
    order = np.lexsort((row, -score, query))
    query, score, row = query[order], score[order], row[order]
    first = np.searchsorted(query, query)
    kept = np.arange(len(query)) - first < k
    return query[kept], score[kept], row[kept]


def _search(table: pa.Table, axes: np.ndarray, k: int) -> pa.Table:
    """The best candidates of a task for each of its queries."""
    values, ids = matrix(table.column("vector")), table.column("id").to_numpy()
    asks = table.column("asks").to_numpy(zero_copy_only=False).astype(bool)
    lengths = np.sqrt((values * values).sum(axis=1))
    queries, query_ids, reach = values[asks], ids[asks], lengths[asks]
    order = np.flatnonzero(~asks)[np.argsort(-lengths[~asks], kind="stable")]
    lead = max(1, values.shape[1] // 4)
    turned = queries @ axes
    rest = np.sqrt((turned[:, lead:] ** 2).sum(axis=1))
    floor = np.full(len(queries), -np.inf)
    # Sums of whole numbers below 2**53 are exact in doubles, in any order.
    exact = len(lengths) > 0 and lengths.max() ** 2 < 2.0**53
    found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    for start in range(0, len(order), BLOCK):
        rows = order[start : start + BLOCK]
        slack = 1e-6 * (1 + reach * lengths[rows[0]])
        active = np.flatnonzero(reach * lengths[rows[0]] + slack >= floor)
        if not len(active):
            break
        part = values[rows] @ axes
        bound = turned[active, :lead] @ part[:, :lead].T
        bound += np.outer(rest[active], np.sqrt((part[:, lead:] ** 2).sum(axis=1))) + slack[active, None]
        rows = rows[(bound >= floor[active, None]).any(axis=0)]
        if exact:
            scores = (queries[active] @ values[rows].T).astype(np.int64)
        else:
            scores = queries[active].astype(np.int64) @ values[rows].astype(np.int64).T
        scores_fit = (scores >= floor[active, None]) & (query_ids[active, None] != ids[rows][None, :])
        q, c = np.nonzero(scores_fit)
        new = (active[q], scores[q, c], ids[rows[c]])
        found = _best(*[np.concatenate(x) for x in zip(found, new)], k)
        full = np.bincount(found[0], minlength=len(queries)) >= k
        last = np.searchsorted(found[0], np.arange(len(queries)), side="right") - 1
        floor[full] = found[1][last[full]]
    return pa.table({"query_id": query_ids[found[0]], "vec_id": found[2], "score": found[1]})


def top_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` largest inner products.

    Both tables have ``(id, vector)`` with whole numbers in vectors of one
    length. A query isn't its own candidate, equal scores go to the smaller id,
    and a query with fewer candidates has fewer rows. Rows with a null id or an
    unusable vector take no part. Repeated rows count once.
    """
    sound = F.col("id").isNotNull() & usable("vector")
    vectors = candidates.where(sound).dropDuplicates(["id"]).select(F.col("id").cast("long").alias("id"), "vector")
    asked = queries.where(sound).dropDuplicates(["id"]).select(F.col("id").cast("long").alias("id"), "vector")
    vectors, asked = staged(vectors, "candidates"), staged(asked, "queries")
    # Every block of queries meets every block of candidates in a task of its own.
    ask_blocks, blocks = asked.count() // QUERIES + 1, vectors.count() // CANDIDATES + 1
    axes = rotation(vectors, "vector")

    def dealt(rows: DataFrame, own: str, count: int, other: str, others: int, asks: bool) -> DataFrame:
        return rows.select(
            "id",
            "vector",
            F.lit(asks).alias("asks"),
            F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other),
        )

    both = dealt(asked, "ask_block", ask_blocks, "block", blocks, True).unionByName(
        dealt(vectors, "block", blocks, "ask_block", ask_blocks, False)
    )
    found = both.groupBy("ask_block", "block").applyInArrow(
        lambda t: _search(t, axes, k), "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best partners, among all embeddings of the folder, of every one whose id is divisible by 50."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    vectors = read(spark, folder, "embeddings").where(usable("embedding")).select(F.col("vec_id").alias("id"), steps.alias("vector"))
    return top_products(vectors.where("id % 50 = 0"), vectors, 5)
