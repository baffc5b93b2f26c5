"""The best documents for each item by weighted terms, found by presence masks.

A first pass counts each document's terms and how often it holds each term of
the items. The second pass searches. Bitmaps of the terms give each document a
mask of the item's terms that it holds. Documents with the same mask share a
highest possible score, so the masks are taken in falling order of that score,
and the search of an item ends once no further mask can enter its best
documents. Every task returns its own best documents, and the best of these are
the result.

Items are a stated set of queries. They go to the tasks in blocks of bounded
size, and each block is searched in all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.llm.tables import read, staged

TOP = 10

# Terms of the items searched at once, about; bounds what is sent to every task.
BLOCK_TERMS = 50_000

# Cells of the table of terms by documents that a task holds at once.
CELLS = 12_000_000

# Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A to Z are lower-cased.
_KEPT = bytes(range(ord("0"), ord("9") + 1)) + bytes(range(ord("a"), ord("z") + 1)) + bytes(range(128, 256))
_TABLE = bytes(b if b in _KEPT else b + 32 if ord("A") <= b <= ord("Z") else 32 for b in range(256))

# Stands for a missing document id, which ranks last among equal scores.
_NO_ID = np.iinfo(np.int64).max


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, with repeats; null has none."""
    return text.translate(_TABLE).split() if text else []


@dataclass
class Item:
    """An item's id, the places of its terms in the block's vocabulary, and their weights."""

    item_id: int | None
    places: np.ndarray
    weights: np.ndarray


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [list(dict.fromkeys(terms(t))) for t in batch.column("text").cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(found, pa.list_(pa.binary()))], ["item_id", "terms"])


def _counted(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, places, times``: a document's number of terms, and how often it holds each term of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends, places, times = [], [0], [], []
            for text in batch.column("text").cast(pa.binary()):
                words = terms(text.as_py())
                held = Counter(map(vocabulary.get, words))
                held.pop(None, None)
                sizes.append(len(words))
                places.extend(held.keys())
                times.extend(held.values())
                ends.append(len(places))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int32())) for v in (places, times)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "places", "times"]
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n long, places array<int>, times array<int>").where("n > 0")


class Best:
    """The best documents of one item so far."""

    def __init__(self, top: int):
        self.top, self.ids, self.scores = top, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def bar(self) -> int:
        """The least score that can still enter."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        order = np.lexsort((ids, -scores))[: self.top]
        order = order[scores[order] > 0]
        self.ids, self.scores = ids[order], scores[order]


def search_masks(item: Item, present: np.ndarray, parts: np.ndarray, highest: np.ndarray, ids: np.ndarray, best: Best) -> None:
    """Add to ``best`` the documents of a table of terms by documents, mask by mask.

    ``present`` tells which terms a document holds, ``parts`` what a term adds to
    its score per unit of weight, and ``highest`` the largest part of each term.
    """
    bits = np.ascontiguousarray(np.packbits(present[item.places], axis=0).T)
    masks, mask_of = np.unique(bits.view(f"V{bits.shape[1]}").ravel(), return_inverse=True)
    held = np.unpackbits(masks.view(np.uint8).reshape(len(masks), -1), axis=1, count=len(item.places))
    bounds = (held.astype(np.int64) @ (item.weights * highest[item.places]))[mask_of]
    left = np.flatnonzero(bounds >= best.bar)
    left = left[np.argsort(-bounds[left], kind="stable")]
    step = 4 * best.top
    while len(left) and bounds[left[0]] >= best.bar:
        now, left = left[:step], left[step:]
        best.add(ids[now], item.weights @ parts[np.ix_(item.places, now)].astype(np.int64))


def _search(counted: DataFrame, items: Sequence[Item], width: int, documents: int, length: int, top: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(top) for _ in items]
        rows = max(1, CELLS // max(1, width))
        for batch in batches:
            for start in range(0, len(batch), rows):
                part = batch.slice(start, rows)
                ids = part.column("doc_id").fill_null(_NO_ID).to_numpy(zero_copy_only=False)
                norm = 10 + 90 * part.column("n").to_numpy(zero_copy_only=False) * documents // length
                places = part.column("places").flatten().to_numpy(zero_copy_only=False)
                times = part.column("times").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                row = np.repeat(np.arange(len(part)), np.diff(np.asarray(part.column("places").offsets)))
                parts = np.zeros((width, len(part)), np.int32)
                parts[places, row] = 1_000_000_000 * times // (1000 * times + 8 * norm[row])
                present, highest = parts > 0, parts.max(axis=1).astype(np.int64)
                for item, found in zip(items, best):
                    search_masks(item, present, parts, highest, ids, found)
        counts = [len(b.ids) for b in best]
        ids = np.concatenate([b.ids for b in best])
        columns = [
            pa.array(np.repeat(np.arange(len(items)), counts)),
            pa.array(ids, mask=ids == _NO_ID),
            pa.array(np.concatenate([b.scores for b in best])),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["item", "doc_id", "score"])

    return counted.mapInArrow(run, "item long, doc_id long, score long")


def weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of ``documents`` documents hold, in thousandths."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def top_documents(docs: DataFrame, items: DataFrame, top: int = TOP, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` best documents of each item, all if fewer score above 0.

    ``docs`` names ``doc_id`` and ``text``, ``items`` names ``item_id`` and ``text``;
    other columns are ignored. Each distinct term of an item counts once. Equal
    scores rank by ``doc_id``, a missing id last. Repeated documents rank one by
    one. Items that share an id, or lack one, are one item with all their terms.
    Null and empty texts match nothing, and empty tables give no rows.
    """
    spark = docs.sparkSession
    found = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    found = found.mapInArrow(_item_terms, "item_id long, terms array<binary>").groupBy("item_id")
    asked = staged(found.agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")), "search-items")
    blocks = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // block_terms)
    results = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        rows = asked.where((F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block) & (F.size("terms") > 0)).collect()
        vocabulary = {t: i for i, t in enumerate(sorted({bytes(t) for r in rows for t in r["terms"]}))}
        counted = staged(_counted(docs, vocabulary), "search-counts")
        documents, length = counted.agg(F.count("*"), F.sum("n")).first()
        if not rows or not documents:
            continue
        holding = dict(counted.select(F.explode("places").alias("place")).groupBy("place").count().collect())
        block_items = []
        for r in rows:
            places = np.array([vocabulary[bytes(t)] for t in r["terms"]])
            places = places[[p in holding for p in places.tolist()]]
            if len(places):
                weights = np.array([weight(documents, holding[p]) for p in places.tolist()], np.int64)
                block_items.append(Item(r["item_id"], places, weights))
        if block_items:
            names = spark.createDataFrame([(i, x.item_id) for i, x in enumerate(block_items)], "item long, item_id long")
            best = _search(counted, block_items, len(vocabulary), documents, length, top)
            results = results.union(best.join(F.broadcast(names), "item").select("item_id", "doc_id", "score"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = results.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The best documents of the folder for each item of its ``benchmark``."""
    return top_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
