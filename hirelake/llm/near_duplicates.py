"""Near-duplicate documents by ProbMinHash over word shingles.

A document is the set of its five-word shingles. Each shingle sends out a
Poisson process of arrivals whose rate is its weight, each arrival falls on a
random register, and a register keeps the shingle that arrives first. Two
documents agree on a register with the probability-Jaccard similarity of their
weighted shingles. All weights are 1, however often a shingle repeats, so that
this is the Jaccard similarity by which documents are linked. A document is done once no arrival can come before the latest
register, so long texts need few arrivals beyond the first of each shingle.
Bands of registers propose pairs, which are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.similar_sets import similar_groups
from hirelake.llm.tables import concluded, read, staged

SHINGLE_WORDS = 5
SIMILARITY = 0.8

# At the similarity 0.8, 30 bands of 8 registers miss 4 pairs in 1,000; at 0.3 they propose 2 in 1,000.
BANDS = 30
BAND_ROWS = 8

# Words handled at once within a task; bounds its memory.
CHUNK_WORDS = 400_000

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads each bit of ``x`` over the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _chunks(texts: pa.Array, limit: int = CHUNK_WORDS) -> Iterator[pa.ListArray]:
    """The lower-case words of each text, in slices of about ``limit`` words."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) // (limit * 6)
    cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(texts)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            part = pc.utf8_trim_whitespace(pc.utf8_lower(pc.fill_null(texts.slice(start, end - start), "")))
            yield pc.utf8_split_whitespace(part)


def shingles(words: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text: text number, hash and count, sorted by text number.

    A text of fewer than five words is one shingle; a text without words has none.
    """
    flat = words.flatten().dictionary_encode()
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in flat.dictionary.to_pylist()), np.uint64)
    codes = flat.indices.to_numpy(zero_copy_only=False)
    values = hashes[codes] if len(codes) else np.zeros(0, np.uint64)
    offsets = np.asarray(words.offsets) - words.offsets[0].as_py()
    lengths = np.diff(offsets)
    empty = np.zeros(len(lengths), bool)
    if len(values):
        first = np.minimum(offsets[:-1], len(values) - 1)
        empty = (lengths == 0) | ((lengths == 1) & (values[first] == xxhash.xxh3_64_intdigest("")))
    else:
        empty[:] = True
    count = np.where(empty, 0, np.maximum(lengths - SHINGLE_WORDS + 1, 1))
    text = np.repeat(np.arange(len(lengths)), count)
    start = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count) + offsets[:-1][text]
    end = offsets[1:][text]
    total = np.zeros(len(text), np.uint64)
    padded = np.append(values, np.zeros(SHINGLE_WORDS, np.uint64))
    for k in range(SHINGLE_WORDS):
        word = np.where(start + k < end, padded[start + k], np.uint64(k + 1))
        total = _mixed(total * _MULTIPLIER + word)
    # Texts differ in their keys, so each distinct key is a distinct shingle of one text, in order of text.
    code, _ = pd.factorize(total ^ _mixed(text.astype(np.uint64) + _MULTIPLIER))
    times = np.bincount(code)
    place = np.zeros(len(times), np.int64)
    place[code[::-1]] = np.arange(len(code))[::-1]
    return text[place], total[place], times


def prob_minhash(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """The register values (texts x registers) of weighted shingles; texts without shingles keep 0."""
    best = np.full(texts * registers, np.inf)
    kept = np.zeros(texts * registers, np.uint64)
    clock = np.zeros(len(text))
    mean = 1.0 / weight
    step = np.zeros(1, np.uint64)
    while len(text):
        step = step + _MULTIPLIER
        noise = _mixed(shingle + step)
        clock = clock - np.log1p(-((noise >> np.uint64(11)).astype(np.float64) * 2.0**-53)) * mean
        latest = best.reshape(texts, registers).max(axis=1)
        live = clock < latest[text]
        text, shingle, mean, clock, noise = (x[live] for x in (text, shingle, mean, clock, noise))
        slot = text * registers + (_mixed(noise + np.uint64(1)) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(best, slot, clock)
        first = best[slot] == clock
        kept[slot[first]] = shingle[first]
    return kept.reshape(texts, registers)


def _signatures(batches: Iterator[pa.RecordBatch], bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for words in _chunks(batch.column("text")):
            n = len(words)
            text, shingle, _ = shingles(words)
            registers = prob_minhash(text, shingle, np.ones(len(text)), n, bands * rows)
            keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (n, 1))
            for r in range(rows):
                keys = _mixed(keys * _MULTIPLIER + registers.reshape(n, bands, rows)[:, :, r])
            has = np.bincount(text, minlength=n) > 0
            offsets = np.concatenate([[0], np.cumsum(np.where(has, bands, 0))]).astype(np.int32)
            keys = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[has].ravel().view(np.int64)))
            others = [batch.column(c).slice(done, n) for c in ("doc_id", "node")]
            yield pa.RecordBatch.from_arrays([*others, keys], ["doc_id", "node", "bands"])
            done += n


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for words in _chunks(batch.column("text")):
            n = len(words)
            text, shingle, _ = shingles(words)
            offsets = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n))]).astype(np.int32)
            elements = pa.ListArray.from_arrays(pa.array(offsets), pa.array(shingle.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("node").slice(done, n), elements], ["node", "item"])
            done += n


def _noted(docs: DataFrame) -> DataFrame:
    """Ids and texts with the text's hash as ``node``; null counts as the empty text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("node"))


def text_classes(docs: DataFrame, threshold: float = SIMILARITY, bands: int = BANDS, rows: int = BAND_ROWS) -> DataFrame:
    """``(node, first_id, class_id, kept)`` for each distinct text.

    ``node`` is the hash of the text, ``first_id`` its smallest ``doc_id``, and
    ``class_id`` the smallest of its class. One text of each class is ``kept``.
    """
    return concluded(lambda: _text_classes(docs, threshold, bands, rows), "text-classes")


def _text_classes(docs: DataFrame, threshold: float, bands: int, rows: int) -> DataFrame:
    noted = _noted(docs)
    signed = noted.mapInArrow(lambda b: _signatures(b, bands, rows), "doc_id long, node long, bands array<long>")
    nodes = staged(
        signed.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands")), "texts"
    )

    def items_of(wanted: DataFrame) -> DataFrame:
        one = nodes.join(wanted, "node", "left_semi").select("node", "first_id")
        same = (noted["node"] == one["node"]) & noted["doc_id"].eqNullSafe(one["first_id"])
        texts = noted.join(one, same, "left_semi").select("node", "text")
        return texts.mapInArrow(_sets, "node long, item array<long>").dropDuplicates(["node"])

    groups = similar_groups(nodes.select("node", "bands"), items_of, lambda item: item, threshold)
    placed = nodes.join(groups, "node", "left").select(
        "node", "first_id", F.coalesce("component", "node").alias("class")
    )
    first = placed.groupBy("class").agg(F.min(F.struct(F.isnull("first_id").alias("none"), "first_id", "node")).alias("f"))
    return placed.join(first, "class").select(
        "node", "first_id", F.col("f.first_id").alias("class_id"), (F.col("node") == F.col("f.node")).alias("kept")
    )


def duplicate_classes(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``(doc_id, class_id, kept)`` for each row of ``docs``.

    Classes join equal texts, and texts linked by a Jaccard similarity of at
    least ``threshold`` between their sets of five-word shingles (lower case,
    split at white space). ``class_id`` is the smallest ``doc_id`` of the class
    and ``kept`` marks that document. Null counts as the empty text; texts
    without words are alike only when equal. Repeated rows share a class. Null
    ids count as the largest, so a class of nothing else has a null
    ``class_id``. An empty table gives no rows.
    """
    rows = _noted(docs).select("doc_id", "node")
    is_first = F.col("kept") & F.col("doc_id").eqNullSafe(F.col("first_id"))
    return rows.join(text_classes(docs, threshold), "node").select("doc_id", "class_id", is_first.alias("kept"))


def deduplicate(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """One document of each class of ``duplicate_classes``, with the columns of ``docs``."""
    kept = text_classes(docs, threshold).where("kept").select(F.col("node").alias("_kept"), F.col("first_id").alias("_first"))
    rows = docs.withColumn("_node", F.xxhash64(F.coalesce(F.col("text"), F.lit(""))))
    same = (F.col("_node") == F.col("_kept")) & F.col("doc_id").eqNullSafe(F.col("_first"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["_node"]).select(*docs.columns)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document of the folder."""
    return duplicate_classes(read(spark, folder, "documents"))
