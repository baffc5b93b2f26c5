"""Quality scores from a logistic regression over hashed word n-grams.

Each text becomes a sparse vector: single words and pairs of neighbouring words,
hashed to a fixed number of places. Runs of signs are words of their own, and a
word that repeats the one before it counts as a repetition, so that the
classifier learns from layout debris and stuttering as well as from words. The
weights come from follow-the-regularised-leader updates: the labelled texts are
seen once, in an order drawn by hash, and each place has its own learning rate.
A score is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from hirelake.llm.tables import read, sampled_labels, with_fields

# Labelled texts to learn from, at most; those with the lowest hash of their id.
SAMPLE = 20_000

# N-grams are hashed to two to this power places.
BITS = 18

# A score from here on marks a text as good.
THRESHOLD = 0.3

# Characters handled at once within a task; bounds its memory.
CHUNK = 4_000_000

_REPEATED = np.uint64(xxhash.xxh3_64_intdigest("a repeated word"))
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(64 - BITS)


@dataclass
class Model:
    """A weight for each place, and a bias."""

    weights: np.ndarray
    bias: float


def _pieces(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in slices of about ``CHUNK`` bytes; a longer text is a slice of its own."""
    group = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // CHUNK
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield pc.fill_null(texts.slice(start, end - start), "")


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The number of each n-gram's text, in order, and the n-gram's place."""
    spaced = pc.replace_substring_regex(pc.utf8_lower(texts), r"([^\pL\pM\pN\s]+)", r" \1 ")
    words = pc.utf8_split_whitespace(spaced)
    flat = pc.list_flatten(words).dictionary_encode()
    text = pc.list_parent_indices(words).to_numpy(zero_copy_only=False).astype(np.int64)
    hashes = np.array([xxhash.xxh3_64_intdigest(w) if w else 0 for w in flat.dictionary.to_pylist()], np.uint64)
    code = flat.indices.to_numpy(zero_copy_only=False)
    value = hashes[code] if len(code) else np.zeros(0, np.uint64)
    filled = value != 0
    text, code, value = text[filled], code[filled], value[filled]
    follows = text[1:] == text[:-1]
    value[1:][follows & (code[1:] == code[:-1])] = _REPEATED
    pairs = (value[:-1] * _MULTIPLIER + value[1:])[follows]
    text = np.concatenate([text, text[1:][follows]])
    place = (np.concatenate([value, pairs]) * _MULTIPLIER >> _SHIFT).astype(np.int64)
    order = np.argsort(text, kind="stable")
    return text[order], place[order]


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text its distinct places and their shares of the text's n-grams."""
    for batch in batches:
        done = 0
        for texts in _pieces(batch.column("text")):
            text, place = ngrams(texts)
            key, count = np.unique(text << BITS | place, return_counts=True)
            owner = key >> BITS
            share = count / np.bincount(text, minlength=len(texts))[owner]
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts)))]).astype(np.int32)
            columns = [pa.ListArray.from_arrays(pa.array(ends), pa.array(v)) for v in (key & ((1 << BITS) - 1), share)]
            others = [batch.column(c).slice(done, len(texts)) for c in ("turn", "label")]
            yield pa.RecordBatch.from_arrays([*others, *columns], ["turn", "label", "places", "shares"])
            done += len(texts)


class Learner:
    """Follow-the-regularised-leader for the log loss, with a learning rate for each place.

    ``pull`` draws weights to exactly 0 until their evidence exceeds it.
    """

    def __init__(self, size: int, rate: float = 2.0, calm: float = 0.1, pull: float = 0.02, ridge: float = 0.02):
        self.rate, self.calm, self.pull, self.ridge = rate, calm, pull, ridge
        self.lead, self.squares = np.zeros(size), np.zeros(size)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        """The weights at the given places."""
        lead = self.lead[at]
        scale = (self.calm + np.sqrt(self.squares[at])) / self.rate + self.ridge
        return np.where(np.abs(lead) <= self.pull, 0.0, (np.sign(lead) * self.pull - lead) / scale)

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        """Update with one text: its places, their values and its label 0 or 1."""
        w = self.weights(at)
        slope = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
        grown = self.squares[at] + slope**2
        self.lead[at] += slope - (np.sqrt(grown) - np.sqrt(self.squares[at])) / self.rate * w
        self.squares[at] = grown


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    learner = Learner((1 << BITS) + 1)
    for batch in batches:
        for label, places, shares in zip(*(batch.column(c) for c in ("label", "places", "shares"))):
            at = np.append(places.values.to_numpy(), 1 << BITS)
            learner.learn(at, np.append(np.sqrt(shares.values.to_numpy()), 1.0), label.as_py())
    weights = learner.weights()
    used = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], ["place", "weight"])


def train(labelled: DataFrame) -> Model:
    """Learn from all rows of ``labelled``: ``(doc_id, text, label)``, the label 0 or 1.

    The texts pass one by one through a single task, which keeps only the
    weights, so their number must be bounded; ``sampled_labels`` does that.
    Without rows every text scores one half.
    """
    turn = F.xxhash64("doc_id", "text").alias("turn")
    label = F.least(F.greatest(F.col("label").cast("int"), F.lit(0)), F.lit(1)).alias("label")
    vectors = labelled.where("label IS NOT NULL").select(turn, label, "text").mapInArrow(
        _vectors, "turn long, label int, places array<long>, shares array<double>"
    )
    weights = np.zeros((1 << BITS) + 1)
    for row in vectors.repartition(1).sortWithinPartitions("turn").mapInArrow(_learn, "place long, weight double").collect():
        weights[row["place"]] = row["weight"]
    return Model(weights[:-1], float(weights[-1]))


def score(docs: DataFrame, model: Model, column: str = "score") -> DataFrame:
    """Add the probability that each whole text is good, from 0 to 1.

    Null counts as the empty text, whose score comes from the bias alone. Rows may
    repeat, other columns pass through, and a column of the same name is replaced.
    An empty table gives no rows.
    """
    kept = docs.drop(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for texts in _pieces(batch.column("text")):
                text, place = ngrams(texts)
                key, count = np.unique(text << BITS | place, return_counts=True)
                owner = key >> BITS
                value = np.sqrt(count / np.bincount(text, minlength=len(texts))[owner])
                evidence = np.bincount(owner, value * model.weights[key & ((1 << BITS) - 1)], len(texts)) + model.bias
                found.append(1 / (1 + np.exp(-np.clip(evidence, -30, 30))))
            scores = pa.array(np.concatenate(found) if found else np.zeros(0))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, column])

    return kept.mapInArrow(run, with_fields(kept.schema, **{column: DoubleType()}))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the ids whose labels are kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def trained_on(spark: SparkSession, folder: str) -> Model:
    """A model from the folder's ``labels`` and ``documents``, without the held-out ids."""
    labels = read(spark, folder, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    chosen = F.broadcast(sampled_labels(labels, "label", SAMPLE))
    return train(read(spark, folder, "documents").select("doc_id", "text").join(chosen, "doc_id"))


def quality_scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document of the folder."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return score(docs, trained_on(spark, folder)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
