"""Toxicity scores from a linear classifier that is indifferent to which group a text mentions.

Features are words and word beginnings, so that inflected and compound forms of an
insult share evidence. The classifier is a logistic regression with one more
penalty: each labelled text that mentions a group gets a counterfactual in which
the sentence names another group instead, and the squared change of the score is
part of the loss. A neutral mention of a group thus can't raise the score much,
even where toxic texts mention that group more often.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from hirelake.llm.tables import read, sampled_labels, staged, with_fields

# Labelled texts to learn from, at most; those with the lowest hash of their id.
SAMPLE = 12_000

# Words and word beginnings the classifier knows.
FEATURES = 800

PREFIXES = range(4, 9)

# Texts whose features are held in double precision at once while fitting; bounds the memory of the fit.
FIT_ROWS = 500

# A score from here on marks a text as toxic.
THRESHOLD = 0.3

# Terms for groups of people. Within a list each can stand for any other.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "refugees", "locals", "foreigners"),
    ("frauen", "männer"),
    ("christen", "muslime", "juden"),
    ("femmes", "hommes"),
    ("chrétiens", "musulmans", "juifs"),
    ("mujeres", "hombres"),
    ("cristianos", "musulmanes", "judíos"),
)

_WORD = re.compile(r"\w+")


def _features(word: str) -> set[str]:
    return {word[:n] + "*" for n in PREFIXES if len(word) >= n} | {word}


@dataclass
class Classifier:
    """A weight for each feature, and a bias. A text's evidence is its summed word weights by the root of its length."""

    weights: dict[str, float]
    bias: float

    def scores(self, texts: Iterator[str]) -> list[float]:
        """The probability that each text is toxic."""
        weights = self.weights

        class Known(dict):
            def __missing__(self, word: str) -> float:
                value = self[word] = sum(weights.get(f, 0.0) for f in _features(word))
                return value

        known, found = Known(), []
        for text in texts:
            words = _WORD.findall(text.lower())
            found.append(self.bias + sum(map(known.__getitem__, words)) / max(1, len(words)) ** 0.5)
            if len(known) > 500_000:
                known.clear()
        return (1 / (1 + np.exp(-np.clip(found, -30, 30)))).tolist()


def counterfactual(words: Sequence[str], swaps: Mapping[str, str]) -> list[str]:
    """The words with each group term exchanged for another of its list."""
    return [swaps.get(w, w) for w in words]


def _swaps(terms: Sequence[Sequence[str]]) -> dict[str, str]:
    return {term: group[(i + 1) % len(group)] for group in terms for i, term in enumerate(group)}


def _vector(words: Sequence[str], places: Mapping[str, int]) -> dict[int, float]:
    counts: dict[int, float] = {}
    for word in words:
        for f in _features(word):
            if f in places:
                counts[places[f]] = counts.get(places[f], 0.0) + 1.0
    return {i: n / max(1, len(words)) ** 0.5 for i, n in counts.items()}


def fit(
    x: np.ndarray, y: np.ndarray, changes: np.ndarray, ridge: float = 0.001, fairness: float = 10.0, rounds: int = 25
) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the log loss, a ridge and the score changes of the counterfactuals.

    ``changes`` has a row for each counterfactual: its features less those of the text.
    """
    n, m = x.shape
    parts = [slice(at, at + FIT_ROWS) for at in range(0, max(1, n), FIT_ROWS)]
    penalty = np.zeros((m + 1, m + 1))
    penalty[:m, :m] = fairness * (changes.T @ changes) / max(1, len(changes)) + ridge / max(1, n) ** 0.5 * np.eye(m)
    penalty[m, m] = 1e-6
    w = np.zeros(m + 1)

    def rows(part: slice) -> np.ndarray:
        return np.hstack([x[part], np.ones((len(x[part]), 1))])

    def evidence(v: np.ndarray) -> np.ndarray:
        return np.concatenate([rows(part) @ v for part in parts])

    def loss(v: np.ndarray) -> float:
        z = evidence(v)
        return float(np.mean(np.logaddexp(0, z) - y * z) + v @ penalty @ v / 2)

    now = loss(w)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(evidence(w), -30, 30)))
        slope, curve = penalty @ w, penalty + 1e-9 * np.eye(m + 1)
        for part in parts:
            own, q = rows(part), p[part]
            slope += own.T @ (q - y[part]) / n
            curve += (own * (q * (1 - q))[:, None]).T @ own / n
        step, size = np.linalg.solve(curve, slope), 1.0
        while size > 1e-4 and loss(w - size * step) > now:
            size /= 2
        w = w - size * step
        before, now = now, loss(w)
        if before - now < 1e-7:
            break
    return w[:m], float(w[m])


def _distinct_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            found = list({f for w in set(_WORD.findall((text or "").lower())) for f in _features(w)})
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array([toxic] * len(found), pa.int32())], ["feature", "toxic"])


def train(labelled: DataFrame, terms: Sequence[Sequence[str]] = IDENTITY_TERMS, sample: int = SAMPLE) -> Classifier:
    """Learn from ``labelled`` rows ``(doc_id, text, toxic)``; null labels are left out.

    At most ``sample`` texts are used. The features are those whose share of the
    toxic texts differs most from their share of the others. Without any label
    every text scores 0.
    """
    usable = labelled.where("toxic IS NOT NULL").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    texts = staged(usable.orderBy(F.xxhash64("doc_id"), "text").limit(sample), "toxicity-sample")
    totals = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if not totals:
        return Classifier({}, -30.0)
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    shares = (
        texts.mapInArrow(_distinct_features, "feature string, toxic int")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("in_toxic"), F.count("*").alias("n"))
        .where("n >= 3")
    )
    p, q = F.col("in_toxic") / max(1, toxic), (F.col("n") - F.col("in_toxic")) / max(1, clean)
    spread = F.sqrt((p * (1 - p) + 0.5 / max(1, toxic)) / max(1, toxic) + (q * (1 - q) + 0.5 / max(1, clean)) / max(1, clean))
    best = shares.orderBy(F.abs((p - q) / spread).desc(), "feature").limit(FEATURES).select("feature").collect()
    names = [r["feature"] for r in best]
    places, swaps = {f: i for i, f in enumerate(names)}, _swaps(terms)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                words = _WORD.findall((text or "").lower())
                own, change = _vector(words, places), {}
                if any(w in swaps for w in words):
                    other = _vector(counterfactual(words, swaps), places)
                    change = {i: other.get(i, 0.0) - own.get(i, 0.0) for i in own.keys() | other.keys()}
                rows.append(json.dumps([list(own.items()), list(change.items())]))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(rows, pa.string())], ["toxic", "vectors"])

    rows = texts.mapInArrow(vectors, "toxic int, vectors string").collect()
    x, changes = np.zeros((len(rows), len(names)), np.float32), []
    for k, row in enumerate(rows):
        own, change = json.loads(row["vectors"])
        for i, v in own:
            x[k, i] = v
        if change:
            changes.append(np.zeros(len(names), np.float32))
            for i, v in change:
                changes[-1][i] = v
    y = np.array([min(1, max(0, r["toxic"])) for r in rows], np.float64)
    del rows
    weights, bias = fit(x, y, np.array(changes, np.float32).reshape(-1, len(names)))
    return Classifier(dict(zip(names, weights.tolist())), bias)


def score(docs: DataFrame, classifier: Classifier, column: str = "score") -> DataFrame:
    """Add the probability that each whole text is toxic, from 0 to 1.

    Null counts as the empty text, whose score is the classifier's bias alone.
    Rows may repeat, other columns pass through, and a column of the same name is
    replaced. An empty table gives no rows.
    """
    kept = docs.drop(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = classifier.scores(t.as_py() or "" for t in batch.column("text"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], [*batch.schema.names, column])

    return kept.mapInArrow(run, with_fields(kept.schema, **{column: DoubleType()}))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of the ids whose labels are kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def trained_on(spark: SparkSession, folder: str) -> Classifier:
    """A classifier from the folder's ``labels`` and ``documents``, without the held-out ids."""
    labels = read(spark, folder, "labels").where(~held_out()).select("doc_id", "toxic")
    chosen = F.broadcast(sampled_labels(labels, "toxic", SAMPLE))
    return train(read(spark, folder, "documents").select("doc_id", "text").join(chosen, "doc_id"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document of the folder."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return score(docs, trained_on(spark, folder)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
