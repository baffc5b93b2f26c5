"""Score texts by a language model of words whose rare forms are spelled from subwords.

A word's probability is its discounted share of the training words, plus the mass
that discounting frees times the probability of spelling the word. Spelling is a
lattice over the pieces of an existing subword vocabulary: every segmentation
counts, weighted by the pieces' scores, and a forward recursion in log space sums
them. The vocabulary's own scores are adapted to the training words first.
"""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType

from hirelake.llm.tables import read, staged, with_fields

# Each known word gives up this much of its count to words not seen before.
DISCOUNT = 0.7

# Words that make up at least one in this many tokens go to every task: at most this many words.
FREQUENT = 50_000

# Characters of text counted at once within a task; bounds its memory.
RUN = 8_000_000

_START, _END, _BYTE = "▁", "</w>", "<byte>"


class Spelling:
    """Log probabilities of subword pieces, and of the end of a word."""

    def __init__(self, scores: dict[str, float]) -> None:
        self.scores = scores
        self.longest = max((len(p) for p in scores if p != _END), default=1)

    def unknown(self, character: str) -> float:
        """Score of a character outside the vocabulary: that of its bytes."""
        return self.scores[_BYTE] * len(character.encode("utf-8", "surrogatepass"))

    def edges(self, word: str) -> list[list[tuple[int, str, float]]]:
        """Per end position: start, piece and score of each piece that ends there. Unknown characters are bytes."""
        text, scores, edges = _START + word, self.scores, []
        for end in range(1, len(text) + 1):
            here = []
            for start in range(max(0, end - self.longest), end):
                score = scores.get(piece := text[start:end])
                if score is not None:
                    here.append((start, piece, score))
            if text[end - 1] not in scores:
                here.append((end - 1, _BYTE, self.unknown(text[end - 1])))
            edges.append(here)
        return edges

    def forward(self, edges: list[list[tuple[int, str, float]]]) -> list[float]:
        """Log probability of all segmentations up to each position."""
        total = [0.0]
        exp, log = math.exp, math.log
        for here in edges:
            terms = [total[start] + score for start, _, score in here]
            top = max(terms)
            total.append(top + log(sum([exp(t - top) for t in terms])) if len(terms) > 1 else top)
        return total

    def log_probability(self, word: str) -> float:
        """The marginal log probability of a word over all its segmentations."""
        text, scores, longest = _START + word, self.scores, self.longest
        total, exp, log = [0.0], math.exp, math.log
        for end in range(1, len(text) + 1):
            first = max(0, end - longest)
            terms = [total[s] + scores[p] for s in range(first, end) if (p := text[s:end]) in scores]
            if text[end - 1] not in scores:
                terms.append(total[end - 1] + self.unknown(text[end - 1]))
            top = max(terms)
            total.append(top + log(sum([exp(t - top) for t in terms])) if len(terms) > 1 else top)
        return total[-1] + scores[_END]

    def expected(self, words: Iterator[str]) -> dict[str, float]:
        """How often each piece is used for the words, over all segmentations by their probability."""
        counts: dict[str, float] = defaultdict(float)
        exp, log = math.exp, math.log
        for word in words:
            edges = self.edges(word)
            before = self.forward(edges)
            after = [-math.inf] * len(before)
            after[-1] = 0.0
            for end in range(len(edges), 0, -1):
                rest = after[end]
                for start, piece, score in edges[end - 1]:
                    here = score + rest
                    counts[piece] += exp(before[start] + here - before[-1])
                    old = after[start]
                    top = old if old > here else here
                    after[start] = top + log(exp(old - top) + exp(here - top))
            counts[_END] += 1.0
        return counts


def vocabulary_scores(path: str) -> dict[str, float]:
    """Log probabilities of the pieces of a sentencepiece model.

    A unigram model holds them. Models that order their pieces by merges hold ranks,
    which are whole numbers; by Zipf's law the r-th piece then has a share in
    proportion to 1 / r.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [i for i in range(model.get_piece_size()) if not (model.is_unknown(i) or model.is_control(i))]
    ranked = sorted((i for i in pieces if not model.is_byte(i)), key=lambda i: -model.get_score(i))
    if all(model.get_score(i).is_integer() for i in ranked):
        scores = {model.id_to_piece(i): -math.log(r + 2) for r, i in enumerate(ranked)}
        rarest = -math.log(len(scores) + 2)
    else:
        scores = {model.id_to_piece(i): model.get_score(i) for i in ranked}
        rarest = min(scores.values())
    total = math.log(sum(map(math.exp, scores.values())) * 1.5)
    # A third of all choices ends the word; an unknown byte is as likely as the rarest piece.
    return {p: s - total for p, s in scores.items()} | {_END: math.log(1 / 3), _BYTE: rarest - total}


def _words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A to Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[bool, Counter] = {True: Counter(), False: Counter()}
    size = 0

    def flush() -> pa.RecordBatch:
        learned, others = counts[True], counts[False]
        words = list(learned.keys() | others.keys())
        columns = [
            pa.array(words, pa.binary()),
            pa.array([learned.get(w, 0) for w in words], pa.int64()),
            pa.array([learned.get(w, 0) + others.get(w, 0) for w in words], pa.int64()),
        ]
        learned.clear()
        others.clear()
        return pa.RecordBatch.from_arrays(columns, ["word", "learned", "seen"])

    for batch in batches:
        for text, held in zip(batch.column("text"), batch.column("held_out").to_pylist()):
            value = text.as_py()
            counts[not held].update(_words(value))
            size += len(value or "")
            if size > RUN:
                yield flush()
                size = 0
    yield flush()


def _adapted(words: DataFrame, scores: dict[str, float]) -> dict[str, float]:
    """The piece scores after one round of expectation maximisation over all distinct learned words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling, total = Spelling(scores), Counter()
        for batch in batches:
            texts = (w.decode("utf-8", "replace") for w in batch.column("word").to_pylist())
            total.update(spelling.expected(texts))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.float64())], ["piece", "uses"]
        )

    # As many rows as the vocabulary has pieces, at most.
    uses = words.where(F.col("learned") > 0).mapInArrow(count, "piece string, uses double").groupBy("piece").sum("uses").collect()
    counts = {r[0]: r[1] for r in uses}
    total = sum(counts.values())
    if not total:
        return scores
    smooth = 0.01 * total
    return {p: math.log((counts.get(p, 0.0) + smooth * math.exp(s)) / (total + smooth)) for p, s in scores.items()}


def score_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The columns of ``docs`` but ``text``, with model scores learned from the rows whose ``held_out`` is false.

    Adds, for each whole text: ``n_tokens`` (its words and one end), ``n_known``
    (those seen in learning), ``train_tokens`` (all tokens learned from),
    ``base_score`` (log10 probability with 0.1 added to each count) and ``score``
    (log10 probability by the model). Words are split at ASCII white space, with
    A to Z in lower case. ``vocabulary`` is the path of a sentencepiece model,
    read on the driver. Null counts as the empty text, a null ``held_out`` as
    false. Rows may repeat, and columns named like an added one are replaced.
    Without any row to learn from, words are only spelled. An empty table gives no rows.
    """
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = docs.drop(*added).withColumn("held_out", F.coalesce("held_out", F.lit(False)))
    source = kept.select("text", "held_out")
    words = staged(
        source.mapInArrow(_counted, "word binary, learned long, seen long")
        .groupBy("word")
        .agg(F.sum("learned").alias("learned"), F.sum("seen").alias("seen")),
        "word-counts",
    )
    sums = words.agg(F.sum("learned"), F.count(F.when(F.col("learned") > 0, 1)), F.sum("seen")).first()
    ends = kept.where(~F.col("held_out")).count()
    learned, distinct = (sums[0] or 0) + ends, sums[1] + (ends > 0)
    scores = _adapted(words, vocabulary_scores(vocabulary))
    smoothed = math.log10(learned + 0.1 * (distinct + 1))
    freed = DISCOUNT * distinct / learned if learned else 1.0

    def base(count: int) -> float:
        return math.log10(count + 0.1) - smoothed

    def word_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling = Spelling(scores)
        for batch in batches:
            counts = batch.column("learned").to_pylist()
            found = []
            for word, count in zip(batch.column("word").to_pylist(), counts):
                spelled = spelling.log_probability(word.decode("utf-8", "replace")) + math.log(freed)
                share = (count - DISCOUNT) / learned if count else 0.0
                found.append((math.log(share + math.exp(spelled)) if share else spelled) / math.log(10))
            bases = pa.array(map(base, counts), pa.float64())
            columns = [*batch.columns, bases, pa.array(found, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "base", "score"])

    table = staged(
        words.mapInArrow(word_scores, "word binary, learned long, seen long, base double, score double"), "word-scores"
    )
    frequent = table.where(F.col("seen") * FREQUENT >= (sums[2] or 0)).select("word", "learned", "base", "score").collect()
    known = {bytes(r["word"]): (int(r["learned"] > 0), r["base"], r["score"]) for r in frequent}
    end = (int(ends > 0), base(ends), math.log10(max(ends - DISCOUNT, 0.1) / learned) if learned else 0.0)
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def sums_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = shared.value
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                tokens = _words(text.as_py())
                hits = [common[t] for t in tokens if t in common]
                rest = [t for t in tokens if t not in common]
                rows.append((len(tokens) + 1, *[sum(x) for x in zip(end, *hits)], rest))
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()))
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            others = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*others.columns, *columns], [*others.schema.names, *sums_fields])

    sums_fields = {
        "_tokens": LongType(),
        "_known": LongType(),
        "_base": DoubleType(),
        "_score": DoubleType(),
        "_rest": ArrayType(BinaryType()),
    }
    others = kept.drop("text")
    # The row number is settled by writing it.
    texts = staged(
        kept.mapInArrow(sums_of, with_fields(others.schema, **sums_fields)).withColumn("_row", F.monotonically_increasing_id()),
        "text-sums",
    )
    rare = (
        texts.select("_row", F.explode("_rest").alias("word"))
        .join(table, "word")
        .groupBy("_row")
        .agg(
            F.sum((F.col("learned") > 0).cast("long")).alias("_more_known"),
            F.sum("base").alias("_more_base"),
            F.sum("score").alias("_more_score"),
        )
    )
    return (
        texts.drop("_rest")
        .join(rare, "_row", "left")
        .select(
            *others.columns,
            F.col("_tokens").alias("n_tokens"),
            (F.col("_known") + F.coalesce("_more_known", F.lit(0))).alias("n_known"),
            F.lit(learned).cast("long").alias("train_tokens"),
            (F.col("_base") + F.coalesce("_more_base", F.lit(0.0))).alias("base_score"),
            (F.col("_score") + F.coalesce("_more_score", F.lit(0.0))).alias("score"),
        )
    )


def model_scored_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Language-model scores of every document of the folder; a tenth of the ids is held out from learning.

    ``vocabulary`` defaults to ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    docs = read(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    return score_texts(docs, path)
