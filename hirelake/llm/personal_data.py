"""Find personal data: email addresses, IP addresses, card numbers and phone numbers.

Fixed rules find the well-formed cases. A semi-Markov conditional random field,
fitted to what the rules find, adds spans that look and stand like them but miss a
rule by a detail. It scores whole candidate segments by features of the segment as
one piece, and dynamic programming over segments of bounded length chooses
boundaries and kinds together.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from hirelake.llm.tables import read, with_fields

KINDS = ("email", "ip", "card", "phone")

# A segment of the field has at most this many tokens.
LONGEST = 4

# Texts the field is fitted on, at most; those with the lowest hash.
SAMPLE = 3000

# The field adds a segment only where its odds against leaving the tokens out are above e to this power.
MARGIN = 3.0

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_CLUE = re.compile("[0-9@]")
_TOKEN = re.compile(r"\S+")
_DIGIT = re.compile("[0-9]")

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """True if the check digit of a card number is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done, "email"
        at = text.find("@", max(at + 1, done))


def rule_spans(text: str) -> list[Span]:
    """``(start, end, kind)`` of what the rules find, by start and then by kind."""
    if not _CLUE.search(text):
        return []
    found = list(_emails(text))
    found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(p) < 4 and int(p or 0) < 256 for p in (q.lstrip("0") for q in m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = "".join(_DIGIT.findall(m[0]))
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((*m.span(), "card"))
    found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


@dataclass
class Field:
    """A semi-Markov conditional random field over runs of tokens that hold digits or an at sign."""

    weights: dict[tuple[str, str], float] = field(default_factory=dict)

    def _features(self, text: str, start: int, end: int, tokens: int) -> list[str]:
        span = text[start:end]
        digits = "".join(_DIGIT.findall(span))
        shape = re.sub("9+", "9", re.sub("[0-9]", "9", re.sub(r"[^\W\d_]+", "a", span)))
        return [
            "any",
            f"shape {shape[:30]}",
            f"digits {min(len(digits), 20)}",
            f"tokens {tokens}",
            f"dots {min(span.count('.'), 5)}",
            f"luhn {len(digits) > 12 and luhn(digits)}",
            f"first {shape[:1]}",
        ]

    def segments(self, text: str) -> Iterator[list[list[tuple[int, int, int, list[str]]]]]:
        """Per run of candidate tokens and per last token: first token, start, end and features of each segment."""
        runs: list[list[tuple[int, int]]] = []
        last = None
        for number, m in enumerate(_TOKEN.finditer(text)):
            if _CLUE.search(m[0]):
                if last is None or number != last + 1:
                    runs.append([])
                runs[-1].append(m.span())
                last = number
        for run in runs:
            ends = []
            for j in range(len(run)):
                ends.append([])
                for i in range(max(0, j - LONGEST + 1), j + 1):
                    start, end = run[i][0], run[j][1]
                    while end > start and text[end - 1] in ".,;:!?\"')]}":
                        end -= 1
                    while start < end and text[start] in "\"'([{":
                        start += 1
                    if end > start:
                        ends[j].append((i, start, end, self._features(text, start, end, j - i + 1)))
            yield ends

    def _score(self, kind: str, features: list[str]) -> float:
        return sum(self.weights.get((kind, f), 0.0) for f in features)

    def find(self, text: str) -> list[Span]:
        """The best joint choice of boundaries and kinds."""
        found = []
        for ends in self.segments(text):
            best: list[tuple[float, int, Span | None]] = [(0.0, 0, None)]
            for j, segments in enumerate(ends):
                options = [(best[j][0], j, None)]
                for i, start, end, features in segments:
                    for kind in KINDS:
                        score = self._score(kind, features) - MARGIN
                        options.append((best[i][0] + score, i, (start, end, kind)))
                best.append(max(options, key=lambda o: o[0]))
            at = len(ends)
            while at:
                _, at, span = best[at]
                if span:
                    found.append(span)
        return found

    def fit(self, texts: list[str], rounds: int = 8, rate: float = 0.5, decay: float = 1e-3) -> Field:
        """Maximise the likelihood of the segments that the rules find, by stochastic gradient steps."""
        examples = []
        for text in texts:
            known = set(rule_spans(text))
            for ends in self.segments(text):
                examples.append((ends, known))
        for turn in range(rounds):
            for ends, known in examples:
                self._step(ends, known, rate / (1 + turn), decay)
        return self

    def _step(self, ends: list, known: set[Span], rate: float, decay: float) -> None:
        n = len(ends)
        scored = [
            (i, j, kind, features, self._score(kind, features), (start, end, kind) in known)
            for j, segments in enumerate(ends)
            for i, start, end, features in segments
            for kind in KINDS
        ]
        arriving, leaving = defaultdict(list), defaultdict(list)
        for i, j, _, _, score, _ in scored:
            arriving[j + 1].append((i, score))
            leaving[i].append((j + 1, score))
        forward, backward = [0.0] * (n + 1), [0.0] * (n + 1)
        for j in range(1, n + 1):
            forward[j] = _log_sum([forward[j - 1], *[forward[i] + s for i, s in arriving[j]]])
        for i in range(n - 1, -1, -1):
            backward[i] = _log_sum([backward[i + 1], *[backward[j] + s for j, s in leaving[i]]])
        for i, j, kind, features, score, real in scored:
            error = real - math.exp(forward[i] + score + backward[j + 1] - forward[n])
            if abs(error) > 1e-3:
                for f in features:
                    w = self.weights.get((kind, f), 0.0)
                    self.weights[kind, f] = w + rate * (error / len(features) - decay * w)


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


def fit_field(docs: DataFrame, sample: int = SAMPLE) -> Field:
    """A field fitted on at most ``sample`` texts, cut to the surroundings of their digits and at signs."""

    def clippings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        around = re.compile(r"(?:\S+\s+)?\S*[0-9@]\S*(?:\s+\S*[0-9@]\S*){0,7}")
        for batch in batches:
            found = [m[0] for t in batch.column("text").to_pylist() if t and _CLUE.search(t) for m in around.finditer(t)]
            yield pa.RecordBatch.from_arrays([pa.array([f for f in found if len(f) < 400], pa.string())], ["text"])

    clipped = docs.where(F.col("text").rlike("[0-9@]")).select("text").mapInArrow(clippings, "text string")
    rows = clipped.distinct().orderBy(F.xxhash64("text"), "text").limit(sample).collect()
    return Field().fit([r["text"] for r in rows])


def find_personal_data(docs: DataFrame, model: Field) -> DataFrame:
    """Add ``found``: an array of ``(kind, start, end, rule)`` for each whole text, by start and then by kind.

    Offsets count code points, and the end is exclusive. ``rule`` is true for
    spans of the rules; those of the field never overlap one. Null counts as the
    empty text, which has no spans. Rows may repeat, and a column named ``found``
    is replaced. An empty table gives no rows.
    """
    kept = docs.drop("found")
    span = StructType(
        [
            StructField("kind", StringType()),
            StructField("start", IntegerType()),
            StructField("end", IntegerType()),
            StructField("rule", BooleanType()),
        ]
    )

    def spans(text: str | None) -> list[dict]:
        if not text or not _CLUE.search(text):
            return []
        rules = rule_spans(text)
        covered = {at for start, end, _ in rules for at in range(start, end)}
        more = [s for s in model.find(text) if covered.isdisjoint(range(s[0], s[1]))]
        both = [(*s, True) for s in rules] + [(*s, False) for s in more]
        both.sort(key=lambda s: (s[0], KINDS.index(s[2])))
        return [{"kind": k, "start": a, "end": b, "rule": r} for a, b, k, r in both]

    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("rule", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([spans(t.as_py()) for t in batch.column("text")], arrow)
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "found"])

    return kept.mapInArrow(run, with_fields(kept.schema, found=ArrayType(span)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def documents_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document of the folder: counts and places by the rules, and all spans."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit_field(docs)).select("doc_id", "found")
    rules = F.filter("found", lambda s: s["rule"])

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["rule"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(k) for k in KINDS],
        F.sha2(_listed(rules).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
    )
