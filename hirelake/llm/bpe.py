"""Byte-pair encoding by speculation and verification.

Greedy longest match proposes the tokens of each word. A proposal is what the
merges would give if every adjacent pair of tokens is compatible: no merge across
their border could have come before the merges that built them. That test runs on
all pairs of many words at once. Words with an incompatible pair are merged exactly.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from ahocorasick import Automaton
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from hirelake.llm.tables import read, with_fields

# Stands for the word-end mark within a word; byte-level text never holds it.
_END = "\n"

# Chunks of text, and words, whose tokens a worker remembers; it forgets all when full.
REMEMBERED = 600_000

# Bytes of text that are encoded at once, or a single text if that is longer.
RUN = 4_000_000

# New chunks that are split into words at once; the library takes about a kilobyte for each.
AT_ONCE = 20_000

# Stands between words that are searched together; words hold no ASCII white space.
_BETWEEN = "\t"

_NEVER = np.iinfo(np.int64).max


def _listed(ids: np.ndarray, owner: np.ndarray, owners: int) -> pa.ListArray:
    """The ids of each owner, in the order in which they are given."""
    ends = np.cumsum(np.bincount(owner, minlength=owners))
    order = np.argsort(owner, kind="stable")
    return pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids[order].astype(np.int32))


class _Memory:
    """Looks up the token ids of strings, and has those of new strings made.

    Strings and ids are kept in Arrow arrays, which take a fraction of the memory of Python objects.
    """

    def __init__(self, make: Callable[[list[str]], pa.ListArray]) -> None:
        self._make = make
        self._forget()

    def _forget(self) -> None:
        self._strings = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def ids(self, strings: pa.StringArray) -> pa.ListArray:
        """The token ids of each string."""
        if len(self._strings) > REMEMBERED:
            self._forget()
        coded = strings.dictionary_encode()
        at = pc.fill_null(pc.index_in(coded.dictionary, self._strings), -1).to_numpy(zero_copy_only=False).copy()
        new = np.flatnonzero(at < 0)
        if len(new):
            at[new] = len(self._strings) + np.arange(len(new))
            added = coded.dictionary.take(pa.array(new))
            self._ids = pa.concat_arrays([self._ids, self._make(added.to_pylist())])
            self._strings = pa.concat_arrays([self._strings, added])
        return self._ids.take(pa.array(at).take(coded.indices))


class Encoder:
    """Encodes text with a byte-level BPE definition in the JSON format of the tokenizers library.

    The library's normaliser and pre-tokeniser split text into words, so words are
    exactly the library's. Definitions that need more than words and merges
    (unknown tokens, byte fallback, a post-processor or decoder) are refused.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        model = spec["model"]
        unsupported = [k for k in ("unk_token", "continuing_subword_prefix", "dropout", "byte_fallback") if model.get(k)]
        added = spec.get("added_tokens", [])
        unsupported += [k for k in ("lstrip", "rstrip", "single_word", "normalized") if any(t.get(k) for t in added)]
        if model["type"] != "BPE" or spec.get("decoder") or spec.get("post_processor") or unsupported:
            raise ValueError(f"unsupported tokenizer definition: {unsupported or 'model, decoder or post-processor'}")
        library = Tokenizer.from_str(definition)
        self._normalise = library.normalizer.normalize_str if library.normalizer else str
        self._split = library.pre_tokenizer.pre_tokenize_str
        self._special = {t["content"]: t["id"] for t in added}
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if added else None
        suffix = model.get("end_of_word_suffix") or ""
        self._suffix = _END if suffix else ""

        def inner(token: str) -> str:
            return token[: -len(suffix)] + _END if suffix and token.endswith(suffix) else token

        tokens = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in self._special.items()}
        self._ids = {inner(t): i for t, i in model["vocab"].items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self._ranks = {}
        parts = {}
        for rank, (left, right) in enumerate(pairs):
            a, b, whole = self._ids[inner(left)], self._ids[inner(right)], self._ids[inner(left + right)]
            self._ranks.setdefault((a, b), (rank, whole))
            parts.setdefault(whole, (a, b, rank))
        self._prepare_pairs(parts)
        known = range(max(tokens, default=-1) + 1)
        self._texts = pa.array([tokens.get(i) for i in known], pa.string())
        self._numbers = pa.array(map(str, known), pa.string())
        self._chunks = _Memory(self._encode_chunks)
        self._words = _Memory(self._encode_words)

    def _prepare_pairs(self, parts: dict[int, tuple[int, int, int]]) -> None:
        """Per token, the pieces at its right and left border, each with the merge that ends it."""
        size = max(self._ids.values(), default=0) + 1
        keys = np.fromiter((a * size + b for a, b in self._ranks), np.int64, len(self._ranks))
        order = np.argsort(keys)
        self._size = size
        self._pair_keys = keys[order]
        self._pair_ranks, self._pair_wholes = np.array(list(self._ranks.values()), np.int64).reshape(-1, 2)[order].T

        def border(side: int) -> tuple[np.ndarray, np.ndarray]:
            chains = {}
            for token in range(size):
                chain, at, until = [], token, _NEVER
                while True:
                    chain.append((at, until))
                    if at not in parts:
                        break
                    until = parts[at][2]
                    at = parts[at][side]
                chains[token] = chain
            depth = max(map(len, chains.values()), default=1)
            piece = np.full((size, depth), -1, np.int64)
            ends = np.full((size, depth), -1, np.int64)
            for token, chain in chains.items():
                piece[token, : len(chain)] = [p for p, _ in chain]
                ends[token, : len(chain)] = [e for _, e in chain]
            return piece, ends

        self._right, self._right_ends = border(1)
        self._left, self._left_ends = border(0)
        # A token stands for itself only if its own merges lead to it; others are never proposed.
        made = sorted(parts, key=lambda t: parts[t][2])
        sound = np.ones(size, bool)
        if made:
            a, b, rank = (np.array([parts[t][i] for t in made], np.int64) for i in range(3))
            clear = self._first_merge(a, b) >= rank
            for token, left, right, fine in zip(made, a.tolist(), b.tolist(), clear.tolist()):
                sound[token] = fine and sound[left] and sound[right]
        self._lengths = np.zeros(size, np.int64)
        self._finder = Automaton()
        for token, i in self._ids.items():
            if sound[i] and token:
                self._lengths[i] = len(token)
                self._finder.add_word(token, i)
        self._finder.make_automaton()

    def _first_merge(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The earliest merge across the border of each pair of tokens, while both pieces exist; else never."""
        first = np.full(len(a), _NEVER)
        right, right_ends, left, left_ends = self._right[a], self._right_ends[a], self._left[b], self._left_ends[b]
        for i in range(right.shape[1]):
            for j in range(left.shape[1]):
                rows = np.flatnonzero((right[:, i] >= 0) & (left[:, j] >= 0))
                if not len(rows) or not len(self._pair_keys):
                    continue
                key = right[rows, i] * self._size + left[rows, j]
                at = np.minimum(np.searchsorted(self._pair_keys, key), len(self._pair_keys) - 1)
                rank = np.where(self._pair_keys[at] == key, self._pair_ranks[at], _NEVER)
                # At equal rank the leftmost merge goes first: that inside the left token, else the one across.
                alive = (rank < right_ends[rows, i]) & (rank <= left_ends[rows, j]) & (rank < _NEVER)
                first[rows[alive]] = np.minimum(first[rows[alive]], rank[alive])
        return first

    def _propose(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens by longest match, and the number of the word that each belongs to."""
        found = self._finder.iter_long(_BETWEEN.join(words)) if len(self._finder) else ()
        last, ids = np.fromiter(chain.from_iterable(found), np.int64).reshape(-1, 2).T
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        return ids, np.searchsorted(ends, last, side="right")

    def _merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens by the merges themselves, lowest rank and leftmost first, and the number of the word of each.

        Each round does the next merge of every word that has one.
        """
        symbols = [[*w[:-2], w[-2:]] for w in words] if self._suffix else words
        ids = np.fromiter(map(self._ids.get, chain.from_iterable(symbols), repeat(-1)), np.int64)
        owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, symbols), np.int64, len(words)))
        ids, owner = ids[ids >= 0], owner[ids >= 0]
        finished = []
        while len(ids) and len(self._pair_keys):
            key = np.append(ids[:-1] * self._size + ids[1:], -1)
            key[:-1][owner[:-1] != owner[1:]] = -1
            at = np.minimum(np.searchsorted(self._pair_keys, key), len(self._pair_keys) - 1)
            order = np.where(self._pair_keys[at] == key, self._pair_ranks[at] * len(ids) + np.arange(len(ids)), _NEVER)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            following = np.minimum.reduceat(order, starts)
            live = following < _NEVER
            place = following[live] % len(ids)
            ids[place] = self._pair_wholes[at[place]]
            stays = np.repeat(live, np.diff(np.append(starts, len(ids))))
            finished.append((ids[~stays], owner[~stays]))
            stays[place + 1] = False
            ids, owner = ids[stays], owner[stays]
        finished.append((ids, owner))
        return tuple(np.concatenate(x) for x in zip(*finished))

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """The tokens of each word."""
        words = [w + self._suffix for w in words]
        ids, owner = self._propose(words)
        left = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(ids[left] * self._size + ids[left + 1], return_inverse=True)
        clash = self._first_merge(pairs // self._size, pairs % self._size) < _NEVER
        # A word with a character outside the vocabulary isn't covered by its tokens.
        covered = np.bincount(owner, self._lengths[ids], len(words))
        wrong = covered != np.fromiter(map(len, words), np.int64, len(words))
        wrong[owner[left[clash[which]]]] = True
        failing = np.flatnonzero(wrong)
        merged, place = self._merge([words[i] for i in failing])
        fine = ~wrong[owner]
        return _listed(np.append(ids[fine], merged), np.append(owner[fine], failing[place]), len(words))

    def _normalised(self, parts: list[str]) -> list[str]:
        """Each part normalised, together where that leaves their borders intact."""
        joined = " ".join(parts)
        if len(parts) == 1:
            return [self._normalise(joined)]
        if not _OTHER_SPACES.search(joined):
            normal = self._normalise(joined).split(" ")
            if len(normal) == len(parts):
                return normal
        half = len(parts) // 2
        return self._normalised(parts[:half]) + self._normalised(parts[half:])

    def _split_words(self, parts: list[str]) -> tuple[pa.StringArray, np.ndarray]:
        """The words of parts without ASCII white space, and the number of the part that each belongs to."""
        words, owners = [pa.array([], pa.string())], [np.zeros(0, np.int64)]
        for first in range(0, len(parts), AT_ONCE):
            normal = self._normalised(parts[first : first + AT_ONCE])
            ends = np.cumsum(np.fromiter(map(len, normal), np.int64, len(normal)) + 1)
            pieces = self._split(" ".join(normal))
            starts = np.fromiter((start for _, (start, _) in pieces), np.int64, len(pieces))
            words.append(pa.array((word for word, _ in pieces), pa.string()))
            owners.append(first + np.searchsorted(ends, starts, side="right"))
        return pa.concat_arrays(words), np.concatenate(owners)

    def _encode_chunks(self, chunks: list[str]) -> pa.ListArray:
        """The tokens of each chunk (a run without ASCII white space)."""
        parts, owner = chunks, np.arange(len(chunks))
        if self._special_pattern and self._special_pattern.search(" ".join(chunks)):
            split = [self._special_pattern.split(c) for c in chunks]
            parts, owner = list(chain.from_iterable(split)), np.repeat(owner, list(map(len, split)))
        special = np.fromiter(map(self._special.get, parts, repeat(-1)), np.int64, len(parts))
        plain, marks = np.flatnonzero(special < 0), np.flatnonzero(special >= 0)
        words, place = self._split_words([parts[i] for i in plain])
        found = self._words.ids(words)
        ids = np.append(found.flatten().to_numpy(), special[marks])
        part = np.append(np.repeat(plain[place], found.value_lengths().to_numpy()), marks)
        order = np.argsort(part, kind="stable")
        return _listed(ids[order], owner[part[order]], len(chunks))

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """The token ids of each text."""
        # Words never cross ASCII white space, so chunks between it can be encoded one by one.
        split = pc.ascii_split_whitespace(texts)
        found = self._chunks.ids(split.values)
        return pa.ListArray.from_arrays(found.offsets.take(split.offsets), found.values)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """The tokens of each list joined by spaces, as the library joins them without a decoder."""
        return _joined(ids, self._texts)

    def written(self, ids: pa.ListArray) -> pa.StringArray:
        """The ids of each list as decimal numbers joined by spaces."""
        return _joined(ids, self._numbers)


def _joined(ids: pa.ListArray, names: pa.StringArray) -> pa.StringArray:
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, names.take(ids.values)), " ")


# A normaliser may turn these into plain spaces or drop them.
_OTHER_SPACES = re.compile(r"[^\S\t-\r ]")


@lru_cache(maxsize=2)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs of bounded text."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // RUN)) + 1
    for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(sizes)]):
        yield batch.slice(start, end - start)


def encode(docs: DataFrame, tokenizer: str, joined: bool = False) -> DataFrame:
    """Add ``ids``, the tokens of each whole text, and ``decoded``, the text the tokens stand for.

    ``tokenizer`` is the path of a tokenizer definition, read once on the driver.
    With ``joined``, ``ids`` is text with a space between the ids, which is cheaper to make.
    Null counts as the empty text, which has no tokens. Rows may repeat. Columns
    of ``docs`` named ``ids`` or ``decoded`` are replaced. An empty table gives no rows.
    """
    kept = docs.drop("ids", "decoded")
    shared = docs.sparkSession.sparkContext.broadcast(_definition(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for part in chain.from_iterable(map(_runs, batches)):
            ids = encoder.encode(pc.fill_null(part.column("text").cast(pa.string()), ""))
            columns = [*part.columns, encoder.written(ids) if joined else ids, encoder.decode(ids)]
            yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "ids", "decoded"])

    schema = with_fields(kept.schema, ids=StringType() if joined else ArrayType(IntegerType()), decoded=StringType())
    return kept.mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts and digests of the tokens and the decoded text of every document of the folder.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    spaces = F.length("ids") - F.length(F.replace("ids", F.lit(" "), F.lit("")))
    return encode(read(spark, folder, "documents").select("doc_id", "text"), path, joined=True).select(
        "doc_id",
        F.when(F.col("ids") == "", 0).otherwise(spaces + 1).cast("long").alias("n_tokens"),
        F.sha2(F.col("ids").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
