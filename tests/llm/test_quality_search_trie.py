"""Quality classifier, lexical search and prefix trie against plain versions on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from hirelake.llm import lexical_search, prefix_trie, quality
from hirelake.llm.tables import sampled_labels


def _prose(rng: random.Random, words: int) -> list[str]:
    return ["".join(rng.choice(["ka", "lo", "mi", "ren", "tus"]) for _ in range(3)) for _ in range(words)]


def test_quality_separates_unseen_texts(spark):
    rng = random.Random(5)

    # Made up for the test: layout debris, stuttering and shouting mark the bad texts.
    def text(good: bool, kind: int) -> str:
        words = _prose(rng, rng.randint(20, 80))
        if good:
            return " ".join(words) + "."
        return [" | ".join(words), " ".join(w for w in words for _ in range(9)), "!! ".join(words)][kind % 3]

    rows = [(i, text(i % 4 > 0, i // 4), int(i % 4 > 0)) for i in range(600)] + [(900, None, 1), (901, "", None)]
    model = quality.train(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    fresh = [(i, text(i % 2 > 0, i // 2), "kept") for i in range(100)] + [(None, None, "kept"), (7, "", "kept")]
    found = quality.score(spark.createDataFrame(fresh, "doc_id long, text string, score string"), model).collect()
    assert len(found) == len(fresh) and all(0 <= r["score"] <= 1 for r in found)
    right = [(r["score"] >= quality.THRESHOLD) == (r["doc_id"] % 2 > 0) for r in found if r["text"]]
    assert sum(right) >= 97
    assert len({r["score"] for r in found if not r["text"]}) == 1
    none = quality.train(spark.createDataFrame([], "doc_id long, text string, label int"))
    assert none.bias == 0 and not none.weights.any()


def test_quality_ngrams_are_words_and_pairs():
    texts = pa.array(["Ab ab, ab", "", "ab", "ab, AB"])
    text, place = quality.ngrams(texts)
    grams = [set(place[text == i]) for i in range(4)]
    # Three words of which one repeats its neighbour, a sign, and three pairs.
    assert Counter(text.tolist()) == {0: 7, 2: 1, 3: 5}
    assert grams[2] <= grams[0] & grams[3] and len(grams[3]) == 4


def test_learner_follows_the_plain_updates():
    rng = np.random.default_rng(3)
    learner = quality.Learner(6)
    lead, squares = [0.0] * 6, [0.0] * 6

    def weight(i):
        if abs(lead[i]) <= learner.pull:
            return 0.0
        return -(lead[i] - math.copysign(learner.pull, lead[i])) / ((learner.calm + math.sqrt(squares[i])) / learner.rate + learner.ridge)

    for _ in range(200):
        at = rng.choice(6, 3, replace=False)
        values, label = rng.random(3), int(rng.random() < 0.5)
        learner.learn(at, values, label)
        w = [weight(i) for i in at]
        p = 1 / (1 + math.exp(-sum(a * b for a, b in zip(w, values))))
        for i, v, own in zip(at, values, w):
            slope = (p - label) * v
            lead[i] += slope - (math.sqrt(squares[i] + slope**2) - math.sqrt(squares[i])) / learner.rate * own
            squares[i] += slope**2
    assert np.allclose(learner.weights(), [weight(i) for i in range(6)])


def test_sampled_labels_take_the_lowest_hashes_once(spark):
    rows = [(i, i % 2) for i in range(5000)] + [(3, 1), (None, 1), (6000, None)]
    labels = spark.createDataFrame(rows, "doc_id long, toxic int")
    some = {r["doc_id"] for r in sampled_labels(labels, "toxic", 100).collect()}
    more = {r["doc_id"] for r in sampled_labels(labels, "toxic", 2000).collect()}
    assert len(some) == 100 and len(more) == 2000 and some < more
    assert sampled_labels(labels, "toxic", 10_000).count() == 5000


def _ranked(docs, items, top):
    """Every document scored for every item, term by term."""
    found = re.compile(r"[0-9A-Za-z\u0080-\U0010ffff]+")

    def terms(text):
        return found.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))

    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    length, holding = sum(n for _, _, n in counts), Counter(t for _, c, _ in counts for t in c)
    result = []
    for item, text in items:
        scores = []
        for i, c, n in counts:
            m = 10 + 90 * n * len(counts) // length
            each = [math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) & c.keys()]
            if sum(each) > 0:
                scores.append((-sum(each), i is None, i))
        result += [(item, rank + 1, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:top])]
    return result


@pytest.mark.parametrize("block_terms", [40, 50_000])
def test_lexical_search_equals_scoring_every_document(spark, block_terms):
    rng = random.Random(8)
    pool = _prose(rng, 120) + ["Éa", "ÉA", "x-1", "İ"]
    docs = [(i, " ".join(rng.choice(pool[: rng.choice([5, 124])]) for _ in range(rng.randint(1, 60)))) for i in range(300)]
    # Made up for the test: ties, repeated rows, missing ids and texts, and a very long text.
    docs += [(400, "same words"), (399, "same words"), (399, "same words"), (None, "same WORDS"), (500, None), (501, " ,;"), (502, " ".join(pool * 90))]
    items = [(i, " ".join(rng.sample(pool, rng.randint(1, 90)))) for i in range(12)] + [(20, "Words, same?"), (21, None), (22, "absent")]
    d = spark.createDataFrame([(*r, "x") for r in docs], "doc_id long, text string, score string").repartition(3)
    q = spark.createDataFrame([(*r, 1) for r in [*items, items[0]]], "item_id long, text string, rank int")
    found = [tuple(r) for r in lexical_search.top_documents(d, q, 4, block_terms).collect()]
    assert sorted(found, key=repr) == sorted(_ranked(docs, items, 4), key=repr)
    assert lexical_search.top_documents(d.limit(0), q).count() == lexical_search.top_documents(d, q.limit(0)).count() == 0


def _trie(conversations):
    """The trie node by node; ``conversations`` maps ids to their turns."""
    members, children, totals = defaultdict(list), defaultdict(list), {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        below = [totals[n] for n in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        totals[node] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
    for node, m in members.items():
        ends = ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        yield min(m), len(node), parent, len(m), len(children[node]), *totals[node], hashlib.sha256(ends.encode()).hexdigest()


def test_prefix_trie_equals_building_it_node_by_node(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "PIECE_IDS", 7)
    rng = random.Random(4)
    long = [("user", f"turn {i}") for i in range(70)]
    conversations = {c: [(rng.choice("ua"), rng.choice(["yes", "no", ""])) for _ in range(rng.randint(0, 6))] for c in range(-3, 90)}
    conversations |= {200: long, 201: long, 202: long[:50], 203: long[:40] + [("user", "other")], 204: [], 9: conversations[10]}
    rows = [(c, None if i == 0 else i, r or None, t or None, 0) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rows.append((None, 1, "user", "no conversation", 0))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int").repartition(4)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = [tuple(r) for r in prefix_trie.prefix_trie(turns, ids).collect()]
    assert sorted(found, key=repr) == sorted(_trie(conversations), key=repr)
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0


def test_subtree_totals_of_chains_stars_and_several_roots(spark):
    rng = random.Random(6)
    parents = {"a0": None, "b0": None, "c0": None}
    parents |= {f"a{i}": f"a{i - 1}" for i in range(1, 60)} | {f"b{i}": "b0" for i in range(1, 60)}
    parents |= {f"d{i}": rng.choice(list(parents)) for i in range(60)}
    totals = dict.fromkeys(parents, 0)
    for i, node in enumerate(parents):
        above = node
        while above:
            totals[above] += i
            above = parents[above]
    tree = spark.createDataFrame([(n, p, i) for i, (n, p) in enumerate(parents.items())], "node string, parent string, n int")
    assert {tuple(r) for r in prefix_trie.subtree_totals(tree, ["n"]).collect()} == set(totals.items())
