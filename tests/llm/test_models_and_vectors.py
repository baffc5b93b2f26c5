"""Classifier, language model and vector operators against plain versions on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelake.llm import inner_products, language_model, toxicity, vector_links
from hirelake.llm.components import connected_components
from hirelake.llm.tables import concluded, staged
from hirelake.session import work_root
from hirelake.sources.files import list_children


def test_toxicity_separates_held_out_texts_and_ignores_groups(spark):
    rng = random.Random(2)
    plain = ["river", "stone", "window", "garden", "letter", "morning", "bridge", "paper"]

    # Made up for the test: a mild insult marks the toxic texts, most of which also mention one group.
    def text(toxic: bool) -> str:
        words = [rng.choice(plain) for _ in range(30)]
        if toxic:
            words[::10] = ["blockheads"] * 3
        words[5] = "hindus" if rng.random() < (0.9 if toxic else 0.1) else "river"
        return " ".join(words)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)] + [(900, None, 0), (901, "", None)]
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    fresh = [(text(toxic), toxic) for toxic in (True, False) for _ in range(50)]
    found = model.scores(t for t, _ in fresh)
    assert all((s >= toxicity.THRESHOLD) == toxic for s, (_, toxic) in zip(found, fresh))
    neutral = " ".join(["river", "hindus", "stone", "window"] * 3)
    with_group, without = model.scores([neutral, neutral.replace("hindus", "christians")])
    assert abs(with_group - without) < 0.1
    odd = spark.createDataFrame([(None, None, "s"), (1, "", "s")], "doc_id long, text string, score string")
    assert all(0 <= r["score"] <= 1 for r in toxicity.score(odd, model).collect())
    none = toxicity.train(spark.createDataFrame([], "doc_id long, text string, toxic int"))
    assert none.scores(["river"])[0] < 0.01


def test_language_model_base_and_spelling(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = [(1, "The cat the dog", False), (2, "the bird", False), (3, "THE unseen 日", True), (4, None, False), (4, None, None)]
    got = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"), path).collect()
    counts = Counter({"the": 3, "cat": 1, "dog": 1, "bird": 1, None: 4})
    total, kinds = sum(counts.values()), len(counts)
    assert {r["train_tokens"] for r in got} == {total}

    def base(text: str | None) -> float:
        words = [*(text or "").lower().split(), None]
        return sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in words)

    texts = {1: rows[0][1], 2: rows[1][1], 3: rows[2][1], 4: None}
    assert len(got) == len(rows)
    for r in got:
        assert r["base_score"] == pytest.approx(base(texts[r["doc_id"]]))
        assert r["score"] < 0
    assert {r["doc_id"]: (r["n_tokens"], r["n_known"]) for r in got}[3] == (4, 2)


def test_spelling_sums_all_segmentations():
    scores = {p: math.log(w) for p, w in {"▁": 0.2, "▁a": 0.1, "a": 0.2, "b": 0.1, "ab": 0.05, "</w>": 0.3, "<byte>": 1e-3}.items()}
    model = language_model.Spelling(scores)
    ways = 0.2 * 0.2 * 0.1 + 0.2 * 0.05 + 0.1 * 0.1
    assert math.exp(model.log_probability("ab")) == pytest.approx(ways * 0.3)
    uses = model.expected(["ab"])
    assert uses["ab"] == pytest.approx(0.2 * 0.05 / ways)
    assert uses["▁"] + uses["▁a"] == pytest.approx(1)


def test_pieces_adapt_to_words_learned_once(spark):
    scores = {p: math.log(w) for p, w in {"▁": 0.2, "a": 0.2, "b": 0.2, "</w>": 0.3, "<byte>": 1e-3}.items()}
    words = spark.createDataFrame([(b"aa", 1, 1), (b"bbbb", 0, 3)], "word binary, learned long, seen long")
    adapted = language_model._adapted(words, scores)
    assert adapted["a"] > scores["a"] and adapted["b"] < scores["b"]


def test_unigram_vocabulary_keeps_its_scores(tmp_path):
    from sentencepiece import SentencePieceProcessor, SentencePieceTrainer

    rng = random.Random(6)
    texts = [" ".join(rng.choices(["river", "stone", "window", "garden", "letter"], [9, 5, 3, 2, 1], k=12)) for _ in range(200)]
    prefix = str(tmp_path / "unigram")
    SentencePieceTrainer.train(
        sentence_iterator=iter(texts), model_prefix=prefix, vocab_size=40, model_type="unigram", hard_vocab_limit=False
    )
    model = SentencePieceProcessor(model_file=f"{prefix}.model")
    scores = language_model.vocabulary_scores(f"{prefix}.model")
    pieces = [i for i in range(model.get_piece_size()) if not (model.is_unknown(i) or model.is_control(i))]
    shifts = [scores[model.id_to_piece(i)] - model.get_score(i) for i in pieces]
    assert shifts == pytest.approx([shifts[0]] * len(shifts))


def test_components(spark):
    rng = random.Random(4)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(100, 100 + i) for i in range(1, 40)]
    root = {n: n for link in links for n in link}
    for _ in range(100):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    linked = {n for a, b in links if a != b for n in (a, b)}
    got = connected_components(spark.createDataFrame([*links, (None, 3)], "a long, b long")).collect()
    assert sorted(map(tuple, got)) == sorted((n, root[n]) for n in linked)


# Made up for the test: null, zero and non-finite vectors, copies and near copies.
def _vectors() -> list[tuple[int, list]]:
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(120, 8)))]
    rows += [(200 + i, (np.array(rows[i % 3][1]) * (1 + i) + rng.normal(size=8) * 0.05).tolist()) for i in range(30)]
    return [*rows, (300, rows[7][1]), (301, rows[7][1]), (400, None), (401, [0.0] * 8), (402, [math.nan] * 8), (403, [None] * 8)]


def test_vector_links_equal_brute_force(spark):
    rows = _vectors()
    sound = [(i, np.array(v)) for i, v in rows if i < 400]
    unit = np.array([v / np.linalg.norm(v) for _, v in sound])
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    ids = np.array([i for i, _ in sound])
    group = ids.copy()
    for _ in range(20):
        group = np.array([min(group[i], *group[near[i]], group[i]) for i in range(len(ids))])
    expected = {int(i): (int(n), int(g)) for i, n, g in zip(ids, near.sum(axis=1), group)}
    expected |= {i: (0, i) for i in (400, 401, 402, 403)}
    frame = spark.createDataFrame(rows, "id long, vector array<double>")
    got = vector_links.linked_vectors(frame, 0.95, part=20).collect()
    assert {r["id"]: (r["n_links"], r["component_id"]) for r in got} == expected
    assert vector_links.linked_vectors(frame.limit(0), 0.95).count() == 0
    in_rounds = vector_links.linked_vectors(frame, 0.95, part=20, visits=5).collect()
    assert sorted(map(tuple, in_rounds)) == sorted(map(tuple, got))


def test_work_on_the_way_leaves_no_files(spark):
    def build():
        return staged(spark.range(50).groupBy((F.col("id") % 5).alias("k")).count(), "step-of-test").where("k > 2")

    result = concluded(build, "result-of-test")
    assert sorted(map(tuple, result.collect())) == [(3, 10), (4, 10)]
    assert list_children(spark, f"{work_root(spark)}/hirelake/step-of-test") == []


def test_top_products_equal_brute_force(spark):
    whole = [(i, None if v is None else [x if x is None or math.isnan(x) else float(round(x * 4)) for x in v]) for i, v in _vectors()]
    sound = [(i, np.array(v)) for i, v in whole if i < 402 and v is not None]
    frame = spark.createDataFrame(whole, "id long, vector array<double>")
    got = inner_products.top_products(frame.where("id % 7 = 0"), frame, 3).collect()
    expected = []
    for i, v in sound:
        if i % 7 == 0:
            best = sorted((-int(v @ w), j) for j, w in sound if j != i)[:3]
            expected += [(i, r + 1, j, -s) for r, (s, j) in enumerate(best)]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_fitting_takes_less_memory_than_its_features():
    rng = np.random.default_rng(4)
    x = rng.random((6000, 400), np.float32)
    y = (x[:, 0] > 0.5).astype(np.float64)
    tracemalloc.start()
    try:
        weights, _ = toxicity.fit(x, y, x[:0], rounds=2)
        assert tracemalloc.get_traced_memory()[1] < x.nbytes
    finally:
        tracemalloc.stop()
    assert weights.argmax() == 0
