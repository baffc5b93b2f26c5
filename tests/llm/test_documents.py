"""Document operators against plain versions on small made-up rows, odd rows included."""

from __future__ import annotations

import os
import random
import tracemalloc
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hirelake.llm import bpe, line_dedup, mixing, near_duplicates, personal_data, sharding, similar_sets

SCHEMA = "doc_id long, text string, source string, size string"


def _prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ren", "tus"]) for _ in range(3)) for _ in range(words))


# Made up for the test: nulls, empty and blank texts, repeated rows and a column named like an added one.
TEXT = _prose(1, 60)
ROWS = [
    (1, TEXT, "a", "x"),
    (2, TEXT, "a", "x"),
    (3, TEXT + " end", None, None),
    (4, _prose(2, 50), "b", "x"),
    (4, _prose(2, 50), "b", "x"),
    (5, None, "b", "x"),
    (6, "", None, "x"),
    (7, " \t\n", "c", "x"),
    (None, _prose(3, 40), "c", "x"),
    (8, "one two", "c", "x"),
    (9, _prose(4, 3000), "d", "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mix_meets_its_targets(docs, nothing):
    rows = mixing.plan_mix(mixing.measured(docs)).collect()
    assert len(rows) == len(ROWS)
    taken, target, size = {}, {}, {}
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        size[r["source"]] = r["source_size"]
        target[r["source"]] = r["target"]
    # Sources a, b, c, d, null weigh 1, 2, 3, 1, 2; none may pass three times its size.
    weight, level = dict(zip(["a", "b", "c", "d", None], [1, 2, 3, 1, 2])), {}
    total, free = sum(size.values()), set(size)
    while True:
        unit = (total - sum(3 * size[s] for s in size if s not in free)) / sum(weight[s] for s in free)
        capped = {s for s in free if unit * weight[s] > 3 * size[s]}
        if not capped:
            break
        free -= capped
    level = {s: unit * weight[s] if s in free else 3 * size[s] for s in size}
    assert target == pytest.approx(level)
    assert all(abs(taken[s] - target[s]) <= 1 for s in taken)
    assert mixing.mix(docs).columns == docs.columns
    assert mixing.mix(nothing).count() == 0


def _least_capacity(sizes: list[int], shards: int) -> int:
    places = range(1, len(sizes))
    cuts = (c for n in range(shards) for c in combinations(places, n))
    return min(max(sum(sizes[a:b]) for a, b in zip((0, *c), (*c, len(sizes)))) for c in cuts)


def test_smallest_capacity_is_minimal(spark):
    from pyspark.sql import functions as F

    rng = random.Random(5)
    cases = [[rng.randint(1, 60) for _ in range(rng.randint(1, 9))] for _ in range(25)]
    df = spark.createDataFrame([(c,) for c in cases], "sizes array<long>")
    for shards in (1, 3):
        got = df.select("sizes", sharding.smallest_capacity(F.col("sizes"), shards).alias("c")).collect()
        assert [r["c"] for r in got] == [_least_capacity(r["sizes"], shards) for r in got]


def test_shards_keep_equal_texts_together(docs, nothing):
    rows = sharding.shard(docs, 3).collect()
    assert len(rows) == len(ROWS)
    for number in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == number)
        assert slots == list(range(len(slots)))
    by_text = {}
    for r in rows:
        by_text.setdefault(r["text_crc32"], set()).add(r["shard"])
    assert all(len(s) == 1 for s in by_text.values())
    assert sharding.shard(nothing, 3).count() == 0


def test_near_duplicates_form_classes(docs, nothing):
    rows = near_duplicates.duplicate_classes(docs).collect()
    classes = {r["doc_id"]: r["class_id"] for r in rows}
    assert len(rows) == len(ROWS)
    assert classes[1] == classes[2] == classes[3] == 1
    assert classes[5] == classes[6] == 5
    assert {classes[i] for i in (4, 7, 8, 9)} == {4, 7, 8, 9} and classes[None] is None
    kept = near_duplicates.deduplicate(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "4", "5", "7", "8", "9", "None"]
    assert near_duplicates.duplicate_classes(nothing).count() == 0


def test_copies_with_a_repeated_passage_are_near_duplicates(spark):
    # Made up for the test: each copy ends in one word many times over.
    texts = [_prose(100 + i, 200) for i in range(12)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(100 + i, t + " again" * 400) for i, t in enumerate(texts)]
    got = near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == {i: i % 100 for i, _ in rows}


def test_repeated_lines_keep_their_first_place(spark, nothing):
    first, other = _prose(7, 30), _prose(8, 30)
    near = first.replace(first.split()[4], "changed", 1)
    rows = [(1, f"{first}\n\n{other}"), (2, f"{near}\nown line"), (3, other), (3, other), (4, None), (None, "own line"), (5, "")]
    got = line_dedup.deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = sorted((str(r["doc_id"]), r["text"], r["removed_lines"]) for r in got if r["text"] is not None)
    expected = [("1", f"{first}\n\n{other}", 0), ("2", "own line", 1), ("3", "", 1), ("3", "", 1), ("5", "", 0), ("None", "", 1)]
    assert texts == sorted(expected)
    assert len(got) == len(rows)
    assert line_dedup.deduplicate_lines(nothing).count() == 0


def test_near_copies_that_share_a_frequent_passage_are_linked(spark):
    # Made up for the test: 15 of 20 words are common to all lines, and each line has a copy that differs in one letter.
    rng, passage = random.Random(11), _prose(10, 15)
    lines = [f"{passage} " + " ".join("".join(rng.choices("abcdefghijklmnop", k=8)) for _ in range(5)) for _ in range(300)]
    rows = [(i, line) for i, line in enumerate(lines)] + [(1000 + i, line[:-1] + "z") for i, line in enumerate(lines)]
    got = line_dedup.deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["removed_lines"] for r in got} == {i: int(i >= 1000) for i, _ in rows}


def test_near_copies_without_spaces_are_linked(spark):
    # Made up for the test: an address, a row of tab-separated fields, and two words; each has a copy with one change.
    address = "https://www.example.org/" + _prose(12, 12).replace(" ", "/")
    row, pair = _prose(13, 20).replace(" ", "\t"), _prose(14, 8).replace(" ", "", 6)
    rows = [(1, address), (2, row), (3, pair), (4, address + "x"), (5, row.replace("\t", "\t7", 1)), (6, pair + "x")]
    got = line_dedup.deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["removed_lines"] for r in got} == {1: 0, 2: 0, 3: 0, 4: 1, 5: 1, 6: 1}


def test_few_pairs_of_unlike_groups_are_compared_and_no_link_is_lost(spark, monkeypatch):
    # Sets made up for the test: three families around common cores, and sets that have only half of a core.
    rng = random.Random(5)
    sets = {}
    for family in range(3):
        core = [rng.getrandbits(60) for _ in range(200)]
        for i in range(120):
            kept = rng.sample(core, 190 if i % 3 else 110)
            sets[family * 1000 + i] = kept + [rng.getrandbits(60) for _ in range(200 - len(kept))]
    parent = {n: n for n in sets}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in combinations(sets, 2):
        common = len(set(sets[a]) & set(sets[b]))
        if common >= 0.8 * (400 - common):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    compared = []
    links = similar_sets._links
    monkeypatch.setattr(similar_sets, "_links", lambda pairs, *rest: compared.append(pairs.count()) or links(pairs, *rest))
    items = spark.createDataFrame(list(sets.items()), "node long, item array<long>")
    nodes = items.select("node", F.array((F.col("node") / 1000).cast("long")).alias("bands"))
    for crowd in (None, 10):
        compared.clear()
        found = similar_sets.similar_groups(nodes, lambda wanted: items.join(wanted, "node"), lambda item: item, 0.8, crowd)
        linked = {n for n in sets if sum(root(m) == root(n) for m in sets) > 1}
        assert {r["node"]: r["component"] for r in found.collect()} == {n: root(n) for n in linked}
        assert sum(compared) < 3 * len(sets)


def test_barely_similar_sets_are_not_compared_in_all_pairs(spark, monkeypatch):
    # Sets made up for the test: about half of all pairs are similar enough for a link.
    rng = random.Random(6)
    core = [rng.getrandbits(60) for _ in range(200)]
    sets = {i: rng.sample(core, 189) + [rng.getrandbits(60) for _ in range(11)] for i in range(300)}
    left = []
    join = similar_sets._links_of_groups
    monkeypatch.setattr(similar_sets, "_links_of_groups", lambda apart, *rest: left.append(apart.count()) or join(apart, *rest))
    items = spark.createDataFrame(list(sets.items()), "node long, item array<long>")
    nodes = items.select("node", F.array(F.lit(1).cast("long")).alias("bands"))
    found = similar_sets.similar_groups(nodes, lambda wanted: items.join(wanted, "node"), lambda item: item, 0.8)
    assert {r["node"]: r["component"] for r in found.collect()} == dict.fromkeys(sets, 0)
    assert sum(left) < 2 * len(sets)


def test_columns_of_the_caller_are_kept(spark):
    # Made up for the test: columns named like those that the operators use themselves.
    names = ["size", "target", "taken", "copies", "position", "source_size", "first_id", "node", "lines", "row", "removed_lines"]
    rows = [(i, _prose(50 + i, 20), "s", *[f"{n} {i}" for n in names]) for i in range(4)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    for result in (mixing.mix(docs), near_duplicates.deduplicate(docs)):
        assert {tuple(r) for r in result.collect()} == set(rows)
    found = line_dedup.deduplicate_lines(docs).collect()
    assert {tuple(r)[:-1] for r in found} == {r[:-1] for r in rows} and {r["removed_lines"] for r in found} == {0}


def test_address_parts_may_have_very_many_zeros():
    text = f"at {'0' * 5000}10.1.1.1 or {'0' * 5000}999.1.1.1"
    assert [text[a:b].lstrip("0") for a, b, _ in personal_data.rule_spans(text)] == ["10.1.1.1"]


def test_tokens_equal_the_library(spark, docs, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, rng = Tokenizer.from_file(path), random.Random(9)
    texts = ["".join(rng.choice("aabcdeehilnorst   's.,ÄéßΣ1\n") for _ in range(200)) for _ in range(60)]
    # Made up for the test: special tokens, joined and unspaced characters, odd white space and a very long word.
    texts += ["İ ΣΑΣ áb x<|endoftext|>y 日本語 \x1c\xa0z 😀😀", "a" * 3001, "", None, "don't  we'll", "a\x85b \x85 c\u3000d \u2003 e"]
    frame = spark.createDataFrame([(t, "old") for t in texts], "text string, ids string")
    for row in bpe.encode(frame, path).collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
    for row in bpe.encode(frame, path, joined=True).collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == " ".join(map(str, ids))
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode(nothing, path).count() == 0


def test_remembered_tokens_take_little_memory():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = bpe.Encoder(file.read())
    rng = random.Random(3)
    words = ["".join(rng.choices("aeinorst", k=9)) for _ in range(50_000)]
    texts = pa.array([" ".join(words[i : i + 500]) for i in range(0, len(words), 500)])
    before = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        first = encoder.encode(texts).to_pylist()
        assert encoder.encode(texts).to_pylist() == first
        del first
        assert tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before < 150 * len(words)
    finally:
        tracemalloc.stop()


def test_new_chunks_are_split_a_few_at_once(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = bpe.Encoder(file.read())
    split, seen = encoder._split, []
    monkeypatch.setattr(encoder, "_split", lambda text: seen.append(len(text.split())) or split(text))
    words = [f"{'x' * (i % 7)}{i}" for i in range(2 * bpe.AT_ONCE + 5)]
    whole = encoder.encode(pa.array([" ".join(words)])).to_pylist()[0]
    assert sum(seen) == len(words) and max(seen) <= bpe.AT_ONCE
    assert whole == [i for ids in encoder.encode(pa.array(words)).to_pylist() for i in ids]


def test_personal_data_rules_and_field(spark, docs, nothing):
    # Made up for the test; none of it belongs to anybody.
    text = "mail a.b@mail.example.org, host 10.0.0.300 or 10.0.0.30. card 4111 1111 1111 1111 call +1 (212) 555-0100 now"
    spans = [(text[a:b], kind) for a, b, kind in personal_data.rule_spans(text)]
    assert spans == [
        ("a.b@mail.example.org", "email"),
        ("10.0.0.30", "ip"),
        ("4111 1111 1111 1111", "card"),
        ("+1 (212) 555-0100", "phone"),
    ]
    samples = [f"word call +1 (212) 555-{n:04d} now version 2.{n} of" for n in range(150)]
    field = personal_data.Field().fit(samples)
    missed = "call +1 (212) 555-0199 10.0.0.300 now"
    assert personal_data.rule_spans(missed) == []
    assert [missed[a:b] for a, b, _ in field.find(missed)][:1] == ["+1 (212) 555-0199"]
    assert field.find("version 2.7 of") == []
    found = personal_data.find_personal_data(docs, field).collect()
    assert len(found) == len(ROWS) and not any(r["found"] for r in found)
    assert personal_data.find_personal_data(nothing, field).count() == 0
