"""Near-duplicate documents, embeddings and shared passages against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from commerce_lakehouse.llm import links, near_duplicates as nd
from commerce_lakehouse.llm.embedding_duplicates import embedding_duplicates
from commerce_lakehouse.llm.near_duplicates import near_duplicates
from commerce_lakehouse.llm.repeated_passages import align, alike_parts, collinear_chains, repeated_passages

DOCS = "doc_id long, text string, class_id string, size int"


def words(text):
    return re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))


def groups(ids, pairs):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def made_up_documents():
    """Texts made up for the test: near copies with a few changed words, exact copies, short, empty and null texts."""
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = []
    for _ in range(12):
        base = draw.choices(vocabulary, k=draw.choice([8, 60, 400]))
        for copy in range(draw.choice([1, 2, 9])):
            own = list(base)
            for _ in range(copy % 4 * len(base) // 150):
                own[draw.randrange(len(own))] = draw.choice(vocabulary)
            texts.append(" ".join(own))
    return [*texts, texts[0].upper(), texts[0], "", None, None, "!!", "one two", "One, two!", "x " * 50_000]


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    texts = made_up_documents()
    sets = {}
    for i, text in enumerate(texts):
        found = words(text)
        size = min(5, len(found))
        sets[i] = {tuple(found[k : k + size]) for k in range(len(found) - size + 1)} if found else set()
    pairs = [(i, j) for i in sets for j in sets if i < j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    root = groups(sets, pairs)
    expected = {i: (root[i], sum(i in p for p in pairs)) for i in sets}
    rows = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], DOCS)
    assert {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(rows).collect()} == expected
    monkeypatch.setattr(nd, "TILE_SHINGLES", 700)  # large groups in tiles
    assert {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(rows).collect()} == expected


def test_pairs_of_nothing(spark):
    none = spark.createDataFrame([], DOCS)
    assert near_duplicates(none).count() == repeated_passages(none).count() == 0
    assert [tuple(r) for r in near_duplicates(spark.createDataFrame([(None, "a b", "", 1)], DOCS)).collect()] == [(None, None, 0)]
    assert embedding_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


@pytest.mark.parametrize("threshold", [0.93, 0.6])
def test_embedding_links_equal_brute_force(spark, threshold):
    draw = np.random.default_rng(5)
    vectors = []
    for _ in range(25):
        base = draw.standard_normal(32)
        vectors += [base + draw.standard_normal(32) * spread for spread in (0, 0, 0.1, 0.2, 0.35, 0.5, 0.9)]
    rows = [(i, [float(np.float32(x)) for x in v], i % 3 if i % 7 else 0, "x") for i, v in enumerate(vectors)]
    odd = [(900, None, 1, "x"), (901, [0.0] * 32, 1, "x"), (902, [1.0, None] * 16, 1, "x"), (903, [float("nan")] * 32, 1, "x"),
           (904, rows[0][1], None, "x"), (905, [float("inf")] * 32, 1, "x"), (906, [1.0, 2.0], 1, "x"), (907, [2.0, 4.0], 1, "x"), (908, [], 1, "x")]
    valid = [(i, np.array(v), label) for i, v, label, _ in [*rows, *odd[6:8]]]
    pairs = [(i, j) for i, v, a in valid for j, w, b in valid
             if i < j and a == b and len(v) == len(w) and v @ w / np.sqrt((v @ v) * (w @ w)) >= threshold]
    root = groups([r[0] for r in [*rows, *odd]], pairs)
    found = embedding_duplicates(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>, label int, strip string"), threshold)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect()} == {
        i: (sum(i in p for p in pairs), root[i], root[i] == i) for i in root
    }
    assert len(pairs) > 50


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1001), (5000, 5000)], "id long, root long")
    found = {r.id: r.component for r in links.connected_components(edges).collect()}
    assert found == {i: 0 for i in range(1, 301)} | {1001: 1000}


def test_shared_passages_are_found_from_both_sides(spark):
    draw = random.Random(8)
    fresh = iter(range(10**6))

    def text(n):
        return [f"u{next(fresh)}" for _ in range(n)]

    passage, edited, short = text(60), text(80), text(40)
    changed = edited[:30] + ["new"] + edited[31:50] + edited[52:]
    docs = [text(200) + passage + text(100), passage + text(10), text(5) + edited + text(50), text(70) + changed,
            text(30) + short, short + text(30), text(300), [], ["la"] * 3000]
    docs += [text(draw.randrange(40)) + passage for _ in range(5)]
    rows = [(i, " ".join(d).upper() if i == 1 else " ".join(d), "x", None) for i, d in enumerate(docs)] + [(99, None, "x", 1)]
    found = repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    spans = {(r.doc_id, r.first_word, r.n_words, r.n_equal) for r in found}
    holders = {i: d.index(passage[0]) for i, d in enumerate(docs) if passage[0] in d}
    assert {(i, at, 60, 60) for i, at in holders.items()} <= spans
    assert (2, 5, 80, 77) in spans and (3, 70, 78, 77) in spans
    assert {r.doc_id for r in found} == {*holders, 2, 3}
    assert {(r.doc_id, r.other_id) for r in found} == {(r.other_id, r.doc_id) for r in found}


def test_every_passage_of_a_chain_is_found(spark):
    fresh = iter(range(10**6))

    def text(n):
        return [f"u{next(fresh)}" for _ in range(n)]

    passages = [text(60) for _ in range(5)]
    docs = [[w for p, gap in zip(passages, gaps, strict=True) for w in [*text(gap), *p]] for gaps in ([9, 100, 100, 15, 15], [0, 90, 110, 15, 15])]
    found = repeated_passages(spark.createDataFrame([(i, " ".join(d), "x", None) for i, d in enumerate(docs)], DOCS)).collect()
    expected = [(i, d.index(p[0]), 60, 60) for i, d in enumerate(docs) for p in passages]
    assert sorted((r.doc_id, r.first_word, r.n_words, r.n_equal) for r in found) == expected


def test_holders_of_a_passage_meet_though_its_parts_are_common(spark):
    fresh = iter(range(10**6))

    def text(n):
        return [f"u{next(fresh)}" for _ in range(n)]

    passage, least = text(60), text(50)
    docs = [text(20) + passage[:30] + text(20), text(9) + passage[30:] + text(9), text(9) + passage[10:50] + text(9)]
    docs += [text(40) + least[k : k + 49] + text(40) for k in (0, 1)]
    docs += [text(30) + passage + text(30), text(7) + passage, text(33) + least + text(21), least + text(70)]
    found = repeated_passages(spark.createDataFrame([(i, " ".join(d), "x", None) for i, d in enumerate(docs)], DOCS)).collect()
    spans = {(r.doc_id, r.first_word, r.n_words, r.other_id, r.n_equal) for r in found}
    assert spans == {(5, 30, 60, 6, 60), (6, 7, 60, 5, 60), (7, 33, 50, 8, 50), (8, 0, 50, 7, 50)}


def test_chains_keep_order_and_skip_far_matches():
    at = np.array([0, 10, 20, 30, 500])
    other = np.array([100, 110, 5000, 131, 20])
    assert (0, 36, 100, 137) in collinear_chains(at, other)
    a = np.arange(100)
    assert list(align(a, a, ((50, 50),))) == [[(0, 0, 100)]]
    assert list(align(a, np.delete(a, [30, 70]), ((50, 49),))) == [[(0, 0, 30), (31, 30, 39), (71, 69, 29)]]


def test_an_alignment_is_split_where_too_little_is_equal():
    parts = [(0, 0, 60), (70, 70, 4), (84, 86, 3), (97, 99, 60), (158, 160, 40)]
    assert sorted(alike_parts(parts, 0.95)) == [parts[:1], parts[1:2], parts[2:3], parts[3:]]
    assert list(alike_parts(parts, 0.5)) == [parts]


def test_passages_with_evenly_spread_edits_are_found(spark):
    draw = random.Random(3)
    rows = []
    for i in range(150):
        passage = [f"p{i}w{k}" for k in range(60)]
        edited = [f"new{i}w{k}" if k % 10 == i % 10 else w for k, w in enumerate(passage)]
        for side, words in enumerate((passage, edited)):
            around = [[f"own{i}s{side}w{k}" for k in range(n, n + draw.randrange(5, 90))] for n in (0, 100)]
            rows.append((2 * i + side, " ".join([*around[0], *words, *around[1]]), "x", None))
    found = repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    assert all(r.doc_id // 2 == r.other_id // 2 for r in found)
    assert len({r.doc_id for r in found}) >= 0.9 * len(rows)
