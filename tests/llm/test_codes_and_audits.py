"""Vector codes, filter audits and personal data against plain Python, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from commerce_lakehouse.llm.filter_audit import audit_filters, text_features
from commerce_lakehouse.llm import personal_data
from commerce_lakehouse.llm.personal_data import find_personal_data, redacted, span_digests
from commerce_lakehouse.llm.vector_codes import compress_vectors

VECTORS = "vec_id long, embedding array<float>, label int, code string"
DOCS = "doc_id long, text string, source string, n_words int, spans string"
LABELS = "doc_id long, quality int, toxic int, part string"


# ------------------------------------------------------------------ vectors
def lloyd(rows, parts, entries, rounds):
    """The codes, errors and codebooks of one machine that looks at every vector."""
    whole = np.floor(np.array([r[1] for r in rows], np.float32).astype(np.float64) * 1024).astype(np.int64)
    cut = np.split(whole, parts, axis=1)
    books = [c[:entries].copy() for c in cut]
    for left in range(rounds, -1, -1):
        apart = [((c[:, None] - b[None]) ** 2).sum(2) for c, b in zip(cut, books, strict=True)]
        codes = [a.argmin(1) for a in apart]
        for c, b, code in zip(cut, books, codes, strict=True) if left else ():
            for k in set(code.tolist()):
                b[k] = c[code == k].sum(0) // (code == k).sum()
    return np.stack(codes, 1), sum(a.min(1) for a in apart), books


def test_codes_equal_those_of_one_machine(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(9, 8))
    rows = [(int(i), (centres[i % 9] + rng.normal(scale=0.2, size=8)).tolist(), [None, 0, 1][i % 3], "x") for i in rng.permutation(700)]
    rows += [(1000 + i, [0.25] * 8, 0, "x") for i in range(400)]  # a third of all rows are copies
    rows += [(2000, [3e5] * 8, 1, "x"), (2001, [-0.0] * 8, None, "x")]
    odd = [(-1, None, 0, "x"), (-2, [math.nan] * 8, 0, "x"), (-3, [1.0] * 7 + [None], 0, "x"), (-4, [math.inf] * 8, 0, "x"), (-5, [], 0, "x"), (5000, [1.0], 0, "x")]
    found = {r.vec_id: r for r in compress_vectors(spark.createDataFrame(rows + odd, VECTORS), entries=16).collect()}
    rows.sort()
    codes, errors, books = lloyd(rows, 4, 16, 4)
    labels = Counter()
    for row, error in zip(rows, errors.tolist(), strict=True):
        labels[row[2]] += error
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    assert found.keys() == {r[0] for r in rows}
    for row, code, error in zip(rows, codes, errors.tolist(), strict=True):
        assert tuple(found[row[0]]) == (row[0], "".join(f"{c:02x}" for c in code), error, labels[row[2]], digest)


def test_no_or_few_vectors(spark):
    assert compress_vectors(spark.createDataFrame([], VECTORS)).count() == 0
    assert [r.code for r in compress_vectors(spark.createDataFrame([(1, [1.0] * 4, None, "x")] * 2, VECTORS)).collect()] == ["00000000"] * 2


# ------------------------------------------------------------------ filters
TEXTS = ["", None, "one two one", "A B C", "a $ b", "x" * 2_000_000, "é" * 30 + " É", "w " * 300, " ".join(map(str, range(250))), "\t\x0b 漢字 漢字\x00 \x85 ", "Aa aA", "p|q"]


def fails(text, seen):
    text, words = text or "", re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return ("A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words)) + "C" * (100 * len(re.findall("[A-Z]", text)) > 2 * len(text))
            + "D" * bool(re.search(r"[#$%&*|]", text)) + "E" * (text in seen))


def test_every_order_of_filters(spark):
    documents = [(i, TEXTS[i % len(TEXTS)], [None, "", "s1", "s2"][i // 7 % 4], 0, "x") for i in range(60)]
    labels = [(i, i % 2, i % 5 == 0, "x") for i in range(0, 60, 3)]
    labels = [(a, b, int(c), d) for a, b, c, d in labels] + [(0, None, None, "x"), (777, 1, 1, "x")]
    rated = {0: (0, 1)} | {r[0]: r[1:3] for r in labels if r[0]}
    seen, parts = set(), defaultdict(list)
    for doc, text, source, *_ in documents:
        parts[source or ""].append((fails(text, seen), *rated.get(doc, (None, None))))
        seen.add(text or "")
    expected = {}
    for part, rows in parts.items():
        gone, steps = Counter(), {}
        for order in itertools.permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order):
                removed = [r for r in left if f in r[0]]
                left = [r for r in left if f not in r[0]]
                gone[f] += len(removed)
                steps["".join(order), step + 1] = (f, len(left), len(removed), sum(f in r[0] for r in rows) - len(removed),
                                                   sum(r[0] == f for r in rows), sum(r[1] == 1 for r in removed), sum(r[2] == 1 for r in removed))
        expected |= {(part, *k): (*v[1:], gone[v[0]]) for k, v in steps.items()}
    found = audit_filters(spark.createDataFrame(documents, DOCS).repartition(5), spark.createDataFrame(labels, LABELS)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected


def test_no_documents_to_filter(spark):
    assert audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).count() == 0


def test_words_of_equal_hash_are_told_apart(monkeypatch):
    import pyarrow as pa

    from commerce_lakehouse.llm import filter_audit

    hashes = filter_audit._hashes
    # Every word gets the same hash at first, and one of two later on.
    monkeypatch.setattr(filter_audit, "_hashes", lambda d, s, n, seed: hashes(d, s, n, seed) % np.uint64(1 + min(seed, 1)))
    texts = ["a b a c b a", "", "a", "ab ba ab x"]
    assert text_features(pa.array(texts))[1].to_pylist() == [len(set(t.split())) for t in texts]


# ------------------------------------------------------------------ personal data
def luhn(text):
    digits = [int(c) for c in text if c.isdigit()][::-1]
    return 14 <= len(digits) <= 19 and sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(digits)) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= sum(c.isdigit() for c in m) <= 15),
}


def confirmed(text):
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, (rule, passes)) in enumerate(RULES.items(), 1)
             for m in re.finditer(rule, text or "") if passes(m.group())]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


def made_up_texts():
    """Texts from scraps of personal data, all made up, in random order, so that they touch and overlap."""
    scraps = ["a.b@c.de", "@", "x@y", "x@y.z_q@w.e.", "1.2.3.4", "300.1.1.1", "0255.00.1.01", ".", "4111 1111-1111 1111", "4111111111111112", "+", "+1 (984) 555-5227",
              " ", "-", "7", "12", "é😀", "(", ")", "\n", "call", "mail "]
    pick = random.Random(5)
    return ["".join(pick.choices(scraps, k=pick.randint(0, 14))) for _ in range(1500)]


def test_confirmed_spans_are_the_leftmost_matches(spark):
    texts = [None, "", *made_up_texts()]
    rows = spark.createDataFrame([(i, t, "s", 0, "x") for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: r for r in span_digests(rows).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        spans = confirmed(text)
        assert found[i].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest(), text
        assert tuple(found[i])[1:5] == tuple(sum(s.startswith(k) for s in spans) for k in RULES)
        assert set(spans) <= set(found[i].spans.split(",")) if spans else True


def test_trees_add_what_looks_and_stands_like_personal_data(spark):
    pick = random.Random(1)

    def number():  # made up
        return f"({pick.randint(100, 999)}) 555-{pick.randint(1000, 9999)}"

    texts = [f"You may call +1 {number()} today" for _ in range(300)] + [f"part {pick.randint(10**8, 10**9)} of the stock" for _ in range(300)]
    texts += [f"You may call 1 {number()} today" for _ in range(5)]
    rows = spark.createDataFrame([(i, t, "s", 0, "x") for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: r.spans for r in find_personal_data(rows).collect()}
    assert all(len(found[i]) == 1 and found[i][0].confirmed for i in range(300)) and not any(found[i] for i in range(300, 600))
    assert [[(s.kind, s.start, s.confirmed) for s in found[i]] for i in range(600, 605)] == [[("phone", 13, False)]] * 5


@pytest.mark.parametrize("text", ["x" * 3_000_000, "1" * 1_000_000, "a@" * 300_000, "a@b" + ".c" * 300_000, "+1" + " " * 500_000, "1.1.1.1 " * 50_000])
def test_very_long_texts_end_in_time(spark, text):
    row = span_digests(spark.createDataFrame([(1, text, "s", 0, "x")] * 2, DOCS)).collect()
    assert len(row) == 2 and row[0].n_email == (".c.c" in text) and row[0].n_ip == text.count("1.1.1.1 ")


def test_spans_are_masked_once(spark):
    rows = spark.createDataFrame([(1, "é a@b.cd, +4111 1111 1111 1111!", "s", 0, "x"), (2, "none", "s", 0, "x"), (3, "", "s", 0, "x")], DOCS)
    found = rows.select("doc_id", "text").join(find_personal_data(rows), "doc_id")
    assert {r.doc_id: r.t for r in found.select("doc_id", redacted(F.col("text"), F.col("spans")).alias("t")).collect()} == {
        1: "é [EMAIL], +[CARD]!", 2: "none", 3: ""}


def test_no_documents_with_personal_data(spark):
    assert find_personal_data(spark.createDataFrame([], DOCS)).count() == 0


def test_personal_data_is_learned_from_every_candidate(spark, monkeypatch):
    # Made-up numbers; those with a plus sign are complete.
    numbers = ", ".join(f"+1 212 555 {n:04d}, 555 {n:04d}" for n in range(100))
    rows = spark.createDataFrame([(i, f"{numbers}, call {i}") for i in range(150)], "doc_id long, text string")
    learned = []

    class Counted(personal_data.GBTClassifier):
        def _fit(self, dataset):
            learned.append(dataset.count())
            return super()._fit(dataset)

    monkeypatch.setattr(personal_data, "GBTClassifier", Counted)
    assert find_personal_data(rows).count() == 150
    assert learned[0] > 0.7 * 150 * 200
