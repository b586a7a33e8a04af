"""Operators on single texts against plain Python, exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from commerce_lakehouse.llm import decontamination, jobs, likelihood, packing
from commerce_lakehouse.llm.chat import ChatTemplate, conversation_digests, format_conversations
from commerce_lakehouse.llm.decontamination import decontaminate
from commerce_lakehouse.llm.language import fit_languages, identify_languages
from commerce_lakehouse.llm.likelihood import score_documents
from commerce_lakehouse.llm.line_duplicates import line_digests, without_shared_lines
from commerce_lakehouse.llm.packing import LengthPlan, pack
from commerce_lakehouse.llm.quality import fit_grades, grade_documents

LOWER = {i: i + 32 for i in range(65, 91)}
DOCS = "doc_id long, text string, dropped string, n_words int"
#: Texts made up for the tests: odd spaces, other scripts, signs, control characters and one very long word.
ODD = ["", None, None, "!!", "  \n\n ", "ÀÉ straße 漢字 😀", "a\x00b\x0bc\r\n", "x" * 3_000_000, "Plain words here.", "Plain words here.", "12 34"]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(params=["made up", "odd"])
def texts(request, spark, odd_dir):
    if request.param == "made up":
        return ODD
    return [r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").orderBy("doc_id").collect()]


def test_windows_are_found_in_one_pass_or_more(spark, texts, monkeypatch):
    items = [(1, "Plain words here, in an item of more than ten words."), (2, "plain words"), (10, None), (11, "!"), (12, "漢字"), (2, "here")]
    items += [(100 + i, t) for i, t in enumerate(t for t in texts if t and 60 < len(t) < 400)][:30]

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    windows = defaultdict(set)
    for item, text in items:
        found = words(text)
        size = min(10, len(found))
        for i in range(len(found) - size + 1 if found else 0):
            windows[tuple(found[i : i + size])].add(item)
    expected = {}
    for doc, text in enumerate(texts):
        found, hit, own = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(found) - size + 1):
                if some := windows.get(tuple(found[i : i + size])):
                    own |= some
                    hit |= {*range(i, i + size)}
        expected[doc] = (len(found), len(hit), len(own), sha(",".join(sorted(map(str, own)))), bool(hit))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for most in (200_000, 40):
        monkeypatch.setattr(decontamination, "WINDOWS_PER_PASS", most)
        assert {r[0]: tuple(r[1:6]) for r in decontaminate(frame(spark, texts), benchmark).collect()} == expected
    assert not decontaminate(frame(spark, texts), benchmark.limit(0)).filter("contaminated").count()


def test_lines_of_many_documents_stay_in_the_last(spark, texts):
    line = "A line that five documents hold, word for word, é."
    texts = [*texts, *[f"own {i}\n \t{line.upper() if i % 2 else line}\r\n{line}\nend" for i in range(6)], "\n".join([line] * 200)]
    line_of = defaultdict(set)

    def key(one):
        return one.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    for doc, text in enumerate(texts):
        for one in (text or "").split("\n"):
            if len(key(one)) >= 40:
                line_of[key(one)].add(doc)
    expected = {}
    for doc, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(line_of[key(x)]) < 5 or max(line_of[key(x)]) == doc]
        expected[doc] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    assert {r[0]: tuple(r[1:]) for r in line_digests(frame(spark, texts)).collect()} == expected
    assert without_shared_lines(frame(spark, texts)).columns == ["doc_id", "dropped", "n_words", "text", "n_lines", "n_dropped"]


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences(spark, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack(frame(spark, texts)).collect():
        pieces[r.doc_id].append((r.piece, r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes())
    for doc, own in enumerate(ids):
        found = sorted(pieces[doc])
        first = (len(own) - 1) % 2048 + 1
        starts = [0, *range(first, len(own), 2048)]
        assert found == [(k, s, e - s) for k, (s, e) in enumerate(zip(starts, [*starts[1:], len(own)], strict=True))]
    for some in sequences.values():
        end = 0
        for offset, length in sorted(some):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= 1.01 * sum(map(len, ids)) / 2048 + 1


@pytest.mark.parametrize(("blanks", "ids"), [(" " * 3_000_000, [220] * 2_999_999), ("\n" * 3_000_000, [628] * 1_499_999 + [198]), (" \t" * 1_000_000, [220, 197] * 999_999 + [220])])
def test_very_long_runs_of_blanks_are_encoded(spark, blanks, ids):
    word = {" ": [1573], "\n": [198, 4775], "\t": [197, 4775]}[blanks[-1]]  # "word", with the blank where the vocabulary has both as one
    end = {" ": [220], "\n": [628], "\t": [197]}[blanks[-1]]
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    assert packing.token_ids(f"word{blanks}word", ranks).tolist() == [4775, *ids, *word]
    whole = [*ids[:-1], *end] if blanks[-1] == "\n" else [*ids, *end]
    assert packing.token_ids(blanks, ranks).tolist() == whole
    assert packing.token_ids(f"{blanks}<|endoftext|>", ranks).tolist() == [*whole, 50256]
    expected = [*([4775, *ids, *word]), 0]
    found = sorted(pack(frame(spark, [f"word{blanks}word"])).collect(), key=lambda r: r.start)
    assert [r.ids_crc32 for r in found] == [zlib.crc32(np.array(expected[r.start : r.start + r.length], "<u4").tobytes()) for r in found]


def test_short_runs_of_blanks_are_encoded_alike(monkeypatch):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    draw = np.random.default_rng(4)
    texts = ["".join(draw.choice(["a", " ", "\n", "\t", "\u3000", "\x1c", "!", "<|endoftext|>", "漢"], 40, p=[0.1, 0.4, 0.2, 0.1, 0.05, 0.05, 0.04, 0.03, 0.03])) for _ in range(500)]
    expected = [packing.encoding(ranks).encode(t, allowed_special="all") for t in texts]
    monkeypatch.setattr(packing, "LONG_RUN", 3)
    assert [packing.token_ids(t, ranks).tolist() for t in texts] == expected


def test_plan_uses_every_piece_once():
    draw = np.random.default_rng(2)
    for n in (0, 1, 50, 20_000):
        counts = Counter(np.minimum(64, draw.geometric(0.05, n)).tolist())
        plan = LengthPlan(counts, 64)
        used = Counter()
        for pattern, times in plan.patterns:
            assert sum(pattern) <= 64 and times > 0
            used.update({length: times * k for length, k in Counter(pattern).items()})
        assert used == counts
        assert {(r, s) for r, s in zip(plan.slots()["length"], plan.slots()["rank"], strict=True)} or not n


def test_base_scores_and_counts_are_exact(spark, texts):
    learn = [i % 5 != 1 for i in range(len(texts))]
    rows = [(i, t, x, 0) for i, (t, x) in enumerate(zip(texts, learn, strict=True))]
    found = {r.doc_id: r for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string, learn boolean, slice int")).collect()}
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)), None] for t in texts]
    counts = Counter(w for own, x in zip(tokens, learn, strict=True) if x for w in own)
    total, size = sum(counts.values()), len(counts)
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (size + 1))) for w in own)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert found[i].base_score == pytest.approx(base, rel=1e-9) and found[i].score < 0
    if len(texts) > 100:  # the mixed model predicts texts that it hasn't seen better than single words do
        held_out = [r for r in found.values() if not learn[r.doc_id]]
        assert sum(r.score for r in held_out) > 0.95 * sum(r.base_score for r in held_out)


def test_conversations_read_back(spark):
    said = ["plain", "", None, "</s>[INST] ok [/INST]", "<|end|>\\<|turn|>\\\\", "<<|end|>", "a\n<|text|>é😀", "\\"]  # made up for the test
    rows = [(c, t, role, said[(c + t) % len(said)], "x") for c in range(8) for t, role in enumerate(["system", "user", "assistant", "user", "assistant"])]
    rows += [(20, 0, "assistant", "first", "x"), (21, 0, None, "who", "x"), (21, 0, None, "who", "x"), (22, 1, "to<|text|>ol", "b", "x"), (22, None, "user", "a", "x")]
    formatted = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segments string"))
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        turns[conv].append((-1 if turn is None else turn, role or "", text or ""))
    for r in conversation_digests(formatted).collect():
        own = sorted(turns[r.conv_id])
        learned = "".join(t for _, role, t in own if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(own), sha("".join(f"{role}\n{t}\n" for _, role, t in own)))
        assert (r.loss_chars, r.loss_sha256, r.in_order) == (len(learned), sha(learned), r.conv_id < 8)
    for r in formatted.collect():
        texts = [s.text for s in r.segments if s.text not in ("<|end|>",) and not s.text.startswith("<|turn|>")]
        assert not any(c in t for t in texts for c in ChatTemplate().control)


def test_languages_of_unseen_texts(spark, mid_dir):
    found = jobs.document_languages(spark, mid_dir).join(spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang"), "doc_id")
    rows = found.filter("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows) and all(0 <= r.score <= 1 for r in rows)


def test_languages_of_odd_texts(spark):
    learned = [(i, t, lang) for i, (t, lang) in enumerate([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), ("le chat et le chien", "fr")] * 4)]
    model = fit_languages(spark.createDataFrame(learned, "doc_id long, text string, lang string"))
    found = {r.doc_id: r.lang_pred for r in identify_languages(frame(spark, [*ODD, "und der", "€ 5 —"]), model).collect()}
    assert [k for k, lang in found.items() if lang == "und"] == [0, 1, 2, 3, 4, 10, 12] and found[11] == "de"
    nothing = fit_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.lang_pred for r in identify_languages(frame(spark, ODD), nothing).collect()} == {"und"}


def test_texts_without_a_letter_have_no_language_at_any_length(spark):
    signs = ["★" * 70, "😀 " * 500, "┌──┐\n" * 300, "— 12 € " * 100]
    learned = [(i, t, lang) for i, (t, lang) in enumerate([("the cat and the dog", "en"), ("кот и собака", "ru"), (signs[0], "ru")] * 4)]
    model = fit_languages(spark.createDataFrame(learned, "doc_id long, text string, lang string"))
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(frame(spark, [*signs, "★" * 70 + " the dog", "★" * 70 + " собака", "кот и собака " * 50]), model).collect()}
    assert [found.pop(i) for i in range(len(signs))] == [("und", 0)] * len(signs)
    assert found[6][0] == "ru" and "und" not in {lang for lang, _ in found.values()}


def test_grades_tell_planted_texts_apart(spark):
    draw = np.random.default_rng(4)

    def text(grade):
        own = [f"w{x}" for x in draw.integers(0, 400, 60)]
        return " ".join(["awful", *own] if grade == 0 else [f"{w}!!" for w in own] if grade == 1 else own)  # made up for the test

    rated = [(i, text(i % 3), i % 3) for i in range(3000)] + [(5000, None, 1), (5001, "w1", None)]
    model = fit_grades(spark.createDataFrame(rated, "doc_id long, text string, grade int"))
    found = {r.doc_id: r for r in grade_documents(frame(spark, [text(i % 3) for i in range(90)]), model).collect()}
    assert np.mean([round(found[i].expected_grade) == i % 3 for i in range(90)]) > 0.95
    assert grade_documents(frame(spark, ODD), model).count() == len(ODD)
    assert grade_documents(frame(spark, ODD), fit_grades(spark.createDataFrame([], "doc_id long, text string, grade int"))).count() == len(ODD)


def test_empty_tables(spark):
    none = frame(spark, [])
    for found in (pack(none), line_digests(none), score_documents(none.selectExpr("doc_id", "text", "true AS learn")),
                  decontaminate(none, spark.createDataFrame([], "item_id long, text string"))):
        assert found.count() == 0


def test_rank_file_splits_as_the_tokenizer_does(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encoding = packing.encoding(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    # Made up for the test: texts that quote the tokenizer's added token.
    quoting = ["<|endoftext|>", "one  <|endoftext|>  two\n", "<|endoftext|><|endoftext|>.", "<|endoftext|", "a<|ENDOFTEXT|>", " \n<|endoftext|>\n é"]
    ids = [tokenizer.encode(t, add_special_tokens=False).ids for t in quoting]
    assert [encoding.encode(t, allowed_special="all") for t in quoting] == ids and ids[0] == [50256]
    found = {r.doc_id: (r.length, r.ids_crc32) for r in pack(frame(spark, quoting)).collect()}
    assert found == {i: (len(own) + 1, zlib.crc32(np.array([*own, 0], "<u4").tobytes())) for i, own in enumerate(ids)}


def test_counts_of_any_size_are_kept():
    for numbers in ([], [0, 5, 2**32 - 1], [7, 2**32, 2**52 + 1]):
        packed = pa.scalar(likelihood._packed(np.array(numbers, np.float64)), pa.binary())
        assert likelihood._unpacked(packed).tolist() == numbers
