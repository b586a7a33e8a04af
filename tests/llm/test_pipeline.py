"""The stages keep clean documents and drop what each of them looks for."""

from __future__ import annotations

import corpus_pipeline


def test_each_stage_rejects_only_its_own_cases(spark, tmp_path):
    def text(k):
        return " ".join(f"word{'abcdefghij'[i % 10]}{k}x{i}" for i in range(60))

    shared = "this line of more than forty characters stands in many documents"
    rows = [(i, f"{text(i)}\n{shared}" if i < 6 else text(i)) for i in range(10)]
    rows += [(20, text(9)), (21, text(8) + " more"), (22, "123 !!"), (23, None), (24, f"{text(24)} {text(77)}"), (None, text(50))]
    docs = spark.createDataFrame([(i, t, "en", "s", 1, "x") for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long, line string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, text(77))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "line"]
        kept.append({r.doc_id: r for r in docs.collect()})
    assert set(kept[0]) == {*range(10), 20, 21, 24, None} == set(kept[1])
    assert [i for i in range(6) if shared in kept[1][i].text] == [5] and kept[1][0].n_chars == len(text(0))
    assert set(kept[2]) == {*range(10), 24, None} and set(kept[3]) == {*range(10), None}
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(kept[3])


def test_texts_without_language_labels_stay(spark, tmp_path):
    rows = [(1, "some words", None), (2, "漢字", None), (3, "123 !!", None), (4, "★" * 70, None), (5, None, None), (6, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, str(tmp_path)).collect()} == {1, 2}
