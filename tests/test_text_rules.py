"""Review enrichment rules on small hand-written reviews (invented for the tests)."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from commerce_lakehouse.functions import text as T


def _enrich(spark, rows):
    df = spark.createDataFrame(rows, "review_id string, rating bigint, review_text string")
    return {r["review_id"]: r for r in T.enrich_reviews(df).collect()}


# (rating, score, label, escalate): inclusive label bounds, strict escalation bound, unknowns.
LABEL_CASES = [
    (5, 0.5, "POSITIVE", False), (5, 0.495, "NEUTRAL", False), (3, -0.5, "NEGATIVE", False),
    (3, -0.7, "NEGATIVE", False), (3, -0.71, "NEGATIVE", True), (2, 0.9, "POSITIVE", True),
    (1, None, "NEUTRAL", True), (4, None, "NEUTRAL", False), (None, -0.9, "NEGATIVE", True),
    (None, None, "NEUTRAL", False), (0, 0.0, "NEUTRAL", True),
]


@pytest.mark.parametrize("rating,score,label,escalate", LABEL_CASES)
def test_label_and_escalation(spark, rating, score, label, escalate):
    df = spark.createDataFrame([(rating, score)], "rating bigint, score double")
    row = df.select(T.sentiment_label("score").alias("l"), T.escalation_required("rating", "score").alias("e")).first()
    assert row["l"] == label
    assert row["e"] is escalate


def test_scores_categories_and_emotions(spark):
    out = _enrich(spark, [
        ("a", 5, "Great and fast delivery, I am happy."),
        ("b", 1, "Terrible quality, it came broken and I am angry."),
        ("c", 2, "Support was fast but rude, slow and bad, so I am frustrated."),
        ("d", 4, "Good, fair price and excellent value, one bad fee, still satisfied."),
        ("e", 3, "The website is easy but checkout is slow, a bit disappointed."),
        ("f", 3, "I bought this on Monday."),
        ("g", 2, "The delivery was late."),
        ("h", 3, None),
        ("i", 4, "GREAT GREAT terrible Ünïcödé café"),
    ])
    assert out["a"]["sentiment_score"] == 1.0 and out["a"]["review_category"] == "Delivery"
    assert out["a"]["review_emotion"] == "Happy" and out["a"]["sentiment_label"] == "POSITIVE"
    assert out["b"]["sentiment_score"] == -1.0 and out["b"]["review_category"] == "Product Quality"
    assert out["b"]["review_emotion"] == "Angry"
    assert out["c"]["sentiment_score"] == pytest.approx(-0.6) and out["c"]["review_category"] == "Customer Service"
    assert out["c"]["review_emotion"] == "Frustrated" and out["c"]["sentiment_label"] == "NEGATIVE"
    assert out["d"]["sentiment_score"] == pytest.approx(0.6) and out["d"]["review_category"] == "Pricing"
    assert out["e"]["sentiment_score"] == -1 / 3 and out["e"]["review_category"] == "Website Experience"
    assert out["e"]["review_emotion"] == "Disappointed"
    assert out["f"]["sentiment_score"] == 0.0 and out["f"]["review_category"] == "Product Quality"
    assert out["f"]["review_emotion"] == "Satisfied"
    assert out["g"]["sentiment_score"] == -1.0 and out["g"]["review_emotion"] == "Disappointed"
    assert out["g"]["escalation_required"] is True
    h = out["h"]
    assert h["sentiment_score"] is None and h["review_category"] is None and h["review_emotion"] is None
    assert h["review_keywords"] is None and h["review_summary"] is None and h["sentiment_label"] == "NEUTRAL"
    assert out["i"]["sentiment_score"] == pytest.approx(1 / 3)


def test_keywords_rank_by_count_then_alphabet(spark):
    out = _enrich(spark, [
        ("k", 5, "Zipper zipper zipper. Apple apple banana. This that with have cherry date eggs figs."),
        ("n", 5, "It is a cat."),
    ])
    assert out["k"]["review_keywords"] == "zipper, apple, banana, cherry, date"
    assert out["n"]["review_keywords"] is None


def test_summary_picks_most_keywords_then_earliest(spark):
    out = _enrich(spark, [
        ("s", 3, "Nothing here.  Parcel parcel arrived damaged! Parcel arrived? Quality parcel."),
        ("t", 3, "No marks at all in this one"),
    ])
    assert out["s"]["review_summary"] == "Parcel parcel arrived damaged!"
    assert out["t"]["review_summary"] == "No marks at all in this one"


def test_prompts_and_model_replies(spark):
    df = spark.createDataFrame([("r1", "Fast delivery. Nice."), ("r2", None)], "review_id string, review_text string")
    prompts = T.review_prompts(df)
    rows = {(r["review_id"], r["task"]): r["prompt"] for r in prompts.collect()}
    assert len(rows) == 8
    assert rows[("r1", "summary")] == "Summarize this customer review in one sentence: Fast delivery. Nice."
    assert rows[("r2", "keywords")] is None
    replies = T.model_complete(prompts, "prompt", T.FirstSentenceModel, "reply")
    got = {(r["review_id"], r["task"]): r["reply"] for r in replies.collect()}
    assert got[("r1", "emotion")] == "Fast delivery."
    assert got[("r2", "emotion")] is None


def test_model_reply_normalisation_and_clamp(spark):
    df = spark.createDataFrame([(" pricing ", 1.7), ("Billing", float("nan")), (None, -3.0)], "reply string, s double")
    out = df.select(T.normalize_choice("reply", [c for c, _ in T.CATEGORY_CUES]).alias("c"),
                    T.clamp_score("s").alias("s")).collect()
    assert [r["c"] for r in out] == ["Pricing", None, None]
    assert [r["s"] for r in out] == [1.0, None, -1.0]


def test_default_path_runs_no_python(spark):
    df = spark.createDataFrame([("a", 1, "text")], "review_id string, rating bigint, review_text string")
    plan = T.enrich_reviews(df)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


class _EchoModel:
    """A stand-in model for the test: answers a category prompt with a padded category name."""

    def __call__(self, prompt: str) -> str:
        if prompt.startswith("Classify"):
            return "  pricing "
        if prompt.startswith("Return one word"):
            return "Ecstatic"
        return "reply"


class _Scorer:
    def __call__(self, text: str) -> float:
        return {"up": 3.0, "nan": float("nan")}.get(text, -0.8)


def test_model_path_normalizes_and_clamps(spark):
    df = spark.createDataFrame([("a", 5, "up"), ("b", 3, "nan"), ("c", 4, "down"), ("d", 1, None)],
                               "review_id string, rating bigint, review_text string")
    out = {r["review_id"]: r for r in T.enrich_reviews_with_model(df, _EchoModel, _Scorer).collect()}
    assert out["a"]["sentiment_score"] == 1.0 and out["a"]["sentiment_label"] == "POSITIVE"
    assert out["a"]["review_category"] == "Pricing" and out["a"]["review_emotion"] is None
    assert out["b"]["sentiment_score"] is None and out["b"]["sentiment_label"] == "NEUTRAL"
    assert out["c"]["escalation_required"] is True and out["c"]["review_summary"] == "reply"
    assert out["d"]["sentiment_score"] is None and out["d"]["review_category"] is None
    assert out["d"]["escalation_required"] is True


def test_keywords_of_a_very_long_text_take_one_sort(spark):
    letters = "abcdefghijklmnopqrst"
    words = ["word" + "".join(letters[int(d)] for d in f"{n:05d}") for n in range(6000)]
    text = " ".join(words + words[-3:] + words[-1:])
    df = spark.createDataFrame([(text,)], "text string").repartition(1)
    started = time.monotonic()
    top = df.select(T.top_keywords(T.tokens("text")).alias("top")).first()["top"]
    assert top == [words[-1], words[-3], words[-2], words[0], words[1]]
    assert time.monotonic() - started < 15  # a sort per distinct word takes far longer


def test_each_cue_list_is_searched_once_per_text(spark):
    toks = T.tokens("review_text")
    df = spark.createDataFrame([("late courier",)], "review_text string")
    for rule, word in ((T.sentiment_score(toks), "terrible"), (T.review_category(toks), "courier"), (T.review_emotion(toks, F.lit(0.5)), "furious")):
        plan = df.select(rule.alias("found"))._jdf.queryExecution().analyzed().toString()
        assert plan.count(word) == 1
