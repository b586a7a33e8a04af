"""The review fact takes user-supplied models, and sends no loaded review to them again."""

from __future__ import annotations

from commerce_lakehouse import jobs


class Refusing:
    """A model that no review may reach."""

    def __init__(self):
        raise AssertionError("a loaded review was sent to a model")


def test_models_replace_the_rules_once(spark, odd_dir):
    texts = {r.review_id: r.review_text for r in jobs.conform_reviews(spark, odd_dir).collect()}
    rows = jobs.load_reviews_with_models(spark, odd_dir).collect()
    assert {r.review_id for r in rows} == set(texts)
    for r in rows:
        text = texts[r.review_id]
        if text is None:
            assert (r.sentiment_score, r.review_category, r.review_summary, r.review_emotion) == (None,) * 4
            continue
        assert r.sentiment_score == max(-1.0, min(1.0, (len(text) % 7 - 3) / 2))
        assert r.review_summary in ("ANGRY", "delivery") and r.review_category in (None, "Delivery") and r.review_emotion in (None, "Angry")
    assert any(r.review_category for r in rows) and any(r.review_emotion for r in rows)
    later = jobs.DEFAULT_RUN_TIME.replace(month=7)
    again = jobs.load_reviews_with_models(spark, odd_dir, later, Refusing, Refusing)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, rows), key=repr)
