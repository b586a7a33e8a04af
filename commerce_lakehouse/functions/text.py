"""Review text enrichment as native column expressions.

The warehouse scores and classifies review text. No model ships with the
library, so each attribute has a deterministic default rule built from
built-in Spark array functions (no Python on the default path); a user model
can be plugged in through :func:`model_complete` instead.

Tokens are maximal runs of letters in any script, lower-cased. NULL text gives
NULL for every attribute.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commerce_lakehouse.functions.cleaning import col_of

# Sentiment lexicon: words that count as positive and as negative hits.
POSITIVE_WORDS = ["great", "fast", "excellent", "good", "fair", "easy", "happy", "satisfied", "helpful",
                  "polite", "smooth", "solid", "decent", "love", "perfect"]
NEGATIVE_WORDS = ["terrible", "broken", "rude", "slow", "bad", "late", "angry", "frustrated", "disappointed",
                  "damaged", "failed", "failing", "expensive", "confusing", "poor"]

# Review categories in priority order (ties go to the earlier one), with cue words.
CATEGORY_CUES = [
    ("Delivery", ["delivery", "shipping", "courier", "package", "parcel", "arrived"]),
    ("Product Quality", ["quality", "material", "broken", "stitching", "zipper", "defective"]),
    ("Customer Service", ["support", "service", "agent", "refund", "helpful", "rude"]),
    ("Pricing", ["price", "value", "expensive", "cheap", "deal", "fee"]),
    ("Website Experience", ["website", "checkout", "app", "login", "search", "site"]),
]
DEFAULT_CATEGORY = "Product Quality"

# Emotions in priority order, with cue words.
EMOTION_CUES = [
    ("Happy", ["happy", "love", "great"]),
    ("Angry", ["angry", "furious", "outraged"]),
    ("Frustrated", ["frustrated", "annoying", "annoyed"]),
    ("Disappointed", ["disappointed", "unfortunately", "letdown"]),
    ("Satisfied", ["satisfied", "fine", "decent"]),
]

# Words never used as keywords (keywords also need four or more letters).
KEYWORD_STOP_WORDS = ["this", "that", "with", "have", "from", "were", "what", "would", "after", "again",
                      "really", "very", "your", "they", "them", "there", "their", "about", "still", "just",
                      "does", "says", "came", "took", "kept", "whole", "right", "never", "honestly", "overall"]
KEYWORD_MIN_LETTERS = 4
KEYWORD_COUNT = 5

# Instructions placed before the review text in each model prompt.
PROMPTS = {
    "category": "Classify this review into one category only: Delivery, Product Quality, Customer Service, "
                "Pricing, Website Experience. Review: ",
    "summary": "Summarize this customer review in one sentence: ",
    "emotion": "Return one word emotion only from Happy, Angry, Frustrated, Disappointed, Satisfied. ",
    "keywords": "Extract top 5 keywords comma separated: ",
}

LETTER_RUN = r"\p{L}+"
SENTENCE_BREAK = r"(?<=[.!?])\s+"


def _words(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def tokens(text) -> Column:
    """Lower-cased letter runs of the text, in order; NULL for NULL text."""
    return F.regexp_extract_all(F.lower(col_of(text)), F.lit(LETTER_RUN), 0)


def cue_words(toks: Column) -> Column:
    """The tokens that any lexicon or cue list holds. Hits are the same among them, and they are few."""
    lists = [POSITIVE_WORDS, NEGATIVE_WORDS, *[words for _, words in CATEGORY_CUES + EMOTION_CUES]]
    known = _words(sorted({w for words in lists for w in words}))
    return F.filter(toks, lambda t: F.array_contains(known, t))


def count_hits(toks: Column, words: list[str]) -> Column:
    """Occurrences of any of ``words`` among the tokens."""
    lexicon = _words(words)
    return F.size(F.filter(toks, lambda t: F.array_contains(lexicon, t)))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once per row, however often it is used: as the variable of a lambda."""
    return F.transform(F.array(value), use)[0]


def sentiment_score(toks: Column) -> Column:
    """(pos - neg) / (pos + neg) over lexicon hits, 0 with no hits, NULL for NULL text."""
    def score(hits: Column) -> Column:
        pos, neg = hits["pos"], hits["neg"]
        return F.when(pos + neg == 0, F.lit(0.0)).otherwise((pos - neg).cast("double") / (pos + neg).cast("double"))

    hits = F.struct(count_hits(toks, POSITIVE_WORDS).alias("pos"), count_hits(toks, NEGATIVE_WORDS).alias("neg"))
    return F.when(toks.isNotNull(), _once(hits, score))


def clamp_score(score) -> Column:
    """A model's score limited to [-1, 1], with NaN as NULL."""
    s = col_of(score).cast("double")
    return F.when(s.isNotNull() & ~F.isnan(s), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), s)))


def sentiment_label(score) -> Column:
    """POSITIVE at 0.5 or more, NEGATIVE at -0.5 or less, else (NULL included) NEUTRAL."""
    s = col_of(score)
    return F.when(s >= 0.5, F.lit("POSITIVE")).when(s <= -0.5, F.lit("NEGATIVE")).otherwise(F.lit("NEUTRAL"))


def escalation_required(rating, score) -> Column:
    """Rating 2 or less, or score strictly below -0.7; unknown parts count as false."""
    return F.coalesce(col_of(rating) <= 2, F.lit(False)) | F.coalesce(col_of(score) < -0.7, F.lit(False))


def _best_of(toks: Column, cues: list[tuple[str, list[str]]]) -> Column:
    """Struct (hits, priority, label) of the label with most hits, ties to the earlier."""
    n = len(cues)
    candidates = [F.struct(count_hits(toks, words).alias("hits"), F.lit(n - i).alias("priority"),
                           F.lit(label).alias("label")) for i, (label, words) in enumerate(cues)]
    return F.greatest(*candidates)


def review_category(toks: Column) -> Column:
    """Category with most cue hits; no hits gives the default category."""
    chosen = _once(_best_of(toks, CATEGORY_CUES), lambda best: F.when(best["hits"] > 0, best["label"]))
    return F.when(toks.isNotNull(), F.coalesce(chosen, F.lit(DEFAULT_CATEGORY)))


def review_emotion(toks: Column, score: Column) -> Column:
    """Emotion with most cue hits; with none, Disappointed for a negative score, else Satisfied."""
    chosen = _once(_best_of(toks, EMOTION_CUES), lambda best: F.when(best["hits"] > 0, best["label"]))
    fallback = F.when(score < 0, F.lit("Disappointed")).otherwise(F.lit("Satisfied"))
    return F.when(toks.isNotNull(), F.coalesce(chosen, fallback))


def top_keywords(toks: Column) -> Column:
    """Array of up to five keywords: most frequent first, then alphabetical.

    Counting sorts the keywords once and reads each distinct word's run length
    from its first and last position, so a long review costs one sort plus a
    scan per distinct word, not a lambda per pair of tokens.
    """
    stop = _words(KEYWORD_STOP_WORDS)
    kws = F.filter(toks, lambda t: (F.length(t) >= KEYWORD_MIN_LETTERS) & ~F.array_contains(stop, t))

    def ranked(ordered: Column, backwards: Column) -> Column:
        def run_length(w: Column) -> Column:
            return F.size(ordered) - F.array_position(backwards, w) - F.array_position(ordered, w) + 2

        return F.sort_array(F.transform(F.array_distinct(ordered),
                                        lambda w: F.struct((-run_length(w)).alias("neg_count"), w.alias("word"))))

    # As variables of a lambda both orders are made once per text; written into the inner one, once per word.
    both = _once(F.sort_array(kws), lambda up: F.struct(up.alias("up"), F.reverse(up).alias("down")))
    best = _once(both, lambda b: F.slice(ranked(b["up"], b["down"]), 1, KEYWORD_COUNT))
    return F.transform(best, lambda s: s["word"])


def review_keywords(top: Column) -> Column:
    """Top keywords joined with ', '; NULL when there are none."""
    return F.when(F.size(top) > 0, F.array_join(top, ", "))


def sentences(text) -> Column:
    """Pieces of text split after '.', '!' or '?' and white space, trimmed, empty dropped."""
    pieces = F.transform(F.split(col_of(text), SENTENCE_BREAK), lambda s: F.trim(s))
    return F.filter(pieces, lambda s: s != "")


def review_summary(text, top: Column) -> Column:
    """The sentence holding the most distinct top keywords, earliest on ties.

    ``top`` should be a column holding :func:`top_keywords`. It is also tested
    outside the per-sentence lambda: with two references, Catalyst keeps the
    keywords computed once per row instead of inlining that whole expression
    into the lambda, where it would be recomputed for every sentence.
    """
    parts = sentences(text)
    scored = F.transform(parts, lambda s, i: F.struct(
        F.size(F.array_intersect(F.array_distinct(tokens(s)), top)).alias("hits"),
        (-i).alias("neg_pos"), s.alias("sentence")))
    return F.when((F.size(parts) > 0) & top.isNotNull(), F.array_max(scored)["sentence"])


def enrich_reviews(df: DataFrame, text: str = "review_text", rating: str = "rating") -> DataFrame:
    """Add the seven enrichment columns to a frame of reviews.

    The text is tokenized once, and its cue words and top keywords are found once
    per row; every attribute then reads those columns.
    """
    toks, cues = F.col("_tokens"), F.col("_cues")
    prepared = df.withColumn("_tokens", tokens(text)).withColumns({"_top": top_keywords(toks), "_cues": cue_words(toks)})
    scored = prepared.withColumn("sentiment_score", sentiment_score(cues))
    out = scored.select(
        "*",
        sentiment_label("sentiment_score").alias("sentiment_label"),
        review_category(cues).alias("review_category"),
        review_emotion(cues, F.col("sentiment_score")).alias("review_emotion"),
        F.when(F.col(text).isNotNull(), review_keywords(F.col("_top"))).alias("review_keywords"),
        F.when(F.col(text).isNotNull(), review_summary(text, F.col("_top"))).alias("review_summary"),
        escalation_required(rating, "sentiment_score").alias("escalation_required"))
    return out.drop("_tokens", "_top", "_cues")


# ------------------------------------------------------------------ prompts and models
def build_prompt(task: str, text) -> Column:
    """The fixed instruction for ``task`` followed directly by the text; NULL text gives NULL."""
    return F.concat(F.lit(PROMPTS[task]), col_of(text))


def review_prompts(df: DataFrame, key: str = "review_id", text: str = "review_text") -> DataFrame:
    """One row per review and task: (key, task, prompt)."""
    pairs = F.array(*[F.struct(F.lit(t).alias("task"), build_prompt(t, text).alias("prompt")) for t in PROMPTS])
    return df.select(key, F.explode(pairs).alias("p")).select(key, "p.task", "p.prompt")


def model_complete(df: DataFrame, prompt: str, model_factory: Callable[[], Callable[[str], str]],
                   output: str = "reply") -> DataFrame:
    """Run a text model over a prompt column in Arrow batches.

    ``model_factory`` builds the model once per task (loading weights is the
    expensive part); the model maps one prompt to one reply. NULL prompts give
    NULL replies. The call is marked non-deterministic so Spark never runs it
    twice for the same row.
    """
    @F.pandas_udf("string")
    def complete(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = model_factory()
        for batch in batches:
            yield batch.map(lambda p: None if p is None else model(p))

    return df.withColumn(output, complete.asNondeterministic()(F.col(prompt)))


def normalize_choice(reply, choices: list[str]) -> Column:
    """A model reply kept only if it names one of ``choices`` (case and spaces ignored)."""
    r = F.lower(F.trim(col_of(reply)))
    out = F.lit(None).cast("string")
    for choice in reversed(choices):
        out = F.when(r == choice.lower(), F.lit(choice)).otherwise(out)
    return out


def model_score(df: DataFrame, text: str, scorer_factory: Callable[[], Callable[[str], float]],
                output: str = "sentiment_score") -> DataFrame:
    """Score text with a user model in Arrow batches, clamped to [-1, 1] with NaN as NULL."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = scorer_factory()
        for batch in batches:
            yield batch.map(lambda t: None if t is None else float(scorer(t)))

    return df.withColumn(output, clamp_score(score.asNondeterministic()(F.col(text))))


def enrich_reviews_with_model(df: DataFrame, model_factory: Callable[[], Callable[[str], str]],
                              scorer_factory: Callable[[], Callable[[str], float]],
                              text: str = "review_text", rating: str = "rating") -> DataFrame:
    """The seven enrichment columns from user models instead of the default rules.

    Each task's prompt goes through ``model_complete``; category and emotion
    replies are kept only when they name one of the known values. The label
    and escalation flag follow from the model's score as usual.
    """
    out = model_score(df, text, scorer_factory)
    for task in PROMPTS:
        out = out.withColumn(f"_prompt_{task}", build_prompt(task, text))
        out = model_complete(out, f"_prompt_{task}", model_factory, f"_reply_{task}")
    return (out
            .withColumn("sentiment_label", sentiment_label("sentiment_score"))
            .withColumn("review_category", normalize_choice("_reply_category", [c for c, _ in CATEGORY_CUES]))
            .withColumn("review_emotion", normalize_choice("_reply_emotion", [e for e, _ in EMOTION_CUES]))
            .withColumn("review_summary", F.trim("_reply_summary"))
            .withColumn("review_keywords", F.trim("_reply_keywords"))
            .withColumn("escalation_required", escalation_required(rating, "sentiment_score"))
            .drop(*[f"_prompt_{t}" for t in PROMPTS], *[f"_reply_{t}" for t in PROMPTS]))


class FirstSentenceModel:
    """A stand-in text model: replies with the first sentence of the reviewed text.

    It makes the model path runnable end to end without model weights; replace
    it with a real model factory in production.
    """

    def __call__(self, prompt: str) -> str:
        body = prompt
        for instruction in PROMPTS.values():
            if prompt.startswith(instruction):
                body = prompt[len(instruction):]
                break
        for i, ch in enumerate(body):
            if ch in ".!?" and (i + 1 == len(body) or body[i + 1].isspace()):
                return body[: i + 1].strip()
        return body.strip()


class KeywordModel:
    """A stand-in text model that answers by the prompt's length: a category for an even one, an emotion for an odd one."""

    def __call__(self, prompt: str) -> str:
        return " ANGRY " if len(prompt) % 2 else " delivery "


class LengthScorer:
    """A stand-in sentiment model whose scores, from -1.5 to 1.5, follow the text's length."""

    def __call__(self, text: str) -> float:
        return (len(text) % 7 - 3) / 2
