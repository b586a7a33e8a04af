"""A trained review-sentiment model, learned from star ratings with Spark ML.

Ratings stand in for sentiment labels (4-5 positive, 3 neutral, 1-2 negative).
The pipeline tokenizes into letter runs, hashes term counts, weighs them by
inverse document frequency and fits a multinomial logistic regression, all as
distributed Spark ML stages. Reviews before the cut-off date train it; reviews
on or after it are predicted and used to measure held-out accuracy against the
majority-label baseline.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABEL_NAMES = ["POSITIVE", "NEUTRAL", "NEGATIVE"]
DEFAULT_CUTOFF = dt.date(2024, 7, 1)


@dataclass
class TrainedSentiment:
    model: PipelineModel
    predictions: DataFrame   # review_id, predicted_label, confidence
    metrics: DataFrame       # cutoff, train_rows, test_rows, accuracy, baseline_accuracy


def rating_label(rating) -> F.Column:
    r = F.col(rating) if isinstance(rating, str) else rating
    return F.when(r >= 4, F.lit(0.0)).when(r == 3, F.lit(1.0)).when(r <= 2, F.lit(2.0))


def labelled_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with text and a 1-5 rating, with the numeric target."""
    usable = reviews.where(F.col("review_text").isNotNull() & F.col("rating").between(1, 5))
    return usable.withColumn("label", rating_label("rating"))


def sentiment_pipeline(features: int = 1 << 18) -> Pipeline:
    """Tokenize, hash, weigh and classify; every stage is deterministic for a given input."""
    tokenizer = RegexTokenizer(inputCol="review_text", outputCol="_tokens", pattern=r"\p{L}+", gaps=False,
                               toLowercase=True)
    tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=features)
    idf = IDF(inputCol="_tf", outputCol="features", minDocFreq=2)
    lr = LogisticRegression(family="multinomial", maxIter=100, regParam=0.01, elasticNetParam=0.0,
                            featuresCol="features", labelCol="label")
    return Pipeline(stages=[tokenizer, tf, idf, lr])


def train_review_sentiment(reviews: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> TrainedSentiment:
    """Fit on reviews dated before ``cutoff``; predict and score those on or after it."""
    data = labelled_reviews(reviews).where(F.col("review_date").isNotNull())
    train = data.where(F.col("review_date") < F.lit(cutoff))
    test = data.where(F.col("review_date") >= F.lit(cutoff))
    model = sentiment_pipeline().fit(train)
    names = F.array(*[F.lit(n) for n in LABEL_NAMES])
    scored = model.transform(test)
    predictions = scored.select(
        "review_id", F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted_label"),
        F.array_max(vector_to_array("probability")).alias("confidence"), "label", "prediction")
    majority = (train.groupBy("label").count().orderBy(F.desc("count"), F.asc("label")).first())
    majority_label = majority["label"] if majority else 0.0
    metrics = predictions.agg(
        F.lit(cutoff).alias("cutoff"), F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg((F.col("label") == F.lit(majority_label)).cast("double")).alias("baseline_accuracy"))
    metrics = metrics.withColumn("train_rows", F.lit(train.count()))
    return TrainedSentiment(model, predictions.select("review_id", "predicted_label", "confidence"), metrics)
