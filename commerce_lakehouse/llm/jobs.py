"""One job per operator over the tables of an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_lakehouse.llm import language, quality
from commerce_lakehouse.llm.decontamination import decontaminate
from commerce_lakehouse.llm.embedding_duplicates import embedding_duplicates
from commerce_lakehouse.llm.filter_audit import audit_filters
from commerce_lakehouse.llm.likelihood import score_documents
from commerce_lakehouse.llm.line_duplicates import line_digests
from commerce_lakehouse.llm.near_duplicates import near_duplicates
from commerce_lakehouse.llm.packing import pack
from commerce_lakehouse.llm.personal_data import span_digests
from commerce_lakehouse.llm.repeated_passages import repeated_passages
from commerce_lakehouse.llm.vector_codes import compress_vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near-duplicates and number of links."""
    return near_duplicates(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 2048 tokens."""
    return pack(_table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's links and component among vectors of its label."""
    return embedding_duplicates(_table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from learning."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit_languages(documents.filter(~held_out))
    return language.identify_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and a digest of what each document keeps."""
    return line_digests(_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What each document holds of the benchmark's items."""
    return decontaminate(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """The expected grade of every document: 0 toxic, 1 poor, 2 good."""
    documents = _table(spark, folder, "documents")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    rated = documents.join(_table(spark, folder, "labels").select("doc_id", grade.alias("grade")), "doc_id")
    return quality.grade_documents(documents, quality.fit_grades(rated))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log likelihood of every document; a fifth of them is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = score_documents(_table(spark, folder, "documents").select("doc_id", "text", (~held_out).alias("learn")))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents share."""
    return repeated_passages(_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers."""
    return span_digests(_table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, in every order."""
    return audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding as four bytes, with the error that this makes."""
    return compress_vectors(_table(spark, folder, "embeddings"))
