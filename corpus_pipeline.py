"""Turn raw documents into packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_lakehouse.llm.decontamination import without_contaminated
from commerce_lakehouse.llm.language import fit_languages, in_a_language
from commerce_lakehouse.llm.line_duplicates import without_shared_lines
from commerce_lakehouse.llm.near_duplicates import near_duplicates
from commerce_lakehouse.llm.packing import pack
from commerce_lakehouse.llm.tables import written


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is in some language; those that are null or hold no letter go."""
    return docs.filter(in_a_language(F.col("text"), fit_languages(docs)))


def unshared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document, less the long lines that five or more share; one of them keeps each line."""
    kept = without_shared_lines(docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document of smallest ``doc_id`` of each class of near-duplicates."""
    copies = near_duplicates(docs).filter("doc_id != class_id").select("doc_id")
    return docs.join(copies.hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark in the input folder."""
    return without_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 2048 tokens."""
    return pack(docs)


STAGES = [
    ("language identification", known_language),
    ("line deduplication", unshared_lines),
    ("near-duplicate removal", one_of_each_class),
    ("benchmark decontamination", uncontaminated),
    ("sequence packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each reads what the one before it wrote."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder))
    return docs
