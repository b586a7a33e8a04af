"""Drop lines that many documents share, keeping them in one document each.

Documents are reduced to hashes of their lines. Lines found often enough are
marked in one bitmap per document, and only those bitmaps go back to the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commerce_lakehouse.llm.tables import written

_SPACE = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_lines(text: Column) -> Column:
    """The text's lines; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def dropped_lines(documents: DataFrame, shortest: int = 40, fewest: int = 5) -> DataFrame:
    """``doc_id, dropped``: a bitmap of 64 lines per number, for documents that lose any line.

    Lines are equal when they differ only in ASCII white space at their ends and the
    case of ``A-Z``. A line of at least ``shortest`` characters found in at least
    ``fewest`` documents is dropped wherever it stands, except in the largest ``doc_id``.

    Each document counts a line once, and counts are combined before the shuffle, so a
    line that a third of all documents hold is no heavier than another. The join
    back to single lines is one that Spark splits when a key is skewed.
    """
    trimmed = F.transform(text_lines(F.col("text")), lambda line: F.translate(F.btrim(line, F.lit(_SPACE)), _UPPER, _UPPER.lower()))
    hashed = F.transform(trimmed, lambda line: F.when(
        F.length(line) >= shortest, F.struct(F.xxhash64(line).alias("high"), F.xxhash64(F.lit(1), line).alias("low"))))
    lines = written(documents.select("doc_id", hashed.alias("lines")))
    shared = written(
        lines.select("doc_id", F.explode(F.array_distinct("lines")).alias("line")).filter("line IS NOT NULL")
        .groupBy("line").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
        .filter(F.col("n") >= fewest).select("line", "keeper")
    )
    words = (
        lines.select("doc_id", F.posexplode("lines").alias("at", "line")).filter("line IS NOT NULL")
        .join(shared, "line").filter("doc_id != keeper")
        .select("doc_id", F.expr("int(at div 64)").alias("word"), F.expr("shiftleft(1L, at % 64)").alias("bit"))
        .groupBy("doc_id", "word").agg(F.bit_or("bit").alias("bits"))
        .groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words"), F.max("word").alias("last"))
    )
    dense = F.transform(F.sequence(F.lit(0), "last"), lambda w: F.coalesce(F.try_element_at("words", w), F.lit(0).cast("long")))
    return words.select("doc_id", dense.alias("dropped"))


def without_shared_lines(documents: DataFrame, shortest: int = 40, fewest: int = 5) -> DataFrame:
    """The documents with ``text`` less its dropped lines, and ``n_lines`` and ``n_dropped`` added.

    ``n_lines`` counts the lines before dropping. Other columns pass through; a null text becomes empty.
    """
    names = [c for c in documents.columns if c not in ("text", "n_lines", "n_dropped")]
    docs = documents.select("doc_id", "text", F.struct(*names).alias("others"))
    marks = written(dropped_lines(documents, shortest, fewest))
    lines = text_lines(F.col("text"))

    def stays(_: Column, at: Column) -> Column:
        word = F.coalesce(F.get("dropped", F.floor(at / 64).cast("int")), F.lit(0).cast("long"))
        return F.getbit(word, (at % 64).cast("int")) == 0

    kept = F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(F.filter(lines, stays), "\n"))
    gone = F.aggregate("dropped", F.lit(0).cast("long"), lambda n, word: n + F.bit_count(word))
    # The marks grow with the documents, so the plan doesn't count on their being few enough to broadcast.
    done = docs.join(marks.hint("merge"), "doc_id", "left").select(
        "others", kept.alias("text"), F.size(lines).cast("long").alias("n_lines"), F.coalesce(gone, F.lit(0).cast("long")).alias("n_dropped")
    )
    return done.select("others.*", "text", "n_lines", "n_dropped")


def line_digests(documents: DataFrame) -> DataFrame:
    """``doc_id, n_lines, n_dropped, kept_sha256`` of every document."""
    return without_shared_lines(documents.select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
