"""Personal data in texts: exact rules, and boosted trees that judge what looser patterns propose.

High-recall generators propose spans that may overlap. Those that a rule confirms (a
complete address, a valid check digit) are personal data. From them gradient-boosted
trees learn what such data looks like and stands next to, without seeing what the rule
itself tests. Candidates that no rule confirms are added where the trees are surer than a
threshold per kind, at which held-out candidates are mostly confirmed ones.

Patterns never try a run of characters twice, so their time grows with the text.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commerce_lakehouse.llm.tables import written

#: Kinds of personal data, in the order in which spans of equal start are listed.
KINDS = ["email", "ip", "card", "phone"]

# What a rule confirms, apart from checks on digits. A start inside a run that was tried already is skipped.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What may be personal data: addresses with any letters or a spelled-out sign, numbers with other separators.
PROPOSALS = {
    "email": r"(?<![^\s@()\[\]<>])[^\s@()\[\]<>]++(?:@|\s?[(\[]\s?(?:at|AT)\s?[)\]]\s?)[^\s@()\[\]<>]++",
    "ip": r"(?<![0-9])[0-9]++(?:\[?[.,:]\]?[0-9]++){3}+",
    "number": r"[+(]?[0-9](?:[\x20()./-]{0,3}+[0-9]){6,}+",
}
_PATTERNS = [*((kind, True, p) for kind, p in RULES.items()), *((kind, False, p) for kind, p in PROPOSALS.items())]
#: Characters of context kept on either side of a span.
CONTEXT = 32
#: Words that announce personal data, in the four languages of the texts.
CUES = r"(?i)(?:mail|correo|courriel|tel|phone|fon|call|llam|appel|ruf|fax|card|karte|tarjeta|carte|visa|host|server|addr)"


def find_personal_data(documents: DataFrame, precision: float = 0.95) -> DataFrame:
    """``doc_id`` and ``spans``: an array of ``start, rank, end, kind, confirmed``, sorted, empty where nothing was found.

    Offsets count code points from 0, the end excluded. ``documents`` has ``doc_id``
    and ``text``; each row has one of its own in the result, repeated ones too. A null
    text is empty. Confirmed spans are the leftmost matches of their kind's rule that
    pass its check; those of different kinds may overlap. Further spans never overlap others.

    The trees learn from three quarters of all candidates, told by hash; the others
    set the thresholds, at which a share of ``precision`` is confirmed. A kind without
    confirmed candidates, or that never gets so sure, adds nothing.
    """
    found = written(_matches(documents))
    spans = written(_grouped(_checked(_placed(found))))
    added = _judged(spans, precision)
    kept = spans.filter("confirmed").select("row", "start", "rank", "end", "kind", "confirmed")
    if added is not None:
        kept = kept.unionAll(added)
    listed = kept.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "rank", "end", "kind", "confirmed"))).alias("spans"))
    rows = found.filter("first").select("row", "doc_id")
    return rows.join(listed, "row", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast(listed.schema["spans"].dataType)).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """The text with ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]`` in place of each span; overlapping ones share the first's."""
    start = F.struct(F.array().cast("array<string>").alias("out"), F.lit(0).cast("long").alias("at"))

    def cut(done: Column, s: Column) -> Column:
        between = F.substring(text, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int"))
        fresh = F.concat(done["out"], F.array(between, F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))))
        return F.struct(F.when(s["start"] >= done["at"], fresh).otherwise(done["out"]).alias("out"), F.greatest(done["at"], s["end"]).alias("at"))

    def rest(done: Column) -> Column:
        return F.concat(F.array_join(done["out"], ""), F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))

    return F.aggregate(spans, start, cut, rest)


def span_digests(documents: DataFrame) -> DataFrame:
    """Counts of confirmed spans per kind, a digest of them, and all spans as text."""
    found = find_personal_data(documents)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    confirmed = F.filter("spans", lambda s: s["confirmed"])
    kinds = F.transform(confirmed, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(confirmed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


# ------------------------------------------------------------------ candidates
def _matches(documents: DataFrame) -> DataFrame:
    """Every match of every pattern with the length and the edges of the gap before it; the last gap has no match.

    Each document has at least one row; its first one is marked.
    """
    texts = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    arrays = []
    for number, (kind, _, pattern) in enumerate(_PATTERNS):
        worth = F.col("text").rlike("@|[(\\[]\\s?(?:at|AT)\\s?[)\\]]" if kind == "email" else "[0-9]")
        every = F.arrays_zip(F.split("text", pattern, -1).alias("gap"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("text"))
        arrays.append(F.when(worth & F.col("text").rlike(pattern), F.transform(every, _match_of(number))))
    every = F.flatten(F.array_compact(F.array(*arrays)))
    return texts.select("row", "doc_id", F.posexplode_outer(every).alias("pos", "m")).select(
        "row", "doc_id", (F.coalesce("pos", F.lit(0)) == 0).alias("first"), "m.*")


def _match_of(pattern: int) -> Callable[[Column, Column], Column]:
    return lambda m, nth: F.struct(
        F.lit(pattern).alias("pattern"), nth.alias("nth"), F.length(m["gap"]).cast("long").alias("gap"), m["text"].alias("text"),
        F.right(m["gap"], F.lit(CONTEXT)).alias("before"), F.left(m["gap"], F.lit(CONTEXT)).alias("opening"))


def _placed(found: DataFrame) -> DataFrame:
    """Where each match starts and ends in its text, and what follows it."""
    order = Window.partitionBy("row", "pattern").orderBy("nth")
    end = F.sum(F.col("gap") + F.length("text")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = found.filter("pattern IS NOT NULL").withColumns({"end": end, "after": F.lead("opening").over(order)})
    return placed.filter("text IS NOT NULL").withColumn("start", F.col("end") - F.length("text"))


def _checked(spans: DataFrame) -> DataFrame:
    """Spans with their kind; matches that fail their rule's check go. A number may be proposed as two kinds."""
    digits = F.regexp_replace("text", "[^0-9]", "")
    count = F.length(digits)
    # From the right, every second digit counts double, less 9 if that has two digits.
    padded = F.lpad(digits, 19, "0")
    doubled = F.translate(padded, "0123456789", "0246813579")
    total = reduce(lambda a, b: a + b, [F.substring(padded if k % 2 else doubled, k, 1).cast("int") for k in range(1, 20)])
    octets = F.col("text").rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})(?:\.|$)){4}$")
    passes = {"email": F.lit(True), "ip": octets, "card": (count <= 19) & (total % 10 == 0), "phone": count.between(10, 15)}
    kinds = F.lit(None).cast("array<string>")
    for number, (kind, rule, _) in enumerate(_PATTERNS):
        if kind == "number":
            some = F.array_compact(F.array(F.when(count.between(13, 19), "card"), F.when(count.between(7, 15), "phone")))
        else:
            some = F.when(passes[kind], F.array(F.lit(kind))) if rule else F.array(F.lit(kind))
        kinds = F.when(F.col("pattern") == number, some).otherwise(kinds)
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    return spans.select("row", "start", "end", "text", "before", "after", (F.col("pattern") < len(RULES)).alias("confirmed"),
                        F.explode(kinds).alias("kind")).withColumn("rank", rank)


def _grouped(spans: DataFrame) -> DataFrame:
    """Adds ``place``, equal for spans that overlap, directly or through others."""
    order = Window.partitionBy("row").orderBy("start", "end", "rank", "confirmed")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") < reached, 0).otherwise(1)
    return spans.withColumn("_opens", opens).withColumn("place", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0))).drop("_opens")


# ------------------------------------------------------------------ judgement
def _features() -> dict[str, Column]:
    """Format and context of a candidate; neither a plus sign, a check digit nor the size of an octet is among them."""
    bare = F.ltrim(F.col("text"), F.lit("+"))
    def count(chars: str) -> Column:
        return F.length(F.regexp_replace(bare, f"[^{chars}]", "")).cast("double")
    out = {f"is_{k}": (F.col("kind") == k).cast("double") for k in KINDS}
    out |= {
        "length": F.length(bare).cast("double"), "digits": count("0-9"), "letters": count("A-Za-z"), "dots": count("."),
        "spaces": count(r"\s"), "hyphens": count("-"), "brackets": count(r"()\[\]"), "commas": count(",:/"), "others": count(r"^\x00-\x7F"),
        "last_run": F.length(F.regexp_extract(bare, "[A-Za-z0-9]*$", 0)).cast("double"),
        "cue": F.col("before").rlike(CUES).cast("double"),
        "after_letter": F.col("before").rlike("[^\\s\\p{Punct}]$").cast("double"), "after_sign": F.col("before").rlike("\\p{Punct}$").cast("double"),
        "before_letter": F.col("after").rlike("^[^\\s\\p{Punct}]").cast("double"), "before_sign": F.col("after").rlike("^\\p{Punct}").cast("double"),
    }
    return out


def _judged(spans: DataFrame, precision: float) -> DataFrame | None:
    """The candidates without a rule's consent that are likely enough, the likeliest of those that overlap."""
    features = _features()
    known = Window.partitionBy("row", "place")
    confirmed = F.max(F.when(F.col("confirmed"), 1).otherwise(0)).over(known)
    alike = F.max(F.when(F.col("confirmed"), 1).otherwise(0)).over(Window.partitionBy("row", "place", "kind"))
    candidates = spans.select("*", confirmed.alias("taken"), alike.cast("double").alias("label")).filter("NOT confirmed")
    candidates = candidates.withColumns(features)
    picked = F.xxhash64("row", "start", "kind")
    rated = written(candidates.select("kind", "label", (F.pmod(picked, F.lit(4)) == 0).alias("held"), *features))
    seen = {r.label for r in rated.filter("NOT held").select("label").distinct().collect()}
    if len(seen) < 2:
        return None
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    trees = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=7).fit(assembler.transform(rated.filter("NOT held")))
    model = PipelineModel([assembler, trees])

    def scored(rows: DataFrame) -> DataFrame:
        return model.transform(rows).withColumn("likely", F.round(vector_to_array("probability")[1], 6))

    # Likelihoods are rounded, so however many candidates there are, the window has a bounded number of rows.
    levels = scored(rated.filter("held")).groupBy("kind", "likely").agg(F.sum("label").alias("hits"), F.count("label").alias("n"))
    surer = Window.partitionBy("kind").orderBy(F.desc("likely")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = levels.select("kind", "likely", (F.sum("hits").over(surer) / F.sum("n").over(surer)).alias("share"))
    thresholds = {r.kind: r.least for r in share.filter(F.col("share") >= precision).groupBy("kind").agg(F.min("likely").alias("least")).collect()}
    least = reduce(lambda rest, k: F.when(F.col("kind") == k, thresholds[k]).otherwise(rest), thresholds, F.lit(None).cast("double"))
    best = Window.partitionBy("row", "place").orderBy(F.desc("likely"), "start", "rank", F.desc("end"))
    return (
        scored(candidates.filter("taken = 0")).filter(F.col("likely") >= least)
        .withColumn("nth", F.row_number().over(best)).filter("nth = 1")
        .select("row", "start", "rank", "end", "kind", "confirmed")
    )
