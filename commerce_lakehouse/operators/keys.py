"""Dense, stable surrogate keys without a single-task window.

A global ``row_number()`` over an unpartitioned window pulls every row into one
task, and ``monotonically_increasing_id`` alone is neither dense nor stable.
Instead the rows are range-partitioned and sorted by the business key and
checkpointed, so partition boundaries are fixed; each row's position inside its
partition plus the sizes of the partitions before it gives its rank. Only one
number per partition ever reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commerce_lakehouse.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _sort_orders(order: list[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def number_rows(df: DataFrame, order: list[str | Column], key_col: str, start: int = 0,
                partitions: int | None = None) -> DataFrame:
    """Add ``key_col`` = start + 1, start + 2, ... in ``order`` (which must be unique).

    The result equals ``start + row_number() over (order by ...)`` but runs in
    parallel and does not depend on how many partitions or tasks there are.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    orders = _sort_orders(order)
    # Range bounds are sampled, so materialize once to pin every row's partition.
    # An explicit count keeps the work that follows the checkpoint (lookups,
    # text enrichment) spread over the session's parallelism; letting adaptive
    # execution merge the ranges left small inputs in a single task.
    ranged = df.repartitionByRange(n, *orders).sortWithinPartitions(*orders).checkpoint(eager=True)
    tagged = (ranged.withColumn("_nr_mid", F.monotonically_increasing_id())
              .withColumn("_nr_part", F.shiftright("_nr_mid", _ROW_BITS))
              .withColumn("_nr_pos", F.col("_nr_mid").bitwiseAND((1 << _ROW_BITS) - 1)))
    sizes = sorted((r["_nr_part"], r["count"]) for r in tagged.groupBy("_nr_part").count().collect())
    if not sizes:
        return ranged.withColumn(key_col, F.lit(None).cast("bigint")).limit(0)
    before = [0] * (sizes[-1][0] + 1)  # by partition, so a row finds its offset at once
    running = 0
    for pid, cnt in sizes:
        before[pid] = running
        running += cnt
    offset = F.get(F.array(*[F.lit(n).cast("bigint") for n in before]), F.col("_nr_part").cast("int"))
    key = F.lit(start) + offset + F.col("_nr_pos") + F.lit(1)
    return tagged.withColumn(key_col, key.cast("bigint")).drop("_nr_mid", "_nr_part", "_nr_pos")


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL; keeps the left key columns."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def assign_surrogate_keys(df: DataFrame, business_key: list[str], key_col: str,
                          existing: DataFrame | None = None,
                          order: list[str | Column] | None = None, after: int | None = None) -> DataFrame:
    """Give every business key a dense surrogate key, keeping existing ones.

    Keys already present in ``existing`` (a frame holding the business key and
    ``key_col``) are reused; keys not seen before are numbered after the current
    maximum, in ``order`` (default: the business key ascending, NULL first).
    ``after`` is that maximum where ``existing`` holds only some of the rows.
    """
    order = order or list(business_key)
    if existing is None:
        return number_rows(df, order, key_col, after or 0)
    mapping = existing.select(*business_key, key_col).dropDuplicates(business_key)
    joined = null_safe_join(df, mapping, business_key, "left")
    known = joined.where(F.col(key_col).isNotNull())
    fresh = joined.where(F.col(key_col).isNull()).drop(key_col)
    start = (existing.agg(F.max(key_col)).first()[0] or 0) if after is None else after
    numbered = number_rows(fresh, order, key_col, int(start))
    return known.unionByName(numbered.select(*known.columns))
