"""Keep the newest landed row per business key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: list[str], order: list[str | Column],
                   tie_columns: list[str] | None = None, copies: str | None = None) -> DataFrame:
    """One row per ``key``: the greatest by ``order``, then by ``tie_columns`` as text.

    ``order`` lists columns compared descending (newest first), such as the
    load time and then the file row number. Rows that still tie go to the one
    whose ``tie_columns`` values, read as text in that order, sort last (NULL
    sorts first), so the choice never depends on partitioning. ``copies`` names a
    column to add, with the number of rows that the key had.

    Written as ``groupBy(key).agg(max(struct))`` instead of a ranking window:
    the aggregate combines map-side, so a key holding a third of all rows (exact
    repeats of one hot key) is collapsed before the shuffle rather than sorted
    in one task. Each value is in the struct once: the columns that rank a row also
    give its values back, unless they had to be turned into text for that.
    """
    tie_columns = tie_columns if tie_columns is not None else df.columns
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    fields = {f"_o{i}": c for i, c in enumerate(order_cols)}
    held = {c: f"_o{i}" for i, c in enumerate(order) if isinstance(c, str)}
    types = dict(df.dtypes)
    for i, c in enumerate(tie_columns):
        if c in key or c in held:  # equal where it would decide
            continue
        fields[f"_t{i}"] = F.col(c).cast("string")
        if types[c] == "string":
            held[c] = f"_t{i}"
    payload = [c for c in df.columns if c not in key]
    fields |= {f"_v{i}": F.col(c) for i, c in enumerate(payload) if c not in held}
    held = {c: f"_v{i}" for i, c in enumerate(payload)} | held
    winner = F.max(F.struct(*[c.alias(name) for name, c in fields.items()])).alias("_w")
    out = df.groupBy(*key).agg(winner, F.count(F.lit(1)).alias("_n"))
    counted = [F.col("_n").alias(copies)] if copies else []
    rows = out.select(*key, *[F.col(f"_w.{held[c]}").alias(c) for c in payload], *counted)
    return rows.select(*df.columns, *([copies] if copies else []))
