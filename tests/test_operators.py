"""Surrogate keys, latest-row selection and merges on hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from commerce_lakehouse.operators.dedup import latest_per_key
from commerce_lakehouse.operators.keys import assign_surrogate_keys, number_rows


def test_number_rows_is_dense_and_independent_of_partitions(spark):
    df = spark.range(0, 5000).select(F.format_string("K%05d", (F.col("id") * 7919) % 5000).alias("k"))
    expected = df.withColumn("key", F.row_number().over(Window.orderBy("k")).cast("bigint"))
    for parts in (3, 11):
        got = number_rows(df.repartition(parts), ["k"], "key", partitions=parts)
        assert sorted(got.collect()) == sorted(expected.collect())


def test_number_rows_with_null_first_and_start(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",)], "k string")
    got = {r["k"]: r["key"] for r in number_rows(df, ["k"], "key", start=10).collect()}
    assert got == {None: 11, "a": 12, "b": 13}


def test_incremental_keys_keep_existing(spark):
    first = spark.createDataFrame([("p2",), ("p5",)], "product_id string")
    keyed = assign_surrogate_keys(first, ["product_id"], "product_key")
    later = spark.createDataFrame([("p1",), ("p2",), ("p5",), ("p9",)], "product_id string")
    again = {r["product_id"]: r["product_key"]
             for r in assign_surrogate_keys(later, ["product_id"], "product_key", keyed).collect()}
    assert again == {"p2": 1, "p5": 2, "p1": 3, "p9": 4}


def test_latest_per_key_breaks_ties_by_text(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    df = spark.createDataFrame([
        ("A", "old", t1, 1), ("A", "new", t2, 1), ("B", "x", t1, 1), ("B", "y", t1, 1), ("B", None, t1, 1),
        ("C", "z", t1, 2), ("C", "zz", t1, 1),
    ], "k string, v string, load_time timestamp_ntz, n bigint")
    got = {r["k"]: r["v"] for r in latest_per_key(df, ["k"], ["load_time", "n"], ["k", "v"]).collect()}
    assert got == {"A": "new", "B": "y", "C": "z"}


def test_latest_per_key_holds_each_value_once(spark, capsys):
    df = spark.createDataFrame([("A", "x", 7, dt.datetime(2024, 1, 1))], "k string, note string, n int, load_time timestamp_ntz")
    latest = latest_per_key(df, ["k"], ["load_time"], ["k", "note", "n"], copies="copies")
    assert [tuple(r) for r in latest.collect()] == [("A", "x", 7, dt.datetime(2024, 1, 1), 1)]
    latest.explain("extended")
    ranked = next(line for line in capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].splitlines() if "max(" in line)
    values = ranked[ranked.index("max("):]
    assert values.count("note#") == 1 and values.count("load_time#") == 1


SCHEMA = "id string, v string, created_timestamp timestamp_ntz, updated_timestamp timestamp_ntz"


def test_customer_versions_across_partitions(spark):
    """A customer whose rows span many range partitions gets the same versions as a plain scan."""
    from commerce_lakehouse.plans.dimensions import TRACKED, customer_versions

    base = dt.datetime(2024, 1, 1)
    rows = []
    statuses = ["A", "A", "B", "B", "B", "A", "C", "C", "A", "A"] * 6
    for i, status in enumerate(statuses):
        rows.append(("HOT", status, base + dt.timedelta(hours=i)))
    rows += [("C1", "A", base), ("C1", "A", base + dt.timedelta(days=1)), ("C2", "X", base)]
    cols = ["customer_id"] + TRACKED + ["load_time"]
    data = [tuple([cid] + [status if c == "customer_status" else None for c in TRACKED] + [t])
            for cid, status, t in rows]
    schema = ", ".join(f"{c} {'timestamp_ntz' if c == 'load_time' else ('date' if c == 'date_of_birth' else 'string')}"
                       for c in cols)
    df = spark.createDataFrame(data, schema)
    got = sorted((r["customer_id"], r["effective_from"], r["effective_to"], r["is_current"], r["customer_status"])
                 for r in customer_versions(df, ["customer_id", "customer_status"], partitions=7).collect())
    expected = []
    by_id = {}
    for cid, status, t in rows:
        by_id.setdefault(cid, []).append((t, status))
    for cid, items in by_id.items():
        items.sort()
        opens = [(t, s) for k, (t, s) in enumerate(items) if k == 0 or s != items[k - 1][1]]
        for k, (t, s) in enumerate(opens):
            nxt = opens[k + 1][0] if k + 1 < len(opens) else None
            expected.append((cid, t, nxt, nxt is None, s))
    assert got == sorted(expected)
