"""Jobs over built tables return the rows that their reference SQL states."""

from __future__ import annotations

import decimal

import duckdb
import pytest

from commerce_lakehouse import jobs
from commerce_lakehouse.operators.quality import check_foreign_keys, check_primary_keys
from commerce_lakehouse.plans.reference_sql import reference_queries
from commerce_lakehouse.plans.warehouse import GOLD_ORDER, SILVER_SOURCES, UPDATE_SOURCES, WarehouseBuild

CASES = sorted(reference_queries("commerce_lakehouse.plans.gold_sql").items())


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    build = WarehouseBuild.for_inputs(spark, odd_dir)
    build.build_all(register=False)
    con = duckdb.connect()
    for name, feed in UPDATE_SOURCES.items():
        build.silver(name)
        con.execute(f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{odd_dir}/{feed}.parquet')")
    for layer, names, prefix in (("gold", GOLD_ORDER, ""), ("silver", [*SILVER_SOURCES, *UPDATE_SOURCES], "silver_")):
        for name in names:
            parts = build.wh.parted(layer, name)
            folders = [f"{parts.path}/{f}" for some in parts.state()["folders"].values() for f in some] or [build.wh.current_path(layer, name)]
            files = [f"{f.removeprefix('file:')}/**/*.parquet" for f in folders]
            con.execute(f"CREATE VIEW {prefix}{name} AS SELECT * FROM read_parquet({files}, hive_partitioning = true)")
    return con


def plain(rows):
    def one(value):
        if isinstance(value, decimal.Decimal | float | int) and not isinstance(value, bool):
            return f"{float(value):.8g}"
        return str(value)
    return sorted(tuple(map(one, row)) for row in rows)


@pytest.mark.parametrize(("name", "sql"), CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_over_built_tables(spark, odd_dir, tables, name, sql):
    expected, found = tables.sql(sql), getattr(jobs, name)(spark, odd_dir)
    assert sorted(found.columns) == sorted(expected.columns)
    rows = plain(found.select(*expected.columns).collect())
    assert rows and rows == plain(expected.fetchall())


def test_planted_orphans_and_repeated_keys_are_reported(spark):
    frames = {
        "child": spark.createDataFrame([(1, 10, 5), (2, 10, None), (3, None, 6), (4, 99, 6), (None, 98, 6)], "id int, parent int, other int"),
        "parent": spark.createDataFrame([(10,), (11,), (11,)], "id int"), "none": spark.createDataFrame([], "id int, parent int"),
    }
    links = [("child", "parent", "parent", "id"), ("child", "other", "none", "id"), ("none", "parent", "parent", "id")]
    assert {tuple(r) for r in check_foreign_keys(frames.get, links).collect()} == {
        ("child", "parent", "parent", 5, 1, 2), ("child", "other", "none", 5, 1, 4), ("none", "parent", "parent", 0, 0, 0)}
    assert {tuple(r) for r in check_primary_keys(frames.get, ["child", "parent", "none"]).collect()} == {
        ("child", None, "NULL", 1), ("parent", "11", "DUPLICATE", 2)}
