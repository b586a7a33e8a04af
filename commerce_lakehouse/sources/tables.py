"""Catalog tables: namespaces, registration, reloads and additive schema changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_lakehouse.schemas import ALL_FEEDS
from commerce_lakehouse.sources.landing import land_flat
from commerce_lakehouse.sources.parts import PartedTable
from commerce_lakehouse.sources.storage import Warehouse


def create_namespace(spark: SparkSession, name: str) -> None:
    """Create a database only if it is missing (never replace one)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Expose a Parquet folder as a catalog table, if the name is free."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")


def point_table(spark: SparkSession, database: str, name: str, path: str, partitioned: bool = False) -> None:
    """Create ``database.name`` over ``path``, or move an existing table to ``path``.

    Replaced tables get a new version folder each time; the catalog entry is
    repointed so readers by name see the newest version.
    """
    full = f"`{database}`.`{name}`"
    if spark.catalog.tableExists(f"{database}.{name}"):
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
        spark.catalog.refreshTable(f"{database}.{name}")
    else:
        register_table(spark, full, path)
    if partitioned:
        # Partitioned tables list their partitions in the catalog; pick up the folders on disk.
        spark.sql(f"MSCK REPAIR TABLE {full}")


def point_parts(spark: SparkSession, database: str, name: str, table: PartedTable) -> None:
    """Create ``database.name`` over a table in parts, or let an existing one show the parts' current folders."""
    state = table.state()
    full = f"`{database}`.`{name}`"
    if not spark.catalog.tableExists(f"{database}.{name}"):
        columns = ", ".join(f"`{f['name']}` {spark_type}" for f, spark_type in zip(
            state["schema"]["fields"], [f.dataType.simpleString() for f in table.read().schema], strict=True))
        spark.sql(f"CREATE TABLE {full} ({columns}, commit string) USING parquet "
                  f"PARTITIONED BY (commit, `{state['part']}`) LOCATION '{table.path}'")
    else:
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{table.path}'")
    shown = {r[0] for r in spark.sql(f"SHOW PARTITIONS {full}").collect()}
    current = {f for folders in state["folders"].values() for f in folders}

    def spec(folder: str) -> str:
        steps = [step.split("=", 1) for step in folder.split("/")]
        return "PARTITION (" + ", ".join(f"`{c}`=" + ("null" if v == "__HIVE_DEFAULT_PARTITION__" else f"'{v}'") for c, v in steps) + ")"

    if shown - current:
        spark.sql(f"ALTER TABLE {full} DROP {', '.join(map(spec, sorted(shown - current)))}")
    if current - shown:
        spark.sql(f"ALTER TABLE {full} ADD {' '.join(f"{spec(f)} LOCATION '{table.path}/{f}'" for f in sorted(current - shown))}")
    spark.catalog.refreshTable(f"{database}.{name}")


def add_columns(spark: SparkSession, table: str, columns: list[tuple[str, str]]) -> list[str]:
    """Append the nullable ``columns`` the table lacks; rows are not rewritten.

    Existing rows read NULL in the new columns. Running it again adds nothing.
    Returns the names actually added.
    """
    present = {f.name for f in spark.table(table).schema.fields}
    missing = [(n, t) for n, t in columns if n not in present]
    if missing:
        spec = ", ".join(f"`{n}` {t}" for n, t in missing)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({spec})")
        spark.catalog.refreshTable(table)
    return [n for n, _ in missing]


def column_report(spark: SparkSession, table: str, label: str) -> DataFrame:
    """One row per column: name, Spark type, position from 1 and how many rows hold NULL."""
    df = spark.table(table)
    fields = df.schema.fields
    counts = df.agg(*[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"c{i}") for i, f in enumerate(fields)])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.lit(i + 1).cast("bigint").alias("ordinal"), F.col(f"c{i}").cast("bigint").alias("null_rows"))
        for i, f in enumerate(fields)])).alias("c"))
    return stacked.select(F.lit(label).alias("table_name"), "c.column_name", "c.data_type", "c.ordinal", "c.null_rows")


def reload_feed(warehouse: Warehouse, feed: str, rows: DataFrame, now: dt.datetime) -> DataFrame:
    """Empty a bronze landing table, then land ``rows`` afresh; earlier loads disappear.

    Any stream writing this table must restart with a new checkpoint, since
    its recorded offsets describe the rows that are gone.
    """
    layout = ALL_FEEDS[feed]
    warehouse.truncate("bronze", feed, layout)
    warehouse.append("bronze", feed, land_flat(rows, now), layout)
    return warehouse.read("bronze", feed, layout)
