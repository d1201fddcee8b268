"""Catalog registration of the curated tables.

The five curated tables are registered as external Parquet tables over the
lake's folders; month-partitioned ones are repaired so newly written months
become visible.  ``fact_transactions_flat`` is an unpartitioned copy of the
fact table, rewritten only when the fact table was written since the last
copy, so registering again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.sources import ledger as ledger_table
from tallylake.sources.lake import SCHEMAS, read_table, replace_table, table_exists, table_path

PARTITIONED = ("fact_transactions", "monthly_spend_by_customer", "category_summary_monthly")
UNPARTITIONED = ("account_summary", "portfolio_summary")
FLAT = "fact_transactions_flat"
REPORT_SCHEMA = "table_name string, partitioned boolean, partitions bigint, rows bigint"


def _create(spark: SparkSession, database: str, table: str, location: str, partitioned: bool) -> None:
    parts = " PARTITIONED BY (year, month)" if partitioned else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({SCHEMAS[table]}) USING parquet{parts} "
        f"LOCATION '{location}'"
    )


def register_lake_tables(spark: SparkSession, lake: str, database: str = "tallylake") -> DataFrame:
    """Create the database and tables if absent, recover partitions and refresh the flat copy.

    Returns one row per catalog table: whether it is partitioned, its number
    of (year, month) partitions and the rows readable through the catalog.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{lake.rstrip('/')}/catalog'")
    for t in PARTITIONED:
        _create(spark, database, t, table_path(lake, t), True)
        spark.catalog.recoverPartitions(f"`{database}`.`{t}`")
        spark.catalog.refreshTable(f"`{database}`.`{t}`")
    for t in UNPARTITIONED:
        _create(spark, database, t, table_path(lake, t), False)
        spark.catalog.refreshTable(f"`{database}`.`{t}`")

    versions = ledger_table.built_from(spark, lake)
    current = versions.get("fact_transactions", "")
    flat_path = table_path(lake, FLAT)
    if versions.get(FLAT) != current or not table_exists(spark, lake, FLAT):
        replace_table(read_table(spark, lake, "fact_transactions"), flat_path)
        ledger_table.set_built_from(spark, lake, FLAT, current)
    _create(spark, database, FLAT, flat_path, False)
    spark.catalog.refreshTable(f"`{database}`.`{FLAT}`")
    return catalog_report(spark, database)


def catalog_report(spark: SparkSession, database: str) -> DataFrame:
    parts = []
    for t in PARTITIONED + UNPARTITIONED + (FLAT,):
        df = spark.table(f"`{database}`.`{t}`")
        if t in PARTITIONED:
            agg = df.agg(
                F.count_distinct("year", "month").alias("partitions"), F.count(F.lit(1)).alias("rows")
            )
        else:
            agg = df.agg(F.lit(0).cast("bigint").alias("partitions"), F.count(F.lit(1)).alias("rows"))
        parts.append(agg.select(F.lit(t).alias("table_name"), F.lit(t in PARTITIONED).alias("partitioned"), "partitions", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
