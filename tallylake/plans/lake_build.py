"""Build or bring up to date a whole lake in the required stage order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.plans.catalog_tables import register_lake_tables
from tallylake.plans.loads import build_curated_layer, load_transaction_batches, refresh_dimensions
from tallylake.sources.lake import read_table

LAKE_TABLES = (
    "customers", "accounts", "investments", "transactions",
    "fact_transactions", "monthly_spend_by_customer", "category_summary_monthly", "account_summary", "portfolio_summary",
    "rejected_customers", "rejected_accounts", "rejected_investments", "rejected_transactions",
)


def build_lake(
    spark: SparkSession,
    lake: str,
    txn_feed: DataFrame,
    account_feed: DataFrame,
    customer_feed: DataFrame,
    trade_feed: DataFrame,
    until: str | None = None,
    database: str = "tallylake",
    **join_opts,
) -> DataFrame:
    """Dimensions, then transactions, then the curated layer, then the catalog.

    Each stage writes its ledger after its data; a second call with the same
    input finds nothing pending and rewrites no data file.  Returns the row
    count of every lake table.
    """
    refresh_dimensions(spark, lake, customer_feed, account_feed, trade_feed, **join_opts)
    load_transaction_batches(spark, lake, txn_feed, until=until, **join_opts)
    build_curated_layer(spark, lake, until=until, **join_opts)
    register_lake_tables(spark, lake, database)
    return table_counts(spark, lake)


def table_counts(spark: SparkSession, lake: str) -> DataFrame:
    out = None
    for t in LAKE_TABLES:
        part = read_table(spark, lake, t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out
