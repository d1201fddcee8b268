"""The lake's folders, table schemas, readers and writers.

Layout under a lake root::

    transformed/customers | accounts | investments      whole tables
    transformed/transactions/year=Y/month=M             insert-only, by business month
    transformed/current_transactions/year=Y/month=M     one row per transaction, corrections applied
    transformed/customer_versions/snapshot=D            history of customers, by snapshot
    rejected/customers | accounts | investments         quarantine, replaced per snapshot
    rejected/transactions/ingest_date=D                 quarantine, replaced per batch
    curated/fact_transactions/year=Y/month=M            rebuilt per month
    curated/monthly_spend_by_customer/year=Y/month=M
    curated/category_summary_monthly/year=Y/month=M
    curated/account_totals_monthly/year=Y/month=M       what account_summary adds up
    curated/account_statements/year=Y/month=M           one statement per account and month
    curated/fact_changes                                what changed since an earlier state
    curated/account_summary | portfolio_summary         rebuilt whole
    curated/fact_transactions_flat                      unpartitioned copy
    state/ledger                                        one row per attempt of a stage at a batch
    state/dimensions                                    one row per loaded snapshot
    state/built_from                                    which input a derived table reflects
    state/open_swaps                                    partitions being replaced by rows of their own

Tables are read with declared schemas, so partition values keep their types
(``ingest_date`` stays text) whatever the session's inference settings.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.sources.feeds import ACCOUNT_COLUMNS, CUSTOMER_COLUMNS, TRADE_COLUMNS, TXN_COLUMNS

SCHEMAS = {
    "customers": "customer_id string, name string, email string, city string, segment string, "
    "signup_date date, ingest_date string",
    "accounts": "account_id string, customer_id string, account_type string, open_date date, "
    "balance decimal(14,2), status string, ingest_date string",
    "investments": "investment_id string, customer_id string, product string, units int, "
    "price decimal(12,2), trade_date date, ingest_date string",
    "transactions": "txn_id string, account_id string, txn_date date, amount decimal(12,2), "
    "txn_type string, category string, merchant string, ingest_date string, year int, month int",
    "fact_transactions": "txn_id string, customer_id string, account_id string, txn_date date, "
    "amount decimal(12,2), txn_type string, category string, merchant string, account_type string, "
    "account_status string, segment string, city string, year int, month int",
    "monthly_spend_by_customer": "customer_id string, segment string, txn_count bigint, "
    "total_debit decimal(22,2), total_credit decimal(22,2), net_flow decimal(23,2), year int, month int",
    "category_summary_monthly": "category string, txn_count bigint, total_amount decimal(22,2), "
    "avg_amount decimal(13,2), max_amount decimal(12,2), year int, month int",
    "account_summary": "account_id string, customer_id string, account_type string, account_status string, "
    "txn_count bigint, total_debit decimal(22,2), total_credit decimal(22,2), first_txn_date date, "
    "last_txn_date date",
    "portfolio_summary": "customer_id string, segment string, product string, num_trades bigint, "
    "total_units bigint, total_invested decimal(33,2), avg_price decimal(13,2)",
    "rejected_transactions": ", ".join(f"{c} string" for c in TXN_COLUMNS + ["source_file", "reject_reason", "ingest_date"]),
    "rejected_customers": ", ".join(f"{c} string" for c in CUSTOMER_COLUMNS + ["ingest_date", "reject_reason"]),
    "rejected_accounts": ", ".join(f"{c} string" for c in ACCOUNT_COLUMNS + ["ingest_date", "reject_reason"]),
    "rejected_investments": ", ".join(f"{c} string" for c in TRADE_COLUMNS + ["ingest_date", "reject_reason"]),
    "ledger": "stage string, run int, ingest_date string, rows_read bigint, duplicates bigint, rejected bigint, valid bigint, "
    "new_rows bigint, added bigint, ok boolean, months array<struct<year:int,month:int>>",
    "dimension_ledger": "table_name string, snapshot_date string, rows_read bigint, duplicates bigint, "
    "valid bigint, rejected bigint, content string",
    "built_from": "table_name string, source string",
    "open_swaps": "table_name string, aside string, keys array<string>, folders array<string>",
}
SCHEMAS["fact_transactions_flat"] = SCHEMAS["fact_transactions"]
SCHEMAS["account_totals_monthly"] = SCHEMAS["account_summary"] + ", year int, month int"
SCHEMAS["fact_changes"] = "change string, " + SCHEMAS["fact_transactions"]
SCHEMAS["account_statements"] = (
    "account_id string, customer_id string, opening_balance decimal(25,2), txn_count bigint, "
    "total_debit decimal(22,2), total_credit decimal(22,2), closing_balance decimal(25,2), year int, month int"
)
SCHEMAS["current_transactions"] = SCHEMAS["transactions"].replace("year int", "first_ingest_date string, year int")
SCHEMAS["customer_versions"] = SCHEMAS["customers"].replace("ingest_date string", "valid_from string, valid_to string, snapshot string")

MONTHLY_TABLES = ("transactions", "fact_transactions", "monthly_spend_by_customer", "category_summary_monthly")
CURATED_TABLES = (
    "fact_transactions", "monthly_spend_by_customer", "category_summary_monthly", "account_summary", "portfolio_summary",
)

_FOLDERS = {
    "customers": "transformed/customers",
    "accounts": "transformed/accounts",
    "investments": "transformed/investments",
    "transactions": "transformed/transactions",
    "rejected_customers": "rejected/customers",
    "rejected_accounts": "rejected/accounts",
    "rejected_investments": "rejected/investments",
    "rejected_transactions": "rejected/transactions",
    "ledger": "state/ledger",
    "dimension_ledger": "state/dimensions",
    "built_from": "state/built_from",
    "open_swaps": "state/open_swaps",
    "current_transactions": "transformed/current_transactions",
    "customer_versions": "transformed/customer_versions",
}


def table_path(lake: str, table: str) -> str:
    return f"{lake.rstrip('/')}/{_FOLDERS.get(table, 'curated/' + table)}"


def schema_of(table: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[table])


def _try_read(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def table_exists(spark: SparkSession, lake: str, table: str) -> bool:
    return _try_read(spark, table_path(lake, table), schema_of(table)) is not None


def read_table(spark: SparkSession, lake: str, table: str) -> DataFrame:
    """A lake table with its declared schema; empty when it has not been written yet."""
    schema = schema_of(table)
    df = _try_read(spark, table_path(lake, table), schema)
    return spark.createDataFrame([], schema) if df is None else df


def read_months(spark: SparkSession, lake: str, table: str, months: list[tuple[int, int]]) -> DataFrame:
    """Only the given month partitions of a month-partitioned table.

    The predicate names partition columns only, so the scan lists and opens
    just those folders (``PartitionFilters`` in the plan).
    """
    from tallylake.plans.reports import month_filter

    return read_table(spark, lake, table).where(month_filter(months))


OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def months_side_by_side(spark: SparkSession, months: int = 32) -> Iterator[None]:
    """Let a task write up to ``months`` month folders at once instead of sorting its rows by month first.

    Sorting large months spills them to disk.  Writes from parallel threads need
    one such block around all of them, as the setting is the session's.
    """
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, str(months))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, before)


def append_months(df: DataFrame, path: str, gather: bool = True) -> None:
    """Append rows into ``year=/month=`` folders; existing files are never rewritten."""
    with months_side_by_side(df.sparkSession):
        gathered(df, gather).write.mode("append").partitionBy("year", "month").parquet(path)


# Rows that a file should hold on average when rows are written where they lie; smaller files cost more time than gathering saves.
MIN_ROWS_PER_FILE = 40_000


def _writing_tasks(spark: SparkSession) -> int:
    return 2 * spark.sparkContext.defaultParallelism


def needs_gathering(spark: SparkSession, rows: int, months: int) -> bool:
    """Whether so many rows of so many months would end in needlessly small files if written where they lie."""
    return rows < MIN_ROWS_PER_FILE * months * _writing_tasks(spark)


def gathered(df: DataFrame, gather: bool = True) -> DataFrame:
    """Bring the rows of each month together before a write, or leave them where they lie.

    Gathering shuffles whole rows; the rebalance hint lets adaptive execution
    split a large month into several right-sized files instead of one task per
    month.  Otherwise each task writes a file for every month it holds, and few
    tasks keep these files few.
    """
    return df.hint("rebalance", "year", "month") if gather else df.coalesce(_writing_tasks(df.sparkSession))


def overwrite_months(df: DataFrame, path: str, gather: bool = True) -> None:
    """Replace exactly the month partitions present in ``df``; other months stay untouched."""
    with months_side_by_side(df.sparkSession):
        (
            gathered(df, gather)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("year", "month")
            .parquet(path)
        )


def replace_table(df: DataFrame, path: str) -> None:
    """Replace a whole unpartitioned table (also with an empty result)."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def month_list(df: DataFrame) -> list[tuple[int, int]]:
    """Distinct (year, month) pairs of a frame: one small value per business month."""
    return sorted((r[0], r[1]) for r in df.select("year", "month").distinct().collect())


def count_by_month(df: DataFrame) -> dict[tuple[int, int], int]:
    return {(r[0], r[1]): r[2] for r in df.groupBy("year", "month").count().collect()}


def months_column(months: list[tuple[int, int]]):
    return F.array(*[F.struct(F.lit(y).cast("int").alias("year"), F.lit(m).cast("int").alias("month")) for y, m in months]) if months else F.array().cast("array<struct<year:int,month:int>>")
