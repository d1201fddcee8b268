"""Raw extract feeds.

Every raw column is read as a nullable string through a declared schema, so
that bad values survive untouched until validation can report them.  A feed
row carries ``ingest_date``, the batch or snapshot it arrived in; transaction
rows also carry ``source_file``, the extract file they came from.

Feeds can be read from Parquet landing tables, from headed CSV files or from
JSON Lines files laid out as ``<root>/ingest_date=YYYY-MM-DD/*``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Business columns of each feed, in extract order.
TXN_COLUMNS = ["txn_id", "account_id", "txn_date", "amount", "txn_type", "category", "merchant"]
ACCOUNT_COLUMNS = ["account_id", "customer_id", "account_type", "open_date", "balance", "status"]
CUSTOMER_COLUMNS = ["customer_id", "name", "email", "city", "segment", "signup_date"]
TRADE_COLUMNS = ["investment_id", "customer_id", "product", "units", "price", "trade_date"]

FEED_COLUMNS = {
    "txn_feed": TXN_COLUMNS,
    "account_feed": ACCOUNT_COLUMNS,
    "customer_feed": CUSTOMER_COLUMNS,
    "trade_feed": TRADE_COLUMNS,
}


def string_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def feed_schema(feed: str) -> StructType:
    """Declared all-string schema of a landed feed table."""
    extra = ["ingest_date", "source_file"] if feed == "txn_feed" else ["ingest_date"]
    return string_schema(FEED_COLUMNS[feed] + extra)


def read_feed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Read a landed feed table ``<root>/<feed>.parquet`` with its declared schema."""
    return spark.read.schema(feed_schema(feed)).parquet(f"{root}/{feed}.parquet")


# Text that no extract holds; the parser marks missing fields with it, so that they differ from empty ones.
_MISSING = "\x00"


def read_csv_extracts(
    spark: SparkSession, path: str, columns: list[str], ingest_date: str | None = None, multi_line: bool = False
) -> DataFrame:
    """Read headed CSV extracts under ``ingest_date=`` folders as all-string rows.

    Every value keeps its exact text.  A field without anything between its
    commas is null, a quoted empty one is empty text; quotes inside a quoted value
    are doubled.  ``enforceSchema=false`` makes a reordered or renamed header fail
    loudly instead of shifting values.  ``ingest_date`` stays a string and
    ``source_file`` records the file path.  Extracts kept in one flat folder
    instead get the given ``ingest_date``.  ``multi_line`` allows line breaks
    inside quoted values, at the price of reading each file in one task.
    """
    reader = (
        spark.read.option("header", "true").option("enforceSchema", "false").option("encoding", "UTF-8")
        .option("quote", '"').option("escape", '"').option("nullValue", _MISSING).option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .option("multiLine", multi_line)
    )
    rows = _dated(reader, columns, ingest_date, lambda r: r.csv(path))
    return rows.withColumn("source_file", F.col("_metadata.file_path")).select(*columns, "ingest_date", "source_file")


def read_jsonl_extracts(spark: SparkSession, path: str, columns: list[str], ingest_date: str | None = None) -> DataFrame:
    """Read JSON Lines extracts under ``ingest_date=`` folders as all-string rows.

    An unreadable line becomes a row whose business fields are all null, which
    validation then quarantines.  Extracts kept in one flat folder instead get
    the given ``ingest_date``.
    """
    return _dated(spark.read.option("mode", "PERMISSIVE"), columns, ingest_date, lambda r: r.json(path))


def _dated(reader: DataFrameReader, columns: list[str], ingest_date: str | None, load: Callable[[DataFrameReader], DataFrame]) -> DataFrame:
    if ingest_date is None:
        return load(reader.schema(string_schema(columns + ["ingest_date"])))
    return load(reader.schema(string_schema(columns))).withColumn("ingest_date", F.lit(ingest_date))


# Folder of each feed under an extract root, and how its files are written.
EXTRACT_FOLDERS = {
    "txn_feed": ("transactions", read_csv_extracts),
    "account_feed": ("accounts", read_csv_extracts),
    "customer_feed": ("customers", read_jsonl_extracts),
    "trade_feed": ("trades", read_csv_extracts),
}


def read_extracts(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Read a feed from the text files in ``<root>/<dataset>/ingest_date=YYYY-MM-DD/``."""
    folder, read = EXTRACT_FOLDERS[feed]
    return read(spark, f"{root.rstrip('/')}/{folder}", FEED_COLUMNS[feed]).select(*feed_schema(feed).names)


def latest_snapshot_date(feed: DataFrame) -> str | None:
    """Greatest ``ingest_date`` of a snapshot feed (``yyyy-MM-dd`` text sorts as dates)."""
    return feed.agg(F.max("ingest_date")).first()[0]


def snapshot_rows(feed: DataFrame, ingest_date: str | None) -> DataFrame:
    """Rows of one snapshot.  A literal filter reaches the scan, so a feed laid
    out in ``ingest_date=`` folders opens only that folder."""
    return feed.where(F.col("ingest_date") == F.lit(ingest_date))


def snapshot_content(feed: DataFrame, ingest_date: str | None) -> str:
    """A short text that changes when a snapshot's date or any of its rows does."""
    values = [F.col(c) for c in feed.columns]
    # Hashes skip nulls, so which values are null is hashed as well.
    row = F.xxhash64(*values, *(v.isNull() for v in values)).cast("decimal(38,0)")
    rows, total = snapshot_rows(feed, ingest_date).agg(F.count(F.lit(1)), F.sum(row)).first()
    return f"{ingest_date} {rows} {total}"


def batch_dates(feed: DataFrame) -> list[str]:
    """Distinct ingest dates of a feed, ascending: one small value per batch."""
    return [r[0] for r in feed.select("ingest_date").distinct().orderBy("ingest_date").collect()]
