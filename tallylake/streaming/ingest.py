"""Transaction batches ingested as a file stream.

Extracts land as ``<landing>/ingest_date=YYYY-MM-DD/<files>``; a batch's
files are expected to appear together (written elsewhere and moved in).
The batches of each micro-batch that the ledger does not hold yet go through
the same validate -> quarantine -> insert-only merge -> ledger step as the
batch load, with older batches winning repeated keys.  The stream's checkpoint tracks
the files consumed; the ledger and the insert-only merge make a replayed
micro-batch harmless, so a restart from the checkpoint never applies a batch
twice or skips one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tallylake.plans.loads import clean_account_keys, load_batch
from tallylake.sources import ledger as ledger_table
from tallylake.sources.feeds import TXN_COLUMNS, batch_dates, feed_schema, string_schema
from tallylake.sources.swap import finish_swaps


def _landed(reader: DataStreamReader | DataFrameReader, landing: str, fmt: str) -> DataFrame:
    if fmt == "csv":
        # Columns are matched by the header's names; another order is an error, not a shift.
        reader = reader.schema(string_schema(TXN_COLUMNS + ["ingest_date"])).option("header", "true").option("enforceSchema", "false")
        return reader.csv(landing).withColumn("source_file", F.col("_metadata.file_path"))
    return reader.schema(feed_schema("txn_feed")).format(fmt).load(landing)


def transaction_stream(spark: SparkSession, landing: str, fmt: str = "parquet") -> DataFrame:
    """Streaming rows of landed transaction extracts with the declared all-string schema.

    ``ingest_date`` comes from the landing folder names.  CSV extracts record
    their file path as ``source_file``; landed Parquet extracts carry it as a
    column.
    """
    return _landed(spark.readStream, landing, fmt)


def transaction_rows(spark: SparkSession, landing: str, fmt: str = "parquet") -> DataFrame:
    """The same rows as a table of all that has landed so far."""
    return _landed(spark.read, landing, fmt)


def apply_batches(spark: SparkSession, lake: str, rows: DataFrame, **join_opts) -> None:
    """Load every ingest date present in ``rows``.

    A date that was loaded before is loaded again: rows already stored are
    left alone, new ones are added, and its quarantine and its reconciliation
    (``plans.loads.reconciliation``) are replaced.
    """
    accounts = clean_account_keys(spark, lake)
    finish_swaps(spark, lake)
    done, run = ledger_table.recorded(spark, lake, "transactions"), ledger_table.next_run(spark, lake)
    for d in batch_dates(rows):
        load_batch(spark, lake, rows.where(F.col("ingest_date") == d), d, accounts, run, done, **join_opts)


def start_transaction_ingest(
    spark: SparkSession,
    lake: str,
    landing: str,
    checkpoint: str,
    fmt: str = "parquet",
    available_now: bool = True,
    processing_time: str | None = None,
    **join_opts,
) -> StreamingQuery:
    """Start the ingest stream; ``available_now`` drains what has landed and stops."""

    def each(batch: DataFrame, epoch_id: int) -> None:
        # A batch's files may land in several triggers, so each date seen is read whole.
        dates = batch_dates(batch)
        if dates:
            landed = transaction_rows(batch.sparkSession, landing, fmt).where(F.col("ingest_date").isin(dates))
            apply_batches(batch.sparkSession, lake, landed, **join_opts)

    writer = transaction_stream(spark, landing, fmt).writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
