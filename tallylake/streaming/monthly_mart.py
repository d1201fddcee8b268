"""The monthly customer spending mart kept current from a stream of stored rows.

Stored transaction files are read as a stream.  Each micro-batch only tells
which months have new files; those months are rebuilt from all their stored
rows.  So the stream keeps no running totals, and repeating a micro-batch after
a restart, or reading files that compaction rewrote, gives the same mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallylake.plans.curated import build_fact, monthly_spend_by_customer
from tallylake.sources.lake import month_list, overwrite_months, read_months, read_table, schema_of, table_path

MART = "monthly_spend_by_customer"


def start_monthly_mart_stream(
    spark: SparkSession,
    lake: str,
    checkpoint: str,
    available_now: bool = True,
    **join_opts,
) -> StreamingQuery:
    """Start the mart stream over the lake's stored transactions."""
    stored = spark.readStream.schema(schema_of("transactions")).parquet(table_path(lake, "transactions"))

    def rebuild(batch: DataFrame, epoch_id: int) -> None:
        months = month_list(batch)
        if months:
            session = batch.sparkSession
            rows = read_months(session, lake, "transactions", months)
            fact = build_fact(rows, read_table(session, lake, "accounts"), read_table(session, lake, "customers"), **join_opts)
            overwrite_months(monthly_spend_by_customer(fact), table_path(lake, MART))

    writer = stored.select("year", "month").writeStream.foreachBatch(rebuild).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
