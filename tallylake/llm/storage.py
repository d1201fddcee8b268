"""Intermediate tables that survive lost executors."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.session import scratch_path

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each write once it has ended, instead of when the driver collects garbage."""
    before = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(DROP_SHUFFLES, before)


@contextmanager
def small_batches(spark: SparkSession, megabytes: int = 4) -> Iterator[None]:
    """Bound the bytes of text that Spark hands to Python at once; a longer text still comes whole."""
    before = spark.conf.get(BATCH_BYTES)
    spark.conf.set(BATCH_BYTES, str(megabytes << 20))
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES, before)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to shared storage and return the written table.

    Later steps start from the files, so nothing upstream runs twice and a
    lost executor costs only its own tasks.  The shuffle files behind it are
    deleted, so the disk holds those of one step at a time.
    """
    path = scratch_path(df.sparkSession, purpose)
    with small_batches(df.sparkSession), shuffles_dropped(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_within(df: DataFrame, megabytes: int = 32) -> DataFrame:
    """``broadcast(df)`` if its measured size is within a bound, else ``df`` for a shuffled join."""
    lengths = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 8 for c in df.columns]
    size = df.agg(F.sum(sum(lengths[1:], lengths[0]))).first()[0] or 0
    return F.broadcast(df) if size <= megabytes << 20 else df
