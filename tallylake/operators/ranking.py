"""Exact global ranking without a single-task window.

A window with no partitioning puts every row in one task.  Here the rows are
range-partitioned and sorted on the full ordering (which must be total, e.g.
ending with a unique key), each task numbers its own rows, and a prefix sum
over the per-partition row counts (one small row per partition) turns local
numbers into global positions.  The sorted rows are checkpointed first so
the partition layout that the counts describe is fixed even if tasks are
retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.session import ensure_checkpoint_dir


def global_positions(df: DataFrame, order: list[Column], position_col: str = "position") -> DataFrame:
    """Add ``position_col``: 1-based position of each row in ``order``."""
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_part = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One row per partition: bounded by the shuffle partition count.
    joined = tagged.join(F.broadcast(offsets.select("_part", "_first", "_offset")), "_part")
    position = F.col("_offset") + (F.col("_seq") - F.col("_first")) + F.lit(1)
    return joined.withColumn(position_col, position.cast("bigint")).drop("_part", "_seq", "_first", "_offset")


def equal_count_bucket(position: Column, n: int, buckets: int) -> Column:
    """Bucket 1..``buckets`` of a 1-based position among ``n`` rows.

    The first ``n % buckets`` buckets hold ``n // buckets + 1`` rows and the
    rest ``n // buckets``, as SQL's NTILE does.
    """
    q, rem = divmod(n, buckets)
    big = rem * (q + 1)
    in_big = F.floor((position - 1) / F.lit(q + 1)) + 1
    if q == 0:
        return in_big.cast("int")
    in_small = F.lit(rem) + F.floor((position - big - 1) / F.lit(q)) + 1
    return F.when(position <= big, in_big).otherwise(in_small).cast("int")
