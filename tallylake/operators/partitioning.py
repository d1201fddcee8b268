"""Input parallelism for extracts that arrive as too few splits."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_if_narrow(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` tasks when its scan has fewer.

    An extract written as one large file with a single row group is read by
    one task, which would then run every map-side step alone.  Extracts that
    already arrive in enough splits are returned unchanged, with no shuffle.
    Round-robin repartitioning sorts rows first, so a retried task sees the
    same rows.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
