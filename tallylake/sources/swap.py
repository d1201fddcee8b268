"""Replacing partitions by rows that derive from those same partitions.

Overwriting a partition removes its old files before the new ones are in place.
If the new rows come from the old ones, a stop in between would lose them.  So
the new rows are written aside first, then noted as an open swap, and only then
put in place.  After a stop, ``finish_swaps`` puts them in place again, as often
as it takes; jobs that read such tables call it first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.sources.lake import months_side_by_side, read_table, replace_table, schema_of, table_path


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder through Spark's file systems; only for folders that the caller made itself."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def replace_partitions(spark: SparkSession, lake: str, table: str, rows: DataFrame, keys: list[str], parts: list[tuple], gather: bool = True) -> None:
    """Replace the partitions ``parts`` (values of ``keys``) of a table by ``rows``, all of which lie in them.

    A partition without rows is left empty.  Without ``gather``, rows are written
    as they lie, for rows that come partition by partition already.
    """
    if not parts:
        return
    aside = f"{lake.rstrip('/')}/state/aside/{table}-{uuid.uuid4().hex}"
    with months_side_by_side(spark):
        (rows.hint("rebalance", *keys) if gather else rows).write.partitionBy(*keys).parquet(aside)
    folders = ["/".join(f"{k}={v}" for k, v in zip(keys, part, strict=True)) for part in parts]
    _note(spark, lake, [(table, aside, keys, folders)])
    finish_swaps(spark, lake)
    remove_folder(spark, aside)


def finish_swaps(spark: SparkSession, lake: str) -> None:
    """Put the rows of an interrupted swap in place; without one, only a tiny table is read."""
    found = read_table(spark, lake, "open_swaps").collect()
    for table, aside, keys, folders in found:
        rows = spark.read.schema(schema_of(table)).parquet(aside) if _has_files(spark, aside) else read_table(spark, lake, table).limit(0)
        path = table_path(lake, table)
        # The files set aside hold one partition each, so their rows need no gathering.
        with months_side_by_side(spark):
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)
        filled = {"/".join(f"{k}={v}" for k, v in zip(keys, r, strict=True)) for r in rows.select(*keys).distinct().collect()}
        for folder in set(folders) - filled:
            replace_table(rows.drop(*keys).limit(0), f"{path}/{folder}")
    if found:
        _note(spark, lake, [])


def _has_files(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.exists(target) and len(system.listStatus(target)) > 0


def _note(spark: SparkSession, lake: str, swaps: list[tuple]) -> None:
    replace_table(spark.createDataFrame(swaps, schema_of("open_swaps")).coalesce(1), table_path(lake, "open_swaps"))
