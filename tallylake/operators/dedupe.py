"""Key deduplication with a deterministic survivor.

Rows sharing a key collapse to the smallest row by a list of columns,
compared in order as binary strings with nulls lowest.  Most keys occur once,
so hashes of the keys are counted first and rows whose hash occurs once pass
as they are, without being sorted or shuffled.  For the others the survivor is
chosen by ``min`` over a struct inside ``groupBy``, which Spark plans with a
partial aggregate before the shuffle: a key holding a large share of all
rows is folded on the map side and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.joins import DEFAULT_BROADCAST_HASHES, fits_broadcast
from tallylake.session import ensure_checkpoint_dir

# Up to this many hashes of repeated keys are broadcast.
MAX_REPEATED = DEFAULT_BROADCAST_HASHES


def keep_smallest_per_key(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    copies_col: str = "copies",
) -> DataFrame:
    """One row per non-null ``keys`` value: the smallest by ``order``.

    Returns the key columns, the ``order`` columns of the survivor and
    ``copies_col``, the number of input rows that shared the key (so the
    duplicates set aside are ``copies - 1``).  Rows whose last key column is
    null are not grouped; callers handle them before deduplication.
    """
    columns = list(dict.fromkeys([*keys, *order]))
    hashed = df.select(*columns, F.xxhash64(*keys).alias("_hash"))
    ensure_checkpoint_dir(df.sparkSession)
    # Kept, as it is small and used three times.
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash").checkpoint()
    if not fits_broadcast(repeated, MAX_REPEATED):
        return _smallest(df, keys, order, copies_col)
    alone = hashed.join(F.broadcast(repeated), "_hash", "left_anti").select(*columns, F.lit(1).cast("bigint").alias(copies_col))
    # Keys that only share their hash are told apart here.
    folded = _smallest(hashed.join(F.broadcast(repeated), "_hash", "left_semi"), keys, order, copies_col)
    return alone.unionByName(folded)


def _smallest(df: DataFrame, keys: list[str], order: list[str], copies_col: str) -> DataFrame:
    best = F.min(F.struct(*[F.col(c) for c in order])).alias("_best")
    grouped = df.groupBy(*keys).agg(best, F.count(F.lit(1)).alias(copies_col))
    return grouped.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order], copies_col)
