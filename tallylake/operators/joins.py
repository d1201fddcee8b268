"""Joins of large row sets with keyed lookup tables.

A lookup table is broadcast only after its rows and bytes have been checked
against bounds; beyond them the join is a shuffled sort-merge join.
Transaction data is heavily skewed (one settlement account may carry a large
share of all rows), so the shuffled join spreads frequent keys over many
tasks: a sketch names them, their rows are dealt into slices by a hash of the
whole row, and their few lookup rows are repeated for every slice.  Rows with a
null key, which match nothing, are dealt out the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

from tallylake.session import ensure_checkpoint_dir

# Lookup tables up to this many rows and bytes are broadcast to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 << 20
# Up to this many hashes of keys are broadcast; as plain numbers they take far less than rows.
DEFAULT_BROADCAST_HASHES = 6_000_000
# A key with at least this share of the large side's rows counts as hot.
DEFAULT_HOT_SHARE = 0.005


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """Whether ``df``, measured whole, stays within both bounds."""
    if max_rows <= 0:
        return False
    lengths = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 8 for c in df.columns]
    rows, size = df.agg(F.count(F.lit(1)), F.sum(sum(lengths[1:], lengths[0]).cast("bigint"))).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def is_broadcast(
    lookup: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES, **_
) -> bool:
    """Whether ``lookup_join`` with the same options broadcasts ``lookup``, so that the large side stays where it is."""
    return fits_broadcast(lookup, max_broadcast_rows, max_broadcast_bytes)


def hot_key_hashes(df: DataFrame, key_hash: Column, share: float = DEFAULT_HOT_SHARE) -> list[int]:
    """Hashes of all keys with at least ``share`` of the rows, perhaps with some rarer ones.

    The frequent-items sketch is built in one pass and merged across tasks; it
    holds at most ``1 / share`` keys whatever the size of ``df``.
    """
    keys = df.select(key_hash.alias("key")).where("key is not null")
    return sorted(keys.stat.freqItems(["key"], share).first()[0] or [])


def _spread_join(large: DataFrame, lookup: DataFrame, keys: list[str], how: str, share: float) -> DataFrame:
    """Sort-merge join in which hot and null keys are dealt out over as many slices as a shuffle has partitions."""
    slices = int(large.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    any_null = F.greatest(*(F.col(k).isNull() for k in keys), F.lit(False))
    key_hash = F.xxhash64(*keys)
    hot = hot_key_hashes(large, F.when(~any_null, key_hash), share)
    is_hot = key_hash.isin(hot) if hot else F.lit(False)
    # A hash of the row, unlike a random number, puts a row into the same slice when a lost task is repeated.
    hashed = [f.name for f in large.schema if not isinstance(f.dataType, MapType | VariantType)]
    slice_of = F.pmod(F.xxhash64(F.lit(slices), *hashed), F.lit(slices)).cast("int")
    dealt = large.withColumn("_slice", F.when(any_null | is_hot, slice_of).otherwise(F.lit(0)))
    every = F.when(is_hot, F.sequence(F.lit(0), F.lit(slices - 1))).otherwise(F.array(F.lit(0)))
    repeated = lookup.withColumn("_slice", F.explode(every))
    return dealt.join(repeated.hint("shuffle_merge"), [*keys, "_slice"], how).drop("_slice")


def lookup_join(
    large: DataFrame,
    lookup: DataFrame,
    key: str | list[str],
    how: str = "inner",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    split_hot_keys: bool = True,
    hot_key_share: float = DEFAULT_HOT_SHARE,
) -> DataFrame:
    """Join ``large`` to a lookup table with unique ``key`` values.

    ``how`` is one of inner, left, left_semi or left_anti.  The lookup side is
    broadcast when its size is checked to be small; otherwise the join is
    shuffled, and with ``split_hot_keys`` the rows of keys with at least
    ``hot_key_share`` of all rows are spread over many tasks.  Finding these
    keys reads the key columns of ``large`` once more.  Rows that are alike in
    every column stay together.  Keys whose types differ on the two sides are
    joined without spreading.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if fits_broadcast(lookup, max_broadcast_rows, max_broadcast_bytes):
        return large.join(F.broadcast(lookup), keys, how)
    same_types = all(large.schema[k].dataType == lookup.schema[k].dataType for k in keys)
    if split_hot_keys and same_types:
        return _spread_join(large, lookup, keys, how, hot_key_share)
    # A sort-merge join keeps adaptive execution's skew splitting available.
    return large.join(lookup.hint("shuffle_merge"), keys, how)


def flag_missing_key(
    df: DataFrame,
    known: DataFrame,
    key: str,
    flag_col: str,
    **join_opts,
) -> DataFrame:
    """Add boolean ``flag_col``: true when ``key`` is null or absent from ``known``.

    Every input row is kept exactly once; ``known`` must be unique on ``key``.  Further options are those of ``lookup_join``.
    Missing keys are exceptions as a rule: when ``known`` is too large to
    broadcast, the keys of ``df`` are reduced to the missing ones and these are
    broadcast, so that only keys are shuffled.
    """
    marker = "_known_" + flag_col
    if not is_broadcast(known.select(key), **join_opts):
        ensure_checkpoint_dir(df.sparkSession)
        used = df.select(key).where(F.col(key).isNotNull()).distinct()
        missing = used.join(known.select(key).hint("shuffle_merge"), key, "left_anti").checkpoint()
        if is_broadcast(missing, **join_opts):
            joined = df.join(F.broadcast(missing.withColumn(marker, F.lit(False))), key, "left")
            return joined.withColumn(flag_col, F.col(key).isNull() | F.col(marker).isNotNull()).drop(marker)
    known_keys = known.select(key).withColumn(marker, F.lit(True))
    joined = lookup_join(df, known_keys, key, "left", **join_opts)
    return joined.withColumn(flag_col, F.col(marker).isNull()).drop(marker)
