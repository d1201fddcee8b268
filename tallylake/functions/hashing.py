"""Stable hash buckets of keys, identical on every engine that has MD5."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bucket(c: str | Column, buckets: int) -> Column:
    """First 8 hex digits of the lower-case hex MD5 of the text, modulo ``buckets``."""
    c = F.col(c) if isinstance(c, str) else c
    first8 = F.substring(F.md5(c), 1, 8)
    return (F.conv(first8, 16, 10).cast("bigint") % F.lit(buckets)).cast("int")
