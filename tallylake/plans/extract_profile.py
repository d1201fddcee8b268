"""Profiles of raw extracts, to notice changes at the source before they do harm."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def profile_extract(feed: DataFrame, name: str) -> DataFrame:
    """Per batch and column of a raw feed: nulls, blanks, padding, distinct, new and most frequent values.

    Values are folded to one row per batch, column and value first, so that a
    value found in most rows costs no more than a rare one; every figure is then
    exact.  ``new_values`` counts values that no earlier batch has in that column.
    """
    columns = [c for c in feed.columns if c != "ingest_date"]
    cells = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns)))
    counted = feed.select("ingest_date", cells.alias("cell")).select("ingest_date", "cell.*").groupBy("ingest_date", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # A value's first batch comes from the folded rows; each value has at most one row per batch.
    first = counted.where("value is not null").groupBy("column_name", "value").agg(F.min("ingest_date").alias("ingest_date"))
    new = first.groupBy("ingest_date", "column_name").agg(F.count(F.lit(1)).alias("new_values"))
    value, n = F.col("value"), F.col("n")
    blank = F.trim(value) == ""
    top = F.min(F.when(value.isNotNull(), F.struct((-n).alias("less"), "value")))

    def rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, n)), F.lit(0))

    profile = counted.groupBy("ingest_date", "column_name").agg(
        F.sum("n").alias("rows"),
        rows_where(value.isNull()).alias("nulls"),
        rows_where(blank).alias("blanks"),
        rows_where(~blank & (value.startswith(" ") | value.endswith(" "))).alias("padded"),
        F.count("value").alias("distinct_values"),
        F.max(F.length("value")).alias("max_length"),
        top.alias("top"),
    )
    return profile.join(new, ["ingest_date", "column_name"], "left").select(
        F.lit(name).alias("table_name"), "ingest_date", "column_name", "rows", "nulls", "blanks", "padded", "distinct_values",
        F.coalesce("new_values", F.lit(0)).alias("new_values"), "max_length",
        F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.less"), F.lit(0)).alias("top_count"),
    )


def profile_extracts(feeds: dict[str, DataFrame]) -> DataFrame:
    """The profiles of several feeds, by the names given."""
    return reduce(DataFrame.unionByName, (profile_extract(feed, name) for name, feed in feeds.items()))
