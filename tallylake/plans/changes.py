"""What changed between two states of a table, for systems that keep a copy of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.operators.compare import compared_groups
from tallylake.plans.reports import month_filter
from tallylake.sources.lake import read_table, replace_table, table_path

FACT_KEY = ["txn_id", "year", "month"]


def row_changes(earlier: DataFrame, later: DataFrame, key: list[str]) -> DataFrame:
    """Rows to insert, update and delete so that ``earlier`` becomes ``later``.

    Both hold at most one row per ``key``.  ``change`` names the kind; the other
    columns hold the later values, or the earlier ones of a deleted row.  Null
    equals null, except in a key, which has no nulls.  Both states meet in one join on the key.
    """
    rest = [c for c in later.columns if c not in key]
    # Structs of nulls are not null themselves, so a missing side stays telling.
    old, new = earlier.select(*key, F.struct(*rest).alias("old")), later.select(*key, F.struct(*rest).alias("new"))
    both = old.join(new, key, "full")
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        change.alias("change"), F.coalesce("new", "old").alias("now"), *key
    ).select("change", *(c if c in key else F.col("now")[c].alias(c) for c in later.columns))


def apply_changes(earlier: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    """``earlier`` after the changes of ``row_changes``."""
    kept = earlier.join(changes.where("change != 'insert'").select(*key), key, "left_anti").select(*earlier.columns)
    return kept.unionByName(changes.where("change != 'delete'").select(*earlier.columns))


def publish_fact_changes(spark: SparkSession, earlier_lake: str, lake: str) -> DataFrame:
    """Write ``fact_changes``: what turns the fact table of ``earlier_lake`` into that of ``lake``.

    Months whose fingerprints agree are neither shuffled nor read in full.  An
    earlier state may be a copy or a snapshot of the lake's folder.
    """
    states = [read_table(spark, root, "fact_transactions") for root in (earlier_lake, lake)]
    groups = compared_groups(*states, ["year", "month"]).where("not equal").collect()  # one row per month
    months = month_filter([(g["year"], g["month"]) for g in groups])
    replace_table(row_changes(*(s.where(months) for s in states), FACT_KEY), table_path(lake, "fact_changes"))
    return read_table(spark, lake, "fact_changes")
