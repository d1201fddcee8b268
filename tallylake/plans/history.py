"""Every version of each customer's attributes, with the time it held.

Snapshots are merged one at a time.  Each leaves a partition of its own with the
versions that are current after it and those that ended with it; so merging one
reads only the partition before, a stop leaves earlier ones untouched, and a
corrected snapshot can be merged again with all that follow it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.plans.dimensions import check_customers
from tallylake.sources import ledger as ledger_table
from tallylake.sources.feeds import batch_dates
from tallylake.sources.lake import read_table, replace_table, table_path

TABLE, STAGE = "customer_versions", "customer_history"
ATTRIBUTES = ["name", "email", "city", "segment", "signup_date"]


def next_versions(current: DataFrame, snapshot: DataFrame, date: str) -> DataFrame:
    """Versions after a snapshot: those still current, and those that it ended.

    ``current`` holds the open versions before it, ``snapshot`` its clean
    customers.  A version goes on while all attributes stay the same, null being
    equal to null; a customer who is missing from the snapshot has none.
    """
    old = current.select("customer_id", F.struct(*ATTRIBUTES).alias("old"), "valid_from")
    new = snapshot.select("customer_id", F.struct(*ATTRIBUTES).alias("new"))
    both = old.join(new, "customer_id", "full")
    same = F.col("old").eqNullSafe(F.col("new"))
    ended = F.when(F.col("valid_from").isNotNull() & ~same, F.struct("old.*", "valid_from", F.lit(date).alias("valid_to")))
    going_on = F.when(F.col("new").isNotNull(), F.struct("new.*", F.when(same, F.col("valid_from")).otherwise(F.lit(date)).alias("valid_from"), F.lit(None).cast("string").alias("valid_to")))
    versions = F.explode(F.array_compact(F.array(ended, going_on))).alias("v")
    return both.select("customer_id", versions).select("customer_id", "v.*")


def update_customer_history(spark: SparkSession, lake: str, customer_feed: DataFrame, again_from: str | None = None) -> None:
    """Merge every snapshot that the history lacks, oldest first.

    A snapshot that arrives late, or is merged again with ``again_from``, is
    followed by all later ones, as their versions depend on it.
    """
    dates, done = batch_dates(customer_feed), ledger_table.recorded(spark, lake, STAGE)
    pending = [d for d in dates if d not in done or (again_from and d >= again_from)]
    for i, d in enumerate(dates):
        if pending and d >= pending[0]:
            before = _partition(spark, lake, dates[i - 1] if i else "").where("valid_to is null")
            versions = next_versions(before, check_customers(customer_feed, d).clean, d)
            replace_table(versions.hint("rebalance"), f"{table_path(lake, TABLE)}/snapshot={d}")
            entry = {"ingest_date": d, "new_rows": _partition(spark, lake, d).count(), "months": []}
            ledger_table.record(spark, lake, STAGE, ledger_table.next_run(spark, lake), [entry], done)


def _partition(spark: SparkSession, lake: str, snapshot: str) -> DataFrame:
    return read_table(spark, lake, TABLE).where(F.col("snapshot") == snapshot)


def customer_history(spark: SparkSession, lake: str) -> DataFrame:
    """All versions: customer attributes, ``valid_from``, ``valid_to`` (null while current) and ``is_current``.

    A version ends with the first snapshot that no longer has it.  Versions of a
    customer never overlap; one who leaves and returns gets a new version.
    """
    last = max(ledger_table.recorded(spark, lake, STAGE), default="")
    versions = read_table(spark, lake, TABLE).where(F.col("valid_to").isNotNull() | (F.col("snapshot") == last)).where(F.col("snapshot") <= last)
    return versions.select("customer_id", *ATTRIBUTES, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))
