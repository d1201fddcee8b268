"""Questions that compare the two latest snapshots of a feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.plans.dimensions import check_accounts, check_customers
from tallylake.plans.reports import month_filter, period_months


def two_latest(feed: DataFrame) -> tuple[str | None, str | None]:
    """The greatest ``ingest_date`` of a feed and the next smaller one, as far as there are any."""
    dates = [r[0] for r in feed.select("ingest_date").distinct().orderBy(F.desc("ingest_date")).limit(2).collect()]
    return tuple([*dates, None, None][:2])


def _zero_if_none(total: Column) -> Column:
    return F.coalesce(total, F.lit(0).cast("decimal(22,2)"))


def balance_reconciliation(stored: DataFrame, account_feed: DataFrame, customers: DataFrame, **join_opts) -> DataFrame:
    """Per account of the latest snapshot, whether its transactions explain how its balance changed.

    ``net_flow`` adds up the stored transactions dated after the earlier snapshot
    and up to the latest, money in less money out, whatever batch brought them.
    ``difference`` is what they leave unexplained; it is null for an account that
    the earlier snapshot lacks.
    """
    latest, earlier = two_latest(account_feed)
    now = check_accounts(account_feed, customers, latest, **join_opts).clean.select("account_id", "balance")
    if earlier is None:
        before = now.limit(0)
    else:
        before = check_accounts(account_feed, customers, earlier, **join_opts).clean.select("account_id", "balance")
        day_after = str(dt.date.fromisoformat(latest) + dt.timedelta(days=1))
        # Opens only the months between the two snapshots.
        stored = stored.where(month_filter(period_months(earlier, day_after))).where(F.col("txn_date") > F.to_date(F.lit(earlier)))
    signed = F.when(F.col("txn_type") == "DEBIT", -F.col("amount")).when(F.col("txn_type").isNotNull(), F.col("amount"))
    flows = stored.where(F.col("txn_date") <= F.to_date(F.lit(latest))).groupBy("account_id").agg(F.sum(signed).alias("flow"))
    rows = now.join(before.withColumnRenamed("balance", "previous_balance"), "account_id", "left").join(flows, "account_id", "left")
    rows = rows.withColumn("net_flow", _zero_if_none(F.col("flow")).cast("decimal(23,2)"))
    difference = (F.col("balance") - F.col("previous_balance") - F.col("net_flow")).cast("decimal(25,2)")
    return rows.select("account_id", "previous_balance", "net_flow", "balance", difference.alias("difference"))


def segment_migration_spend(fact: DataFrame, customer_feed: DataFrame) -> DataFrame:
    """Debit spending before and after customers moved from one segment to another.

    A customer moved if the two latest snapshots name different segments.  The
    periods, up to the earlier snapshot's date and after it, differ in length, so
    each sum is also given per calendar day of the fact table's span.
    """
    latest, earlier = two_latest(customer_feed)
    new = check_customers(customer_feed, latest).clean.select("customer_id", F.col("segment").alias("to_segment"))
    old = check_customers(customer_feed, earlier or "").clean.select("customer_id", F.col("segment").alias("from_segment"))
    moved = old.join(new, "customer_id").where("from_segment != to_segment")
    cut = F.to_date(F.lit(earlier))
    debit = fact.where("txn_type = 'DEBIT'")
    spend = debit.groupBy("customer_id").agg(
        F.sum(F.when(F.col("txn_date") <= cut, F.col("amount"))).alias("before"), F.sum(F.when(F.col("txn_date") > cut, F.col("amount"))).alias("after")
    )
    span = fact.agg(F.min("txn_date").alias("first"), F.max("txn_date").alias("last"))
    groups = moved.join(spend, "customer_id", "left").groupBy("from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        _zero_if_none(F.sum("before")).cast("decimal(22,2)").alias("spend_before"),
        _zero_if_none(F.sum("after")).cast("decimal(22,2)").alias("spend_after"),
    )

    def daily(total: str, days: Column) -> Column:
        return F.when(days > 0, F.col(total).cast("double") / days).alias(total.replace("spend", "daily"))

    # One row with the first and last day of all transactions.
    return groups.join(F.broadcast(span)).select(
        "from_segment", "to_segment", "customers", "spend_before", "spend_after",
        daily("spend_before", F.datediff(cut, F.col("first")) + 1), daily("spend_after", F.datediff(F.col("last"), cut)),
    )
