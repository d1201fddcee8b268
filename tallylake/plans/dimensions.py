"""Customers, accounts and investments from the latest snapshot of each feed.

Only the greatest ``ingest_date`` of a feed counts; older snapshots play no
part.  Each snapshot is deduplicated by key, validated with ordered rules,
split into clean rows and quarantined rows, and standardized.  Accounts and
investments check their owner against the clean customers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions import decimal_text, int_text, lower_trim, strict_date, title_words, trim_spaces, upper_trim
from tallylake.operators.joins import flag_missing_key
from tallylake.plans.validation import survivors_with_reasons
from tallylake.sources.feeds import ACCOUNT_COLUMNS, CUSTOMER_COLUMNS, TRADE_COLUMNS, latest_snapshot_date, snapshot_rows

CUSTOMER_KEY, ACCOUNT_KEY, INVESTMENT_KEY = "customer_id", "account_id", "investment_id"


@dataclass
class Checked:
    """A validated snapshot or batch.

    ``raw`` holds the rows read; ``checked`` one row per survivor or null-key
    row with ``copies`` and ``reject_reason``; ``clean`` the standardized
    valid rows; ``rejected`` the quarantined rows with original text.
    """

    raw: DataFrame
    checked: DataFrame
    clean: DataFrame
    rejected: DataFrame


def _snapshot(feed: DataFrame, ingest_date: str | None) -> DataFrame:
    if ingest_date is None:
        ingest_date = latest_snapshot_date(feed)
    return snapshot_rows(feed, ingest_date)


def check_customers(customer_feed: DataFrame, ingest_date: str | None = None) -> Checked:
    """Validate the latest customer snapshot.

    Reasons: ``null_customer_id`` (also unreadable lines), then
    ``invalid_signup_date``.  Clean rows trim name and city, trim and
    lower-case email, title-case segment and type the signup date.
    """
    raw = _snapshot(customer_feed, ingest_date)
    order = CUSTOMER_COLUMNS[1:]

    def rules(df):
        return df, [(strict_date("signup_date").isNull(), "invalid_signup_date")]

    checked = survivors_with_reasons(raw, CUSTOMER_KEY, order, "null_customer_id", rules)
    clean = checked.where(F.col("reject_reason").isNull()).select(
        "customer_id",
        trim_spaces("name").alias("name"),
        lower_trim("email").alias("email"),
        trim_spaces("city").alias("city"),
        title_words("segment").alias("segment"),
        strict_date("signup_date").alias("signup_date"),
        "ingest_date",
    )
    rejected = checked.where(F.col("reject_reason").isNotNull()).select(*CUSTOMER_COLUMNS, "ingest_date", "reject_reason")
    return Checked(raw, checked, clean, rejected)


def check_accounts(account_feed: DataFrame, customers: DataFrame, ingest_date: str | None = None, **join_opts) -> Checked:
    """Validate the latest account snapshot against clean ``customers``.

    Reasons in order: ``null_account_id``, ``null_customer_id``,
    ``invalid_open_date``, ``invalid_balance``, ``orphan_customer``.
    Negative balances are valid.
    """
    raw = _snapshot(account_feed, ingest_date)
    order = ACCOUNT_COLUMNS[1:]

    def rules(df):
        df = flag_missing_key(df, customers, "customer_id", "_orphan", **join_opts)
        return df, [
            (F.col("customer_id").isNull(), "null_customer_id"),
            (strict_date("open_date").isNull(), "invalid_open_date"),
            (decimal_text("balance", 14).isNull(), "invalid_balance"),
            (F.col("_orphan"), "orphan_customer"),
        ]

    checked = survivors_with_reasons(raw, ACCOUNT_KEY, order, "null_account_id", rules)
    clean = checked.where(F.col("reject_reason").isNull()).select(
        "account_id",
        "customer_id",
        title_words("account_type").alias("account_type"),
        strict_date("open_date").alias("open_date"),
        decimal_text("balance", 14).alias("balance"),
        upper_trim("status").alias("status"),
        "ingest_date",
    )
    rejected = checked.where(F.col("reject_reason").isNotNull()).select(*ACCOUNT_COLUMNS, "ingest_date", "reject_reason")
    return Checked(raw, checked, clean, rejected)


def check_investments(trade_feed: DataFrame, customers: DataFrame, ingest_date: str | None = None, **join_opts) -> Checked:
    """Validate the latest trade snapshot against clean ``customers``.

    Reasons in order: ``null_investment_id``, ``null_customer_id``,
    ``invalid_units`` (a whole number above 0 that fits an int),
    ``invalid_price`` (rounds to more than 0.00), ``invalid_trade_date``,
    ``orphan_customer``.  Product names are title-cased, so ``ETF`` gives ``Etf``.
    """
    raw = _snapshot(trade_feed, ingest_date)
    order = TRADE_COLUMNS[1:]

    def rules(df):
        df = flag_missing_key(df, customers, "customer_id", "_orphan", **join_opts)
        units = int_text("units")
        price = decimal_text("price", 12)
        return df, [
            (F.col("customer_id").isNull(), "null_customer_id"),
            (units.isNull() | (units <= 0), "invalid_units"),
            (price.isNull() | (price <= 0), "invalid_price"),
            (strict_date("trade_date").isNull(), "invalid_trade_date"),
            (F.col("_orphan"), "orphan_customer"),
        ]

    checked = survivors_with_reasons(raw, INVESTMENT_KEY, order, "null_investment_id", rules)
    clean = checked.where(F.col("reject_reason").isNull()).select(
        "investment_id",
        "customer_id",
        title_words("product").alias("product"),
        int_text("units").alias("units"),
        decimal_text("price", 12).alias("price"),
        strict_date("trade_date").alias("trade_date"),
        "ingest_date",
    )
    rejected = checked.where(F.col("reject_reason").isNotNull()).select(*TRADE_COLUMNS, "ingest_date", "reject_reason")
    return Checked(raw, checked, clean, rejected)


def dimension_rejects(customers: Checked, accounts: Checked, investments: Checked) -> DataFrame:
    """Every quarantined dimension row: table_name, record_key, ingest_date, reject_reason."""
    parts = [
        ("customers", customers.rejected, CUSTOMER_KEY),
        ("accounts", accounts.rejected, ACCOUNT_KEY),
        ("investments", investments.rejected, INVESTMENT_KEY),
    ]
    out = None
    for name, df, key in parts:
        part = df.select(
            F.lit(name).alias("table_name"), F.col(key).alias("record_key"), "ingest_date", "reject_reason"
        )
        out = part if out is None else out.unionByName(part)
    return out


def customer_snapshot_changes(customer_feed: DataFrame) -> DataFrame:
    """Customers whose city or segment differs between the two latest snapshots.

    Each snapshot is validated and standardized on its own; customers present
    and clean in both are compared null-safely.  This is the change feed a
    slowly changing customer history would be built from.
    """
    dates = [r[0] for r in customer_feed.select("ingest_date").distinct().orderBy(F.desc("ingest_date")).limit(2).collect()]
    if len(dates) < 2:
        schema = ("customer_id string, previous_date string, latest_date string, previous_city string, "
                  "latest_city string, previous_segment string, latest_segment string")
        return customer_feed.sparkSession.createDataFrame([], schema)
    latest, previous = (check_customers(customer_feed, d).clean for d in dates)
    old = previous.select("customer_id", F.col("ingest_date").alias("previous_date"),
                          F.col("city").alias("previous_city"), F.col("segment").alias("previous_segment"))
    new = latest.select("customer_id", F.col("ingest_date").alias("latest_date"),
                        F.col("city").alias("latest_city"), F.col("segment").alias("latest_segment"))
    both = old.join(new, "customer_id")
    changed = ~F.col("previous_city").eqNullSafe(F.col("latest_city")) | ~F.col("previous_segment").eqNullSafe(
        F.col("latest_segment"))
    return both.where(changed).select(
        "customer_id", "previous_date", "latest_date", "previous_city", "latest_city", "previous_segment", "latest_segment"
    )
