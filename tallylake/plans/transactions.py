"""Transaction batches: validation, cleaning and the insert-only month merge.

A batch is every row of one ``ingest_date``.  Within a batch, rows sharing a
``txn_id`` collapse to one survivor, and each survivor gets the first rule it
fails: ``null_or_invalid_amount``, ``non_positive_amount``, ``invalid_date``,
``orphan_account`` (checked against the clean accounts).  Rows with a null
``txn_id`` are quarantined as ``null_txn_id``.  Valid survivors are typed and
standardized, then merged insert-only: a row is stored unless its ``txn_id``
is already stored in the same year and month, so stored rows never change and
late rows join their own business month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions import decimal_text, strict_date, title_words, trim_spaces, upper_trim
from tallylake.operators.joins import DEFAULT_BROADCAST_HASHES, DEFAULT_BROADCAST_ROWS, fits_broadcast, flag_missing_key, lookup_join
from tallylake.plans.dimensions import Checked
from tallylake.plans.validation import survivors_with_reasons
from tallylake.session import ensure_checkpoint_dir
from tallylake.sources.feeds import TXN_COLUMNS

TXN_KEY = "txn_id"
# Survivor order among rows sharing a txn_id within one batch.
SURVIVOR_ORDER = TXN_COLUMNS[1:] + ["source_file"]

STORED_COLUMNS = [
    "txn_id", "account_id", "txn_date", "amount", "txn_type", "category", "merchant", "ingest_date", "year", "month",
]
QUARANTINE_COLUMNS = TXN_COLUMNS + ["ingest_date", "source_file", "reject_reason"]


def amount_value(c="amount"):
    """The amount as decimal(12,2), rounded half up, or null when invalid."""
    return decimal_text(c, 12)


def check_transactions(txn_rows: DataFrame, accounts: DataFrame, **join_opts) -> Checked:
    """Validate transaction rows of any number of batches, each batch on its own.

    ``accounts`` are the clean accounts; only their ``account_id`` is used.
    """
    def rules(df):
        df = flag_missing_key(df, accounts, "account_id", "_orphan", **join_opts)
        df = df.withColumns({"_amount": amount_value(), "_date": strict_date("txn_date")})
        return df, [
            (F.col("_amount").isNull(), "null_or_invalid_amount"),
            (F.col("_amount") <= 0, "non_positive_amount"),
            (F.col("_date").isNull(), "invalid_date"),
            (F.col("_orphan"), "orphan_account"),
        ]

    checked = survivors_with_reasons(txn_rows, TXN_KEY, SURVIVOR_ORDER, "null_txn_id", rules)
    return Checked(txn_rows, checked, clean_transactions(checked), rejected_transactions(checked))


def rejected_transactions(checked: DataFrame) -> DataFrame:
    """Rows with a reason, with their original text and source file."""
    return checked.where(F.col("reject_reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def clean_transactions(checked: DataFrame) -> DataFrame:
    """Typed, standardized valid survivors, with year and month of the business date."""
    return _with_months(checked.where(F.col("reject_reason").isNull()).select(*(c.alias(n) for n, c in _clean_values().items())))


def _clean_values() -> dict[str, Column]:
    return {
        "txn_id": F.col("txn_id"),
        "account_id": F.col("account_id"),
        "txn_date": strict_date("txn_date"),
        "amount": amount_value(),
        "txn_type": upper_trim("txn_type"),
        "category": title_words("category"),
        "merchant": trim_spaces("merchant"),
        "ingest_date": F.col("ingest_date"),
    }


def _with_months(clean: DataFrame) -> DataFrame:
    return clean.select("*", F.year("txn_date").cast("int").alias("year"), F.month("txn_date").cast("int").alias("month"))


def typed_or_text(checked: DataFrame) -> DataFrame:
    """Checked rows as they are kept while their batch loads: valid ones typed, rejected ones as text.

    Every value is parsed once, and typed values take less memory than their
    text.  ``split_typed`` gives the clean and the rejected rows back.
    """
    valid = F.col("reject_reason").isNull()
    return checked.select(
        "copies", "reject_reason",
        *(F.when(valid, c).alias(n) for n, c in _clean_values().items()),
        # One value, as it is null in nearly all rows.
        F.when(~valid, F.struct(*QUARANTINE_COLUMNS[:-1])).alias("text"),
    )


def split_typed(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The frames of ``clean_transactions`` and ``rejected_transactions`` from rows of ``typed_or_text``."""
    valid = F.col("reject_reason").isNull()
    return _with_months(rows.where(valid).select(*_clean_values())), rows.where(~valid).select("text.*", "reject_reason")


def stored_rows_of(clean: DataFrame) -> DataFrame:
    """The rows the insert-only merge stores when batches load oldest first.

    A batch holds at most one clean row per ``txn_id``, so after every batch
    has loaded, each ``(txn_id, year, month)`` keeps the row of the earliest
    batch that sent it.  Computed in one aggregation with partial
    aggregation before the shuffle, without replaying the batches.
    """
    payload = [c for c in STORED_COLUMNS if c not in ("txn_id", "year", "month", "ingest_date")]
    first = F.min(F.struct("ingest_date", *payload)).alias("_first")
    grouped = clean.groupBy("txn_id", "year", "month").agg(first)
    return grouped.select(
        "txn_id", *[F.col(f"_first.{c}").alias(c) for c in payload], F.col("_first.ingest_date").alias("ingest_date"),
        "year", "month",
    ).select(*STORED_COLUMNS)


def new_rows(clean: DataFrame, stored_keys: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_hashes: int = DEFAULT_BROADCAST_HASHES) -> DataFrame:
    """Clean rows whose ``(txn_id, year, month)`` is not stored yet.

    Both sides are unique on these columns.  The stored keys are first cut down
    to those the incoming rows repeat, and only these few meet the incoming rows.
    Up to ``max_rows`` incoming keys are broadcast, and up to ``max_hashes`` as
    hashes, so that as a rule neither the incoming rows nor the stored keys are
    shuffled.  Of larger batches only the keys are, if few of their rows are new.
    With nothing stored, ``clean`` itself is returned.
    """
    keys = ["txn_id", "year", "month"]
    if stored_keys.isEmpty():
        return clean
    stored_keys, incoming = stored_keys.select(*keys), clean.select(*keys)
    if fits_broadcast(incoming, max_rows):
        # What repeats the incoming keys is no larger than they are.
        repeated = stored_keys.join(F.broadcast(incoming), keys, "left_semi")
        return clean.join(F.broadcast(repeated), keys, "left_anti").select(*clean.columns)
    hashes = incoming.select(F.xxhash64(*keys).alias("_hash"))
    if fits_broadcast(hashes, max_hashes):
        ensure_checkpoint_dir(clean.sparkSession)
        # Keys that only share their hash are told apart by the second join.
        repeated = stored_keys.join(F.broadcast(hashes), F.xxhash64(*keys) == F.col("_hash"), "left_semi").checkpoint()
        return lookup_join(clean, repeated, keys, "left_anti", max_rows).select(*clean.columns)
    fresh = lookup_join(incoming, stored_keys, keys, "left_anti", max_rows)
    if fits_broadcast(fresh, max_rows):
        return clean.join(F.broadcast(fresh), keys, "left_semi").select(*clean.columns)
    return lookup_join(clean, stored_keys, keys, "left_anti", max_rows).select(*clean.columns)


def affected_months(clean: DataFrame) -> DataFrame:
    """Distinct (ingest_date, year, month) touched by each batch's clean rows."""
    return clean.select("ingest_date", "year", "month").distinct()
