"""Data-quality reports, reconciliation and fault injection.

Every report is an aggregate returned as a DataFrame, never printed.  Fault
injection corrupts disjoint slices of clean rows chosen by a hash of the key,
so it scales to any table size and its answer key is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions import hash_bucket, title_words, upper_trim
from tallylake.plans.dimensions import Checked
from tallylake.plans.validation import reconcile


def latest_dimension_snapshot(customer_feed: DataFrame, account_feed: DataFrame, trade_feed: DataFrame) -> DataFrame:
    """Per dimension feed: its greatest ingest_date and the raw rows of that snapshot."""
    out = None
    for name, feed in (("customer_feed", customer_feed), ("account_feed", account_feed), ("trade_feed", trade_feed)):
        per_date = feed.groupBy("ingest_date").agg(F.count(F.lit(1)).alias("rows"))
        # One row per snapshot date: a small aggregate.
        latest = per_date.agg(F.max_by("rows", "ingest_date").alias("rows"), F.max("ingest_date").alias("ingest_date"))
        part = latest.select(F.lit(name).alias("feed"), "ingest_date", F.col("rows").cast("bigint").alias("rows"))
        out = part if out is None else out.unionByName(part)
    return out


def reject_reason_counts(txn_rejected: DataFrame, dimension_rejects: DataFrame) -> DataFrame:
    """Quarantined rows per table, batch or snapshot, and reason."""
    txn = txn_rejected.select(F.lit("transactions").alias("table_name"), "ingest_date", "reject_reason")
    both = txn.unionByName(dimension_rejects.select("table_name", "ingest_date", "reject_reason"))
    return both.groupBy("table_name", "ingest_date", "reject_reason").agg(F.count(F.lit(1)).alias("rows"))


def repaired_category_count(txn_feed: DataFrame, checked: DataFrame) -> DataFrame:
    """Per batch: valid rows and how many had category or type text changed by cleaning."""
    valid = checked.where(F.col("reject_reason").isNull())
    cat, typ = title_words("category"), upper_trim("txn_type")
    per_batch = valid.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("valid_rows"),
        F.count_if(cat.isNotNull() & (cat != F.col("category"))).alias("repaired_categories"),
        F.count_if(typ.isNotNull() & (typ != F.col("txn_type"))).alias("repaired_types"),
    )
    batches = txn_feed.select("ingest_date").distinct()
    out = batches.join(per_batch, "ingest_date", "left")
    return out.select(
        "ingest_date", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("valid_rows", "repaired_categories", "repaired_types")]
    )


def batch_reconciliation(txn: Checked, stored: DataFrame) -> DataFrame:
    """Per batch: rows read, duplicates, rejected, valid, rows stored by the batch, already present, ok."""
    base = reconcile(txn.raw, txn.checked, ["ingest_date"])
    stored_by_batch = stored.groupBy("ingest_date").agg(F.count(F.lit(1)).alias("new_rows"))
    out = base.join(stored_by_batch, "ingest_date", "left").withColumn("new_rows", F.coalesce("new_rows", F.lit(0)).cast("bigint"))
    return out.select(
        "ingest_date", "rows_read", "duplicates", "rejected", "valid", "new_rows",
        (F.col("valid") - F.col("new_rows")).alias("already_present"),
        (F.col("rows_read") == F.col("valid") + F.col("rejected") + F.col("duplicates")).alias("ok"),
    )


def batch_month_impact(clean: DataFrame, stored: DataFrame) -> DataFrame:
    """Per batch and business month: valid rows, rows stored and rows already present."""
    valid = clean.groupBy("ingest_date", "year", "month").agg(F.count(F.lit(1)).alias("valid_rows"))
    new = stored.groupBy("ingest_date", "year", "month").agg(F.count(F.lit(1)).alias("new_rows"))
    out = valid.join(new, ["ingest_date", "year", "month"], "left").withColumn(
        "new_rows", F.coalesce("new_rows", F.lit(0)).cast("bigint")
    )
    return out.select(
        "ingest_date", "year", "month", "valid_rows", "new_rows", (F.col("valid_rows") - F.col("new_rows")).alias("already_present")
    )


def merge_late_arrivals(stored: DataFrame) -> DataFrame:
    """Stored rows whose batch is later than the first batch that stored rows in their month."""
    first = stored.groupBy("year", "month").agg(F.min("ingest_date").alias("_first"))
    # One row per business month: bounded by the calendar span of the data.
    late = stored.join(F.broadcast(first), ["year", "month"]).where(F.col("ingest_date") > F.col("_first"))
    return late.select("txn_id", "ingest_date", "txn_date", "amount", "year", "month")


def duplicate_txn_ids_across_months(stored: DataFrame) -> DataFrame:
    """Transaction ids stored more than once (in different months)."""
    agg = stored.groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min("txn_date").alias("first_date"), F.max("txn_date").alias("last_date")
    )
    return agg.where(F.col("copies") > 1)


def check_join_cardinality(stored: DataFrame, fact: DataFrame) -> DataFrame:
    """Per month: stored rows against fact rows; ok when equal."""
    a = stored.groupBy("year", "month").agg(F.count(F.lit(1)).alias("transformed_rows"))
    b = fact.groupBy("year", "month").agg(F.count(F.lit(1)).alias("fact_rows"))
    out = a.join(b, ["year", "month"], "full")
    return out.select(
        "year", "month",
        F.coalesce("transformed_rows", F.lit(0)).cast("bigint").alias("transformed_rows"),
        F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
    ).withColumn("ok", F.col("transformed_rows") == F.col("fact_rows"))


def rejects_by_source_file(txn_feed: DataFrame, txn_rejected: DataFrame) -> DataFrame:
    """Quarantined transaction rows per batch, extract file and reason, with the file's row count."""
    per_file = txn_feed.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_in_file"))
    rejected = txn_rejected.groupBy("ingest_date", "source_file", "reject_reason").agg(
        F.count(F.lit(1)).alias("rejected")
    )
    return rejected.join(per_file, "source_file", "left").select(
        "ingest_date", "source_file", "reject_reason", "rejected", F.coalesce("rows_in_file", F.lit(0)).cast("bigint").alias("rows_in_file")
    )


# ------------------------------------------------------------- fault injection

# Hash buckets (out of 1000) that receive each fault, as half-open ranges.
FAULT_BUCKETS = [
    ("null_amount", 0, 8),
    ("bad_date", 8, 16),
    ("negative_amount", 16, 22),
    ("orphan_account", 22, 28),
    ("messy_category", 28, 38),
    ("duplicate", 38, 48),
]
INJECTED_COLUMNS = ["txn_id", "account_id", "txn_date", "amount", "txn_type", "category", "merchant", "fault"]


def inject_faults(stored: DataFrame) -> DataFrame:
    """Corrupt disjoint hash slices of clean stored rows, labelling each row's fault.

    Base: one row per ``txn_id`` (its earliest ``txn_date``), as text.
    Buckets are ``first 8 hex digits of md5(txn_id) mod 1000``.
    """
    payload = ["txn_date", "account_id", "amount", "txn_type", "category", "merchant"]
    base = stored.groupBy("txn_id").agg(F.min(F.struct(*payload)).alias("_r")).select(
        "txn_id", *[F.col(f"_r.{c}").alias(c) for c in payload]
    )
    b = hash_bucket("txn_id", 1000)
    text = base.select(
        "txn_id", "account_id", F.date_format("txn_date", "yyyy-MM-dd").alias("txn_date"),
        F.col("amount").cast("string").alias("amount"), "txn_type", "category", "merchant", b.alias("_b"),
    )

    def in_bucket(name):
        lo, hi = next((lo, hi) for n, lo, hi in FAULT_BUCKETS if n == name)
        return (F.col("_b") >= lo) & (F.col("_b") < hi)

    messy = in_bucket("messy_category") & F.col("category").isNotNull()
    faulted = text.select(
        "txn_id",
        F.when(in_bucket("orphan_account"), F.concat(F.lit("X"), F.col("account_id"))).otherwise(F.col("account_id")).alias("account_id"),
        F.when(in_bucket("bad_date"), F.date_format(F.to_date("txn_date"), "dd/MM/yyyy")).otherwise(F.col("txn_date")).alias("txn_date"),
        F.when(in_bucket("null_amount"), F.lit(None).cast("string"))
        .when(in_bucket("negative_amount"), F.concat(F.lit("-"), F.col("amount")))
        .otherwise(F.col("amount")).alias("amount"),
        "txn_type",
        F.when(messy, F.upper("category")).otherwise(F.col("category")).alias("category"),
        "merchant",
        F.when(in_bucket("null_amount"), "null_amount")
        .when(in_bucket("bad_date"), "bad_date")
        .when(in_bucket("negative_amount"), "negative_amount")
        .when(in_bucket("orphan_account"), "orphan_account")
        .when(messy, "messy_category")
        .alias("fault"),
        "_b",
    )
    copies = faulted.where(in_bucket("duplicate")).withColumn("fault", F.lit("duplicate"))
    return faulted.unionByName(copies).select(*INJECTED_COLUMNS)


def audit_fault_detection(injected: DataFrame, checked: Checked) -> DataFrame:
    """Injected against detected counts per fault; ok when equal.

    ``checked`` is the validation of the injected rows (without their labels)
    as one batch.
    """
    spark = injected.sparkSession
    inj = injected.where(F.col("fault").isNotNull()).groupBy("fault").agg(F.count(F.lit(1)).alias("injected"))
    reasons = {
        "null_or_invalid_amount": "null_amount",
        "invalid_date": "bad_date",
        "non_positive_amount": "negative_amount",
        "orphan_account": "orphan_account",
    }
    rej = checked.checked.where(F.col("reject_reason").isin(list(reasons))).select(
        F.coalesce(*[F.when(F.col("reject_reason") == r, F.lit(f)) for r, f in reasons.items()]).alias("fault")
    )
    valid = checked.checked.where(F.col("reject_reason").isNull())
    cat = title_words("category")
    messy = valid.where(cat.isNotNull() & (cat != F.col("category"))).select(F.lit("messy_category").alias("fault"))
    detected = rej.unionByName(messy).groupBy("fault").agg(F.count(F.lit(1)).alias("detected"))
    dups = checked.checked.agg(F.sum(F.col("copies") - 1).cast("bigint").alias("detected")).select(
        F.lit("duplicate").alias("fault"), "detected"
    )
    detected = detected.unionByName(dups)
    names = spark.createDataFrame([(n,) for n, _, _ in FAULT_BUCKETS], "fault string")
    out = names.join(inj, "fault", "left").join(detected, "fault", "left")
    out = out.select(
        "fault",
        F.coalesce("injected", F.lit(0)).cast("bigint").alias("injected"),
        F.coalesce("detected", F.lit(0)).cast("bigint").alias("detected"),
    )
    return out.withColumn("ok", F.col("injected") == F.col("detected"))
