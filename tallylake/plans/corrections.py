"""Transactions kept current: re-sent rows replace earlier ones, whatever their month.

``current_transactions`` holds one row per transaction, the latest version that
any batch delivered, next to the insert-only ``transactions`` table, which keeps
the first one.  A corrected date moves a row to another month.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.operators.joins import is_broadcast, lookup_join
from tallylake.plans import transactions
from tallylake.plans.loads import clean_account_keys, pending_dates, run_together, write_quarantine
from tallylake.plans.reports import month_filter
from tallylake.plans.validation import outcome_counts
from tallylake.session import ensure_checkpoint_dir
from tallylake.sources import ledger as ledger_table
from tallylake.sources.feeds import batch_dates
from tallylake.sources.lake import append_months, gathered, month_list, read_months, read_table, schema_of, table_path
from tallylake.sources.swap import finish_swaps, replace_partitions

TABLE, STAGE = "current_transactions", "corrections"


def settled_versions(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """What becomes of each incoming transaction, given the stored rows of the same ids.

    Returns ``row``, the version to keep: that of the latest batch, with the
    earliest batch that had the transaction as ``first_ingest_date``; and
    ``stored``, the rows held so far.  Each transaction has one incoming and
    usually at most one stored row, so groups stay small.
    """
    columns = schema_of(TABLE).names
    fresh = incoming.withColumn("first_ingest_date", F.col("ingest_date")).select(F.struct(*columns).alias("row"), F.lit(1).alias("new"))
    both = fresh.unionByName(stored.select(F.struct(*columns).alias("row"), F.lit(0).alias("new")))
    versions = both.groupBy("row.txn_id").agg(
        F.max_by("row", F.struct("row.ingest_date", "new")).alias("last"),
        F.min("row.first_ingest_date").alias("first"),
        F.collect_list(F.when(F.col("new") == 0, F.col("row"))).alias("stored"),
    )
    return versions.select(F.col("last").withField("first_ingest_date", F.col("first")).alias("row"), "stored")


def apply_corrections(
    spark: SparkSession,
    lake: str,
    txn_feed: DataFrame,
    until: str | None = None,
    replay: bool = False,
    after_step: Callable[[str, str], None] | None = None,
    **join_opts,
) -> None:
    """Bring every pending batch into the table of current transactions, oldest first.

    A batch is checked and cleaned as in the insert-only load.  Its clean rows
    replace the rows stored under the same ``txn_id``, unless those came from a
    later batch; unknown ids are added; nothing is deleted because a later batch
    lacks it.  Months that gain rows are appended to, months that lose or change
    some are rewritten, and others keep their files.  A batch can be processed
    again at any time, and a run that stopped at any point simply started again.
    ``after_step(ingest_date, step)`` is called after ``rows_added``,
    ``rows_replaced`` and ``ledger_written``.
    """
    accounts = clean_account_keys(spark, lake)
    finish_swaps(spark, lake)
    done, run = ledger_table.recorded(spark, lake, STAGE), ledger_table.next_run(spark, lake)
    for d in pending_dates(batch_dates(txn_feed), set() if replay else set(done), until):
        raw = txn_feed.where(F.col("ingest_date") == F.lit(d))
        checked = transactions.check_transactions(raw, accounts, **join_opts).checked.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            read, outcome, _ = run_together(
                raw.count,
                lambda: outcome_counts(checked),
                lambda: write_quarantine(spark, lake, transactions.rejected_transactions(checked), d),
            )
            months = _store(spark, lake, transactions.clean_transactions(checked), lambda step: after_step and after_step(d, step))
        finally:
            checked.unpersist()
        ok = read == sum(outcome.values())
        ledger_table.record(spark, lake, STAGE, run, [{"ingest_date": d, "rows_read": read, **outcome, "ok": ok, "months": months}], done)
        if after_step:
            after_step(d, "ledger_written")


def _store(spark: SparkSession, lake: str, clean: DataFrame, after_step: Callable[[str], None]) -> list[tuple[int, int]]:
    """Merge one batch's clean rows; returns the months that changed."""
    table = read_table(spark, lake, TABLE)
    if table.isEmpty():
        # A batch has each id once, so without stored rows every row is its own latest version.
        fresh = clean.withColumn("first_ingest_date", F.col("ingest_date")).select(*schema_of(TABLE).names)
        filled = month_list(fresh)
        if filled:
            append_months(fresh, table_path(lake, TABLE))
        after_step("rows_added")
        after_step("rows_replaced")
        return filled
    # Ids and months of the whole table first, which are small to read; whole rows only where an id was found.
    known = month_list(table.select("txn_id", "year", "month").join(clean.select("txn_id"), "txn_id", "left_semi"))
    stored = read_months(spark, lake, TABLE, known).join(clean.select("txn_id"), "txn_id", "left_semi")
    settled = settled_versions(clean, stored).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        gone = settled.select("row", F.explode("stored").alias("old")).where(~F.col("old").eqNullSafe(F.col("row"))).select("old.*")
        put = settled.where(~F.array_contains("stored", F.col("row"))).select("row.*")
        rewritten, filled = month_list(gone), month_list(put)
        appended = [m for m in filled if m not in rewritten]
        if appended:
            append_months(put.where(month_filter(appended)), table_path(lake, TABLE))
        after_step("rows_added")
        keys = ["txn_id", "year", "month"]
        replaced = gone.select(*keys)
        # Few rows change as a rule; the others then stay month by month, as they are stored.
        in_order = is_broadcast(replaced)
        kept = lookup_join(read_months(spark, lake, TABLE, rewritten), replaced, keys, "left_anti").select(*table.columns)
        changed = gathered(put.where(month_filter(rewritten)), in_order)
        replace_partitions(spark, lake, TABLE, kept.unionByName(changed), ["year", "month"], rewritten, gather=not in_order)
        after_step("rows_replaced")
    finally:
        settled.unpersist()
    return sorted({*rewritten, *filled})


def retry_orphans(spark: SparkSession, lake: str) -> DataFrame:
    """Store quarantined transactions whose accounts are known by now.

    Rows set aside as ``orphan_account`` whose account is in the clean accounts
    are cleaned and merged by the usual rule, oldest batch first, and then leave
    the quarantine.  They are stored before they leave it, and a row stored
    already is not stored again, so a stop in between neither loses nor doubles
    any.  The ledger follows, so that the curated layer picks their months up.
    Returns the rows stored by this call.
    """
    accounts = clean_account_keys(spark, lake)
    finish_swaps(spark, lake)
    quarantine = read_table(spark, lake, "rejected_transactions")
    orphan = F.col("reject_reason") == "orphan_account"
    known = quarantine.where(orphan).join(accounts, "account_id", "left_semi")
    dates = batch_dates(known)
    clean = transactions.clean_transactions(known.withColumn("reject_reason", F.lit(None).cast("string")))
    keys = read_months(spark, lake, "transactions", month_list(clean)).select("txn_id", "year", "month")
    ensure_checkpoint_dir(spark)
    # Written to shared storage: the quarantine these rows come from is about to change.
    new = transactions.new_rows(transactions.stored_rows_of(clean), keys).checkpoint()
    if not new.isEmpty():
        append_months(new, table_path(lake, "transactions"))
    if dates:
        quarantine = quarantine.where(F.col("ingest_date").isin(dates))
        left = quarantine.where(~orphan).unionByName(quarantine.where(orphan).join(accounts, "account_id", "left_anti"))
        _record_retry(spark, lake, dates, left)
        replace_partitions(spark, lake, "rejected_transactions", left, ["ingest_date"], [(d,) for d in dates])
    return new


def _record_retry(spark: SparkSession, lake: str, dates: list[str], left: DataFrame) -> None:
    """Record what the batches have stored by now and what is left of their quarantine."""
    done = ledger_table.recorded(spark, lake, "transactions")
    rejected = {r["ingest_date"]: r["count"] for r in left.groupBy("ingest_date").count().collect()}
    stored: dict[str, dict] = {}
    rows = read_table(spark, lake, "transactions").where(F.col("ingest_date").isin(dates))
    for r in rows.groupBy("ingest_date", "year", "month").count().collect():
        stored.setdefault(r["ingest_date"], {})[(r["year"], r["month"])] = r["count"]
    entries = []
    for d in done.keys() & set(dates):
        old, months, n = done[d], stored.get(d, {}), rejected.get(d, 0)
        entries.append({
            "ingest_date": d, "rows_read": old["rows_read"], "duplicates": old["duplicates"], "rejected": n,
            "valid": old["valid"] + old["rejected"] - n, "new_rows": sum(months.values()),
            "added": sum(months.values()) - old["new_rows"], "months": sorted(months),
        })
    ledger_table.record(spark, lake, "transactions", ledger_table.next_run(spark, lake), entries, done)
