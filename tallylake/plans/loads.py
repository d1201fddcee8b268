"""The incremental jobs that write the lake.

Order: ``refresh_dimensions`` -> ``load_transaction_batches`` ->
``build_curated_layer`` (-> ``catalog_tables.register_lake_tables``).

Every job is repeatable.  Data is written before the ledger record that
covers it; the insert-only merge skips rows already stored, so repeating a
batch whose data was written but not recorded stores nothing twice; mart
months and lifetime tables are overwritten, which is idempotent.  The jobs
assume a single writer per lake.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.plans import curated, dimensions, transactions
from tallylake.plans.validation import outcome_counts, reconcile
from tallylake.sources import ledger as ledger_table
from tallylake.sources.feeds import batch_dates, latest_snapshot_date, snapshot_content
from tallylake.sources.lake import (
    MONTHLY_TABLES,
    append_months,
    count_by_month,
    gathered,
    month_list,
    months_side_by_side,
    needs_gathering,
    overwrite_months,
    read_months,
    read_table,
    replace_table,
    schema_of,
    table_exists,
    table_path,
)
from tallylake.sources.swap import finish_swaps, replace_partitions

DIMENSION_FEEDS = ("customers", "accounts", "investments")

RECONCILIATION_SCHEMA = (
    "ingest_date string, rows_read bigint, duplicates bigint, rejected bigint, valid bigint, "
    "new_rows bigint, already_present bigint, ok boolean"
)
DIMENSION_REPORT_SCHEMA = (
    "table_name string, snapshot_date string, rows_read bigint, duplicates bigint, valid bigint, rejected bigint, ok boolean"
)
CURATED_REPORT_SCHEMA = "table_name string, year int, month int, rows bigint"


def run_together(*steps: Callable[[], object]) -> list:
    """Run independent Spark actions from parallel threads so their jobs overlap.

    Results come back in order; the first error is raised after all finish.
    """
    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


class StageOrderError(RuntimeError):
    """A job was started before the stage it depends on."""


class JoinCardinalityError(RuntimeError):
    """Enrichment dropped or repeated stored rows; nothing was written."""


# ----------------------------------------------------------------- dimensions


def refresh_dimensions(
    spark: SparkSession,
    lake: str,
    customer_feed: DataFrame,
    account_feed: DataFrame,
    trade_feed: DataFrame,
    force: bool = False,
    **join_opts,
) -> DataFrame:
    """Replace customers, then accounts and investments, from their latest snapshots.

    Accounts and investments check owners against the customers just written.
    When every feed's latest snapshot is already loaded with the same rows (and
    ``force`` is not set) nothing is rewritten and the recorded reconciliation
    is returned; a corrected snapshot of the same date is loaded again.
    Returns one row per table: snapshot_date, rows_read, duplicates, valid,
    rejected and ok (rows_read = valid + rejected + duplicates).
    """
    feeds = dict(zip(DIMENSION_FEEDS, (customer_feed, account_feed, trade_feed)))
    snapshot = {t: latest_snapshot_date(feed) for t, feed in feeds.items()}
    content = {t: snapshot_content(feed, snapshot[t]) for t, feed in feeds.items()}
    previous = {r["table_name"]: r for r in read_table(spark, lake, "dimension_ledger").collect()}
    loaded = all(
        t in previous and previous[t]["content"] == content[t] and table_exists(spark, lake, t)
        for t in DIMENSION_FEEDS
    )
    if not loaded or force:
        rows = []
        cust = dimensions.check_customers(customer_feed, snapshot["customers"])
        rows.append(_write_dimension(spark, lake, "customers", cust))
        customers = read_table(spark, lake, "customers")
        acct = dimensions.check_accounts(account_feed, customers, snapshot["accounts"], **join_opts)
        inv = dimensions.check_investments(trade_feed, customers, snapshot["investments"], **join_opts)
        rows.append(_write_dimension(spark, lake, "accounts", acct))
        rows.append(_write_dimension(spark, lake, "investments", inv))
        rows = [(*r, content[r[0]]) for r in rows]
        replace_table(spark.createDataFrame(rows, schema_of("dimension_ledger")).coalesce(1), table_path(lake, "dimension_ledger"))
        previous = {r[0]: dict(zip(schema_of("dimension_ledger").names, r)) for r in rows}
    report = [
        (t, previous[t]["snapshot_date"], previous[t]["rows_read"], previous[t]["duplicates"], previous[t]["valid"],
         previous[t]["rejected"],
         previous[t]["rows_read"] == previous[t]["valid"] + previous[t]["rejected"] + previous[t]["duplicates"])
        for t in DIMENSION_FEEDS
    ]
    return spark.createDataFrame(report, DIMENSION_REPORT_SCHEMA)


def _write_dimension(spark: SparkSession, lake: str, table: str, chk: dimensions.Checked) -> tuple:
    checked = chk.checked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = reconcile(chk.raw, checked, ["ingest_date"]).collect()
        replace_table(chk.clean, table_path(lake, table))
        replace_table(chk.rejected, table_path(lake, f"rejected_{table}"))
        valid_written = read_table(spark, lake, table).count()
    finally:
        checked.unpersist()
    s = stats[0] if stats else {"ingest_date": None, "rows_read": 0, "duplicates": 0, "rejected": 0}
    return (table, s["ingest_date"], s["rows_read"], s["duplicates"], valid_written, s["rejected"])


# --------------------------------------------------------------- transactions


@dataclass
class LoadReport:
    """Reconciliation of each batch that one run of the load processed."""

    batches: DataFrame
    run: int


def pending_dates(all_dates: list[str], processed: set[str], until: str | None = None) -> list[str]:
    """Dates not yet processed, oldest first, up to an inclusive ``until``."""
    return sorted(d for d in all_dates if d not in processed and (until is None or d <= until))


def load_transaction_batches(
    spark: SparkSession,
    lake: str,
    txn_feed: DataFrame,
    until: str | None = None,
    replay: bool = False,
    after_step: Callable[[str, str], None] | None = None,
    screen: Callable[[DataFrame], DataFrame] | None = None,
    **join_opts,
) -> LoadReport:
    """Load every pending transaction batch into the month-partitioned transformed table.

    Batches are validated against the clean accounts, their quarantine is
    replaced, and clean rows are merged insert-only: a row is stored unless
    its ``(txn_id, year, month)`` is already stored.  Only the months a batch
    touches are read and appended to.

    Each batch is loaded and recorded before the next one starts, so a stop
    loses at most one batch's work and never more than one batch is held.  A
    batch whose counts don't reconcile stays pending, with its attempt on
    record.  ``replay`` processes recorded batches again and stores nothing new.
    ``after_step(ingest_date, step)`` is called after ``quarantine_written``,
    ``data_written`` and ``ledger_written``, for progress reporting or to stop
    a run deliberately.  ``screen`` is a further step on the checked rows, such as
    a site's own filter; rows that it loses leave their batch pending.
    """
    accounts = clean_account_keys(spark, lake)
    finish_swaps(spark, lake)
    done = ledger_table.recorded(spark, lake, "transactions")
    run = ledger_table.next_run(spark, lake)
    rows = []
    for d in pending_dates(batch_dates(txn_feed), set() if replay else set(done), until):
        batch = txn_feed.where(F.col("ingest_date") == F.lit(d))
        rows.append(load_batch(spark, lake, batch, d, accounts, run, done, after_step, screen, **join_opts))
    return LoadReport(spark.createDataFrame(rows, RECONCILIATION_SCHEMA), run)


def load_batch(
    spark: SparkSession,
    lake: str,
    raw: DataFrame,
    ingest_date: str,
    accounts: DataFrame,
    run: int,
    done: dict[str, dict],
    after_step: Callable[[str, str], None] | None = None,
    screen: Callable[[DataFrame], DataFrame] | None = None,
    **join_opts,
) -> tuple:
    """Load all rows of one batch and record the attempt; returns its reconciliation row."""
    chk = transactions.check_transactions(raw, accounts, **join_opts)
    checked = transactions.typed_or_text(screen(chk.checked) if screen else chk.checked).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clean, rejected = transactions.split_typed(checked)
        stored = read_table(spark, lake, "transactions")
        of_batch = F.col("ingest_date") == F.lit(ingest_date)
        # Independent of one another; the first one to reach a partition checks it for all.
        read, outcome, valid_months, before, _ = run_together(
            raw.count,
            lambda: outcome_counts(checked),
            lambda: month_list(clean),
            lambda: stored.where(of_batch).count(),
            lambda: write_quarantine(spark, lake, rejected, ingest_date),
        )
        _notify(after_step, ingest_date, "quarantine_written")
        touched = read_months(spark, lake, "transactions", valid_months)
        new = transactions.new_rows(clean, touched.select("txn_id", "year", "month"))
        merged = None if new is clean else new.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows = new.count() if merged else outcome["valid"]
            # An append without rows would still leave a file.
            if rows:
                append_months(new, table_path(lake, "transactions"), needs_gathering(spark, rows, len(valid_months)))
        finally:
            if merged:
                merged.unpersist()
        _notify(after_step, ingest_date, "data_written")
    finally:
        checked.unpersist()
    by_month = count_by_month(read_months(spark, lake, "transactions", valid_months).where(of_batch))
    added = sum(by_month.values()) - before
    ok = read == outcome["valid"] + outcome["rejected"] + outcome["duplicates"]
    entry = {"ingest_date": ingest_date, "rows_read": read, **outcome, "new_rows": sum(by_month.values()), "added": added, "ok": ok, "months": sorted(by_month)}
    ledger_table.record(spark, lake, "transactions", run, [entry], done)
    if ok:
        _notify(after_step, ingest_date, "ledger_written")
    return (ingest_date, read, outcome["duplicates"], outcome["rejected"], outcome["valid"], added, outcome["valid"] - added, ok)


def reconciliation(spark: SparkSession, lake: str, attempts: bool = False) -> DataFrame:
    """Reconciliation of every batch, from the ledger; with ``attempts``, of every recorded attempt.

    For a batch, ``new_rows`` counts what it has stored over all its attempts;
    for an attempt, what that one added.
    """
    rows = ledger_table.attempts(spark, lake) if attempts else ledger_table.ledger(spark, lake, "transactions")
    new = F.col("added" if attempts else "new_rows")
    counts = ["rows_read", "duplicates", "rejected", "valid"]
    return rows.select(*(["run"] if attempts else []), "ingest_date", *counts, new.alias("new_rows"), (F.col("valid") - new).alias("already_present"), "ok")


def write_quarantine(spark: SparkSession, lake: str, rejected: DataFrame, ingest_date: str) -> None:
    """Replace one batch's quarantine, also by nothing."""
    replace_table(rejected.drop("ingest_date").hint("rebalance"), f"{table_path(lake, 'rejected_transactions')}/ingest_date={ingest_date}")


def compact_months(spark: SparkSession, lake: str, table: str, months: list[tuple[int, int]]) -> None:
    """Rewrite the given month partitions of a month-partitioned table into right-sized files.

    Weekly loads append a few files to every month their late rows touch;
    compaction folds them together without changing any row, and a stop in
    between loses none.  Run it between loads, not during.
    """
    finish_swaps(spark, lake)
    replace_partitions(spark, lake, table, read_months(spark, lake, table, months), ["year", "month"], months)


def clean_account_keys(spark: SparkSession, lake: str) -> DataFrame:
    """Account ids of the clean accounts table; transactions are checked against them."""
    if not table_exists(spark, lake, "accounts"):
        raise StageOrderError("dimensions must be refreshed before transactions are loaded")
    return read_table(spark, lake, "accounts").select("account_id")


def _notify(hook, d, step):
    if hook is not None:
        hook(d, step)


# -------------------------------------------------------------------- curated


def build_curated_layer(
    spark: SparkSession,
    lake: str,
    until: str | None = None,
    full_refresh: bool = False,
    **join_opts,
) -> DataFrame:
    """Rebuild the fact table and marts for months touched by unbuilt batches.

    A batch is pending when it has stored rows that the curated layer was not
    built from yet, also if more of its files were loaded after its first build
    (up to an inclusive ``until``).  Every month holding stored rows of a pending
    batch is rebuilt from all stored rows of that month.  The portfolio mart also
    follows new trades and customers without a new batch.  ``full_refresh``
    rebuilds every table completely; with ``until`` it still covers later
    batches that were built before.  Returns the rows per curated table and
    month after the run.
    """
    if not table_exists(spark, lake, "customers"):
        raise StageOrderError("dimensions must be refreshed before the curated layer is built")
    finish_swaps(spark, lake)
    loaded = {d: e for d, e in ledger_table.recorded(spark, lake, "transactions").items() if e["months"]}
    built = ledger_table.recorded(spark, lake, "curated")
    current = {d for d, e in built.items() if d in loaded and e["new_rows"] == loaded[d]["new_rows"]}
    if full_refresh:
        pending = sorted(d for d in loaded if until is None or d <= until or d in built)
    else:
        pending = pending_dates(list(loaded), current, until)
    rebuild_months(spark, lake, sorted({m for d in pending for m in loaded[d]["months"]}), full_refresh, **join_opts)
    if pending:
        entries = [{"ingest_date": d, "new_rows": loaded[d]["new_rows"], "months": loaded[d]["months"]} for d in pending]
        ledger_table.record(spark, lake, "curated", ledger_table.next_run(spark, lake), entries, built)
    return curated_counts(spark, lake)


def rebuild_months(spark: SparkSession, lake: str, months: list[tuple[int, int]], only: bool = False, **join_opts) -> None:
    """Rebuild the given months of the fact table and everything that derives from them.

    The enrichment is checked per month before anything is written.  The
    account mart adds up monthly totals, so no other month of the fact table is
    read.  ``only`` removes all other months.
    """
    customers = read_table(spark, lake, "customers")
    marts = []
    if months:
        accounts = read_table(spark, lake, "accounts")
        txn = read_months(spark, lake, "transactions", months)
        fact = curated.build_fact(txn, accounts, customers, **join_opts)
        write = replace_months_fully if only else overwrite_months
        # Counting reads only the join's keys, which takes less than keeping whole rows for the write.
        _check_join(txn, fact)
        # Named before the write, so that copies of the table notice even a run that stops here.
        ledger_table.set_built_from(spark, lake, "fact_transactions", uuid.uuid4().hex)
        # Stored rows lie month by month or in few tasks, and those joined by account are not shuffled again.
        write(fact, table_path(lake, "fact_transactions"), gather=False)
        fact_months = read_months(spark, lake, "fact_transactions", months)

        def account_mart() -> None:
            # Lakes built before these totals were kept get them for all months at once.
            rows = fact_months if table_exists(spark, lake, "account_totals_monthly") else read_table(spark, lake, "fact_transactions")
            write(curated.account_totals_monthly(rows), table_path(lake, "account_totals_monthly"))
            totals = read_table(spark, lake, "account_totals_monthly")
            replace_table(curated.account_summary(totals), table_path(lake, "account_summary"))

        marts += [
            lambda: write(curated.monthly_spend_by_customer(fact_months), table_path(lake, "monthly_spend_by_customer")),
            lambda: write(curated.category_summary_monthly(fact_months), table_path(lake, "category_summary_monthly")),
            account_mart,
        ]
    owners_and_trades = " | ".join(
        r["content"] or "" for r in read_table(spark, lake, "dimension_ledger").where("table_name != 'accounts'").orderBy("table_name").collect()
    )
    if months or ledger_table.built_from(spark, lake).get("portfolio_summary") != owners_and_trades:
        enriched = curated.enrich_investments(read_table(spark, lake, "investments"), customers, **join_opts)
        marts.append(lambda: replace_table(curated.portfolio_summary(enriched), table_path(lake, "portfolio_summary")))
    if marts:
        # The marts read only the fact table just written or the dimensions, so their jobs run side by side.
        with months_side_by_side(spark):
            run_together(*marts)
        ledger_table.set_built_from(spark, lake, "portfolio_summary", owners_and_trades)


def refresh_after_snapshot(spark: SparkSession, lake: str, **join_opts) -> DataFrame:
    """Bring changed customer and account attributes into the months built before.

    The fact table's attributes are compared with the dimensions as they are
    now; every month with a difference is rebuilt, with all marts.  No batch
    needs to be pending, and the ledger stays as it is.  Returns, per month of
    the fact table, ``fact_rows`` and ``changed_rows``, those that had other
    attributes before.
    """
    finish_swaps(spark, lake)
    fact = read_table(spark, lake, "fact_transactions")
    report = curated.changed_attributes(fact, read_table(spark, lake, "accounts"), read_table(spark, lake, "customers"), **join_opts).collect()
    rebuild_months(spark, lake, sorted((r["year"], r["month"]) for r in report if r["changed_rows"]), **join_opts)
    return spark.createDataFrame(report, "year int, month int, fact_rows bigint, changed_rows bigint")


def replace_months_fully(df: DataFrame, path: str, gather: bool = True) -> None:
    """Replace a month-partitioned table as a whole (months that became empty disappear)."""
    with months_side_by_side(df.sparkSession):
        (gathered(df, gather).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("year", "month").parquet(path))


def _check_join(txn: DataFrame, fact: DataFrame) -> None:
    before = count_by_month(txn)
    after = count_by_month(fact)
    bad = {m: (before.get(m, 0), after.get(m, 0)) for m in set(before) | set(after) if before.get(m, 0) != after.get(m, 0)}
    if bad:
        raise JoinCardinalityError(f"enrichment changed row counts per month (stored, fact): {sorted(bad.items())}")


def curated_counts(spark: SparkSession, lake: str) -> DataFrame:
    """Rows per curated table and month (null month for the lifetime tables)."""
    parts = []
    for t in MONTHLY_TABLES[1:]:
        parts.append(read_table(spark, lake, t).groupBy("year", "month").count().select(
            F.lit(t).alias("table_name"), "year", "month", F.col("count").alias("rows")))
    for t in ("account_summary", "portfolio_summary"):
        parts.append(read_table(spark, lake, t).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("table_name"), F.lit(None).cast("int").alias("year"), F.lit(None).cast("int").alias("month"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
