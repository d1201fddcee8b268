"""Every job and report as a function of ``(spark, folder)``.

``folder`` holds the landed feed tables ``txn_feed``, ``account_feed``,
``customer_feed`` and ``trade_feed`` (``<folder>/<feed>.parquet``).

- Jobs whose subject is the writing itself (loads, reruns, restarts, the
  curated build, the catalog, the streams) run against a new lake in the
  session's shared checkpoint folder.
- The curated tables and the reports read one lake built per session and
  folder, as reports read the curated tables in production.
- Validation, cleaning and batch-level checks derive their answer lazily
  from the feeds (``FeedLayers``), without writing anything.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallylake.operators.compare import multiset_differences, table_differences
from tallylake.plans import accounts_and_customers, changes, corrections, curated, extract_profile
from tallylake.plans import dimensions, history, quality, reports, snapshots, transactions
from tallylake.plans import catalog_tables, loads
from tallylake.plans.lake_build import build_lake
from tallylake.plans.layers import FeedLayers
from tallylake.sources import ledger as ledger_table
from tallylake.sources.feeds import batch_dates, read_feed
from tallylake.sources.lake import CURATED_TABLES, months_side_by_side, overwrite_months, read_months, read_table, table_path
from tallylake.session import ensure_checkpoint_dir, scratch_path

_shared_lakes: dict[tuple[str, str], tuple[str, str]] = {}


def _layers(spark: SparkSession, folder: str) -> FeedLayers:
    return FeedLayers.from_folder(spark, folder)


def _database_for(lake: str) -> str:
    return "lake_" + lake.rstrip("/").rsplit("-", 1)[-1]


def new_lake(spark: SparkSession, purpose: str) -> str:
    ensure_checkpoint_dir(spark)
    return scratch_path(spark, purpose)


def shared_lake(spark: SparkSession, folder: str) -> tuple[str, str]:
    """A lake fully built from ``folder``, once per session; returns (path, database)."""
    key = (spark.sparkContext.applicationId, folder)
    if key not in _shared_lakes:
        L = _layers(spark, folder)
        lake = new_lake(spark, "lake")
        db = _database_for(lake)
        build_lake(spark, lake, L.txn_feed, L.account_feed, L.customer_feed, L.trade_feed, database=db)
        _shared_lakes[key] = (lake, db)
    return _shared_lakes[key]


def lake_table(spark: SparkSession, folder: str, table: str):
    """A table of the session's lake built from ``folder``."""
    lake, _ = shared_lake(spark, folder)
    return read_table(spark, lake, table)


MONTHLY_SPEND_COLUMNS = ["year", "month", "customer_id", "segment", "txn_count", "total_debit", "total_credit", "net_flow"]
CATEGORY_COLUMNS = ["year", "month", "category", "txn_count", "total_amount", "avg_amount", "max_amount"]


def _fact(spark, folder):
    return lake_table(spark, folder, "fact_transactions")


def _monthly(spark, folder):
    return lake_table(spark, folder, "monthly_spend_by_customer").select(*MONTHLY_SPEND_COLUMNS)


def _category(spark, folder):
    return lake_table(spark, folder, "category_summary_monthly").select(*CATEGORY_COLUMNS)


# ------------------------------------------------------------ validation

def validate_transactions(spark, folder):
    return _layers(spark, folder).transactions_checked.rejected


def clean_transactions(spark, folder):
    return _layers(spark, folder).clean_transactions


def clean_customers(spark, folder):
    return _layers(spark, folder).customers


def clean_accounts(spark, folder):
    return _layers(spark, folder).accounts


def clean_investments(spark, folder):
    return _layers(spark, folder).investments


def dimension_rejects(spark, folder):
    L = _layers(spark, folder)
    return dimensions.dimension_rejects(L.customers_checked, L.accounts_checked, L.investments_checked)


def latest_dimension_snapshot(spark, folder):
    L = _layers(spark, folder)
    return quality.latest_dimension_snapshot(L.customer_feed, L.account_feed, L.trade_feed)


def reject_reason_counts(spark, folder):
    L = _layers(spark, folder)
    dims = dimensions.dimension_rejects(L.customers_checked, L.accounts_checked, L.investments_checked)
    return quality.reject_reason_counts(L.transactions_checked.rejected, dims)


def repaired_category_count(spark, folder):
    L = _layers(spark, folder)
    return quality.repaired_category_count(L.txn_feed, L.transactions_checked.checked)


def batch_reconciliation(spark, folder):
    L = _layers(spark, folder)
    return quality.batch_reconciliation(L.transactions_checked, L.stored)


def rejects_by_source_file(spark, folder):
    L = _layers(spark, folder)
    return quality.rejects_by_source_file(L.txn_feed, L.transactions_checked.rejected)


# --------------------------------------------------------------- loading

def load_transaction_batches_job(spark, folder):
    """Load every batch into a new lake and return the stored rows."""
    L = _layers(spark, folder)
    lake = new_lake(spark, "load")
    loads.refresh_dimensions(spark, lake, L.customer_feed, L.account_feed, L.trade_feed)
    loads.load_transaction_batches(spark, lake, L.txn_feed)
    return read_table(spark, lake, "transactions")


class StopRequested(Exception):
    """Raised to stop a load deliberately at a chosen step."""


def resume_transaction_load(spark, folder, stop_batch: int = 1, stop_step: str = "data_written"):
    """Stop the load after a batch's data but before its ledger record, then restart it.

    Returns the stored rows after the restart completes.
    """
    L = _layers(spark, folder)
    lake = new_lake(spark, "resume")
    loads.refresh_dimensions(spark, lake, L.customer_feed, L.account_feed, L.trade_feed)
    dates = batch_dates(L.txn_feed)
    target = dates[min(stop_batch, len(dates) - 1)] if dates else None

    def stop(d, step):
        if d == target and step == stop_step:
            raise StopRequested(f"stopped at {d} after {step}")

    try:
        loads.load_transaction_batches(spark, lake, L.txn_feed, after_step=stop)
    except StopRequested:
        pass
    loads.load_transaction_batches(spark, lake, L.txn_feed)
    return read_table(spark, lake, "transactions")


def replay_transaction_batches(spark, folder):
    """Load every batch, then process all of them again; returns the second pass's reconciliation."""
    L = _layers(spark, folder)
    lake = new_lake(spark, "replay")
    loads.refresh_dimensions(spark, lake, L.customer_feed, L.account_feed, L.trade_feed)
    loads.load_transaction_batches(spark, lake, L.txn_feed)
    again = loads.load_transaction_batches(spark, lake, L.txn_feed, replay=True)
    return again.batches.drop("ok")


def apply_transaction_corrections(spark, folder):
    """Apply every batch's corrections from an empty lake on; returns one row per transaction."""
    L = _layers(spark, folder)
    lake = new_lake(spark, "corrections")
    loads.refresh_dimensions(spark, lake, L.customer_feed, L.account_feed, L.trade_feed)
    corrections.apply_corrections(spark, lake, L.txn_feed)
    return read_table(spark, lake, corrections.TABLE).select(*transactions.STORED_COLUMNS, "first_ingest_date")


def retry_orphan_transactions(spark, folder, late: str = "2026-07-31"):
    """Load all batches before the account snapshot of ``late`` has come, then retry once it has."""
    L = _layers(spark, folder)
    lake = new_lake(spark, "retry")
    early = [feed.where(F.col("ingest_date") < late) for feed in (L.customer_feed, L.account_feed, L.trade_feed)]
    loads.refresh_dimensions(spark, lake, *early)
    loads.load_transaction_batches(spark, lake, L.txn_feed)
    loads.refresh_dimensions(spark, lake, L.customer_feed, L.account_feed, L.trade_feed)
    return corrections.retry_orphans(spark, lake).select(*transactions.STORED_COLUMNS)


def customer_history(spark, folder):
    """Merge every customer snapshot into a new history; returns all versions."""
    lake = new_lake(spark, "history")
    history.update_customer_history(spark, lake, read_feed(spark, folder, "customer_feed"))
    return history.customer_history(spark, lake)


def refresh_dimensions_job(spark, folder):
    L = _layers(spark, folder)
    lake = new_lake(spark, "dims")
    return loads.refresh_dimensions(spark, lake, L.customer_feed, L.account_feed, L.trade_feed)


def build_curated_layer_job(spark, folder):
    L = _layers(spark, folder)
    lake = new_lake(spark, "curated")
    loads.refresh_dimensions(spark, lake, L.customer_feed, L.account_feed, L.trade_feed)
    loads.load_transaction_batches(spark, lake, L.txn_feed)
    return loads.build_curated_layer(spark, lake)


def curated_refresh_with_cutoff(spark, folder, until: str = "2026-07-01"):
    """Curated build with a batch cutoff, then without: fact rows per run and month."""
    L = _layers(spark, folder)
    lake = new_lake(spark, "cutoff")
    loads.refresh_dimensions(spark, lake, L.customer_feed, L.account_feed, L.trade_feed)
    loads.load_transaction_batches(spark, lake, L.txn_feed)
    runs = []
    for run, cut in ((1, until), (2, None)):
        loads.build_curated_layer(spark, lake, until=cut)
        per_month = read_table(spark, lake, "fact_transactions").groupBy("year", "month").agg(
            F.count(F.lit(1)).alias("fact_rows")
        )
        runs.append(spark.createDataFrame(
            [tuple(r) for r in per_month.collect()], "year int, month int, fact_rows bigint"
        ).select(F.lit(run).alias("run"), "year", "month", "fact_rows"))
    return runs[0].unionByName(runs[1])


def register_lake_tables_job(spark, folder):
    L = _layers(spark, folder)
    lake = new_lake(spark, "catalog")
    loads.refresh_dimensions(spark, lake, L.customer_feed, L.account_feed, L.trade_feed)
    loads.load_transaction_batches(spark, lake, L.txn_feed)
    loads.build_curated_layer(spark, lake)
    db = _database_for(lake)
    catalog_tables.register_lake_tables(spark, lake, db)
    return catalog_tables.register_lake_tables(spark, lake, db)


def lake_build_entry(spark, folder, until: str | None = None):
    L = _layers(spark, folder)
    lake = new_lake(spark, "entry")
    return build_lake(spark, lake, L.txn_feed, L.account_feed, L.customer_feed, L.trade_feed, until=until,
                      database=_database_for(lake))


def pending_batches(spark, folder, processed: tuple[str, ...] = (), until: str | None = None):
    feed = read_feed(spark, folder, "txn_feed")
    dates = feed.select("ingest_date").distinct().where(~F.col("ingest_date").isin(list(processed)))
    if until is not None:
        dates = dates.where(F.col("ingest_date") <= F.lit(until))
    return dates.orderBy("ingest_date")


def affected_months(spark, folder):
    return transactions.affected_months(_layers(spark, folder).clean_transactions)


def batch_month_impact(spark, folder):
    L = _layers(spark, folder)
    return quality.batch_month_impact(L.clean_transactions, L.stored)


def merge_late_arrivals(spark, folder):
    return quality.merge_late_arrivals(lake_table(spark, folder, "transactions"))


def duplicate_txn_ids_across_months(spark, folder):
    return quality.duplicate_txn_ids_across_months(lake_table(spark, folder, "transactions"))


def check_join_cardinality(spark, folder):
    return quality.check_join_cardinality(lake_table(spark, folder, "transactions"), _fact(spark, folder))


def read_month_partitions(spark, folder, months: tuple[tuple[int, int], ...] = ((2025, 12), (2026, 1), (2026, 7))):
    lake, _ = shared_lake(spark, folder)
    return read_months(spark, lake, "transactions", list(months))


def batch_ledger(spark, folder):
    L = _layers(spark, folder)
    lake = new_lake(spark, "ledger")
    loads.refresh_dimensions(spark, lake, L.customer_feed, L.account_feed, L.trade_feed)
    loads.load_transaction_batches(spark, lake, L.txn_feed)
    loads.build_curated_layer(spark, lake)
    rows = ledger_table.ledger(spark, lake).where(F.col("stage").isin("transactions", "curated"))
    return spark.createDataFrame(
        [(r["stage"], r["ingest_date"], r["rows_read"], r["new_rows"] if r["stage"] == "transactions" else None) for r in rows.collect()],
        "stage string, ingest_date string, rows_read bigint, new_rows bigint",
    )


def incremental_equals_full_build(spark, folder):
    """Lake A builds the curated layer after every batch, lake B once after all; compare tables.

    The lakes share nothing but the feeds, so they are built side by side.
    """
    L = _layers(spark, folder)
    lake_a, lake_b = new_lake(spark, "inc-a"), new_lake(spark, "inc-b")

    def build(lake: str, dates: list[str | None]) -> None:
        loads.refresh_dimensions(spark, lake, L.customer_feed, L.account_feed, L.trade_feed)
        for d in dates:
            loads.load_transaction_batches(spark, lake, L.txn_feed, until=d)
            loads.build_curated_layer(spark, lake)

    with months_side_by_side(spark):
        loads.run_together(lambda: build(lake_a, batch_dates(L.txn_feed)), lambda: build(lake_b, [None]))
    rows = []
    for t in CURATED_TABLES:
        a, b = read_table(spark, lake_a, t), read_table(spark, lake_b, t)
        d = table_differences(a, b, [c for c in ("year", "month") if c in a.columns]).first()
        rows.append((t, d["left_rows"], d["right_rows"], d["differences"], d["differences"] == 0))
    return spark.createDataFrame(rows, "table_name string, rows_a bigint, rows_b bigint, differences bigint, ok boolean")


def layout_equivalence(spark, folder):
    """Partitioned fact table against its flat copy, and each period report in both forms."""
    lake, db = shared_lake(spark, folder)
    fact = spark.table(f"`{db}`.`fact_transactions`")
    flat = spark.table(f"`{db}`.`fact_transactions_flat`")
    checks = [("fact_rows", fact, flat.select(*fact.columns))]
    for name, fn in (
        ("period_spend_by_category", reports.period_spend_by_category),
        ("period_top_customers", reports.period_top_customers),
        ("period_segment_volume", reports.period_segment_volume),
    ):
        checks.append((name, fn(flat, by_partition=False), fn(fact, by_partition=True)))
    rows = []
    for name, left, right in checks:
        d = (table_differences(left, right, ["year", "month"]) if left is fact else multiset_differences(left, right)).first()
        rows.append((name, d["left_rows"], d["right_rows"], d["differences"], d["differences"] == 0))
    return spark.createDataFrame(rows, "check_name string, left_rows bigint, right_rows bigint, differences bigint, ok boolean")


def inject_faults(spark, folder):
    return quality.inject_faults(_layers(spark, folder).stored)


def audit_fault_detection(spark, folder):
    L = _layers(spark, folder)
    injected = quality.inject_faults(L.stored)
    as_batch = injected.drop("fault").withColumn("ingest_date", F.lit("fault-audit")).withColumn(
        "source_file", F.lit("injected")
    )
    checked = transactions.check_transactions(as_batch, L.accounts)
    return quality.audit_fault_detection(injected, checked)


# --------------------------------------------------------------- curated

def build_fact(spark, folder):
    return _fact(spark, folder)


def monthly_spend_by_customer(spark, folder):
    return _monthly(spark, folder)


def category_summary_monthly(spark, folder):
    return _category(spark, folder)


def account_summary(spark, folder):
    return lake_table(spark, folder, "account_summary")


def portfolio_summary(spark, folder):
    return lake_table(spark, folder, "portfolio_summary")


def enrich_investments(spark, folder):
    return _layers(spark, folder).enriched_investments


def customer_lifetime_spend(spark, folder):
    return curated.customer_lifetime_spend(_monthly(spark, folder))


# --------------------------------------------------------------- reports

def monthly_volume(spark, folder):
    return reports.monthly_volume(_fact(spark, folder))


def mom_growth(spark, folder):
    return reports.mom_growth(_fact(spark, folder))


def top_customers(spark, folder):
    return reports.top_customers(_monthly(spark, folder))


def category_share(spark, folder):
    return reports.category_share(_category(spark, folder))


def account_type_cashflow(spark, folder):
    return reports.account_type_cashflow(lake_table(spark, folder, "account_summary"))


def segment_profile(spark, folder):
    return reports.segment_profile(_monthly(spark, folder))


def portfolio_by_segment(spark, folder):
    return reports.portfolio_by_segment(lake_table(spark, folder, "portfolio_summary"))


def outlier_transactions(spark, folder, year: int = 2026):
    return reports.outlier_transactions(_fact(spark, folder), year=year)


def spend_concentration(spark, folder):
    return reports.spend_concentration(_monthly(spark, folder))


def approx_spend_deciles(spark, folder):
    return reports.approx_spend_deciles(_monthly(spark, folder))


def approx_segment_customers(spark, folder):
    return reports.approx_segment_customers(_monthly(spark, folder))


def period_spend_by_category(spark, folder):
    lake, _ = shared_lake(spark, folder)
    return reports.period_spend_by_category(read_table(spark, lake, "fact_transactions"))


def period_top_customers(spark, folder):
    lake, _ = shared_lake(spark, folder)
    return reports.period_top_customers(read_table(spark, lake, "fact_transactions"))


def period_segment_volume(spark, folder):
    lake, _ = shared_lake(spark, folder)
    return reports.period_segment_volume(read_table(spark, lake, "fact_transactions"))


def period_top_customers_from_mart(spark, folder):
    lake, _ = shared_lake(spark, folder)
    return reports.period_top_customers_from_mart(read_table(spark, lake, "monthly_spend_by_customer"))


# ------------------------------------------------------------- streaming

def stream_curated_refresh(spark, folder, first_batches: int = 1):
    """Keep the monthly mart current from the stored-row stream while batches load.

    The first ``first_batches`` batches load, the stream drains them and
    stops; the remaining batches load and the stream restarts from its
    checkpoint.  Returns the mart as the stream left it.
    """
    from tallylake.streaming.monthly_mart import start_monthly_mart_stream

    L = _layers(spark, folder)
    lake = new_lake(spark, "mart-stream")
    checkpoint = f"{lake}/_stream_checkpoints/monthly_mart"
    loads.refresh_dimensions(spark, lake, L.customer_feed, L.account_feed, L.trade_feed)
    dates = batch_dates(L.txn_feed)
    cut = dates[min(first_batches, len(dates)) - 1] if dates else None
    loads.load_transaction_batches(spark, lake, L.txn_feed, until=cut)
    start_monthly_mart_stream(spark, lake, checkpoint).awaitTermination()
    loads.load_transaction_batches(spark, lake, L.txn_feed)
    start_monthly_mart_stream(spark, lake, checkpoint).awaitTermination()
    return read_table(spark, lake, "monthly_spend_by_customer").select(
        "year", "month", "customer_id", "segment", "txn_count", "total_debit", "total_credit", "net_flow"
    )


# ------------------------------------------------------- more questions

def inactive_account_activity(spark, folder):
    return reports.inactive_account_activity(_fact(spark, folder))


def reject_rate_trend(spark, folder):
    L = _layers(spark, folder)
    return reports.reject_rate_trend(L.txn_feed, L.transactions_checked.rejected)


def customer_snapshot_changes(spark, folder):
    return dimensions.customer_snapshot_changes(_layers(spark, folder).customer_feed)


def balance_reconciliation(spark, folder):
    L = _layers(spark, folder)
    lake, _ = shared_lake(spark, folder)
    return snapshots.balance_reconciliation(read_table(spark, lake, "transactions"), L.account_feed, read_table(spark, lake, "customers"))


def segment_migration_spend(spark, folder):
    return snapshots.segment_migration_spend(_fact(spark, folder), read_feed(spark, folder, "customer_feed"))


def merchant_concentration(spark, folder):
    return reports.merchant_concentration(_fact(spark, folder))


def late_arrival_lag(spark, folder):
    return reports.late_arrival_lag(lake_table(spark, folder, "transactions"))


# ------------------------------------------- single accounts and customers

def account_statements(spark, folder):
    """Write the statements of every account beside the other curated tables and return them."""
    lake, _ = shared_lake(spark, folder)
    rows = accounts_and_customers.account_statements(read_table(spark, lake, "account_totals_monthly"), read_table(spark, lake, "accounts"))
    overwrite_months(rows, table_path(lake, "account_statements"))
    return read_table(spark, lake, "account_statements").select(*rows.columns)


def recurring_payments(spark, folder, min_months: int = 3):
    return accounts_and_customers.recurring_payments(_fact(spark, folder), min_months)


def customer_profile(spark, folder):
    tables = (lake_table(spark, folder, t) for t in ("customers", "accounts", "fact_transactions", "investments"))
    return accounts_and_customers.customer_profile(*tables)


def dashboard_totals(spark, folder):
    return accounts_and_customers.dashboard_totals(_fact(spark, folder))


def profile_extracts(spark, folder):
    return extract_profile.profile_extracts({f: read_feed(spark, folder, f) for f in ("txn_feed", "account_feed", "customer_feed", "trade_feed")})


def publish_fact_changes(spark, folder, since: str = "2026-07-01"):
    """Changes of the fact table since the batches and snapshots of a date."""
    L = _layers(spark, folder)
    known = (feed.where(F.col("ingest_date") <= since) for feed in (L.txn_feed, L.account_feed, L.customer_feed, L.trade_feed))
    earlier = new_lake(spark, "earlier")
    overwrite_months(FeedLayers(*known).fact, table_path(earlier, "fact_transactions"), gather=False)
    lake, _ = shared_lake(spark, folder)
    return changes.publish_fact_changes(spark, earlier, lake)
