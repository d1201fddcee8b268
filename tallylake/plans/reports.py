"""Business questions over the curated tables.

Each report is a function of the curated DataFrames it needs.  Periods,
``k``, the bucket count and the outlier threshold are parameters.  Ties are
broken by the key so results are deterministic.  Global orderings over
customers use exact distributed ranking (no single-task window); windows are
only applied to small aggregated results (one row per month or category).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.operators.joins import lookup_join
from tallylake.operators.ranking import equal_count_bucket, global_positions


def _pct(part: Column, whole: Column, places: int) -> Column:
    """100 * part / whole in double, rounded half up; null when whole is 0."""
    return F.round(F.try_divide(F.lit(100.0) * part.cast("double"), whole.cast("double")), places)


def monthly_volume(fact: DataFrame) -> DataFrame:
    """Per month: all rows, DEBIT total and CREDIT total (null when none)."""
    t = F.col("txn_type")
    return (
        fact.groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("txns"),
            F.sum(F.when(t == "DEBIT", F.col("amount"))).cast("decimal(22,2)").alias("debit_total"),
            F.sum(F.when(t == "CREDIT", F.col("amount"))).cast("decimal(22,2)").alias("credit_total"),
        )
        .orderBy("year", "month")
    )


def mom_growth(fact: DataFrame) -> DataFrame:
    """Monthly debit spend and its change from the previous month present."""
    spend = (
        fact.where(F.col("txn_type") == "DEBIT")
        .groupBy("year", "month")
        .agg(F.sum("amount").cast("double").alias("spend"))
    )
    # One row per month: a small, already aggregated input for the window.
    prev = F.lag("spend").over(Window.orderBy("year", "month"))
    out = spend.withColumn("prev_spend", prev)
    mom = F.round(
        F.try_divide(F.lit(100.0) * (F.col("spend") - F.col("prev_spend")), F.nullif(F.col("prev_spend"), F.lit(0.0))), 2
    )
    return out.withColumn("mom_pct", mom).select("year", "month", "spend", "prev_spend", "mom_pct").orderBy("year", "month")


def top_customers(monthly: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customer and segment groups with the greatest debit totals."""
    agg = monthly.groupBy("customer_id", "segment").agg(
        F.sum("total_debit").cast("decimal(32,2)").alias("total_spend"),
        F.sum("txn_count").cast("bigint").alias("txns"),
    )
    return agg.orderBy(F.desc("total_spend"), F.asc("customer_id"), F.asc_nulls_first("segment")).limit(k)


def category_share(category_monthly: DataFrame) -> DataFrame:
    """Each category's total over all months and its share of the grand total.

    Category text is free, so the number of categories is not bounded; the
    grand total is one scalar computed first rather than a window over all
    categories in one task.
    """
    agg = category_monthly.groupBy("category").agg(F.sum("total_amount").cast("decimal(32,2)").alias("total"))
    grand = agg.agg(F.sum(F.col("total").cast("double"))).first()[0]
    return agg.withColumn("pct_of_total", _pct(F.col("total"), F.lit(grand), 2)).orderBy(
        F.desc("total"), F.asc_nulls_first("category")
    )


def account_type_cashflow(accounts_mart: DataFrame) -> DataFrame:
    """Per account type: accounts, transactions, credits, debits and net flow."""
    agg = accounts_mart.groupBy("account_type").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("txn_count").cast("bigint").alias("txns"),
        F.sum("total_credit").cast("decimal(32,2)").alias("credits"),
        F.sum("total_debit").cast("decimal(32,2)").alias("debits"),
    )
    return agg.withColumn("net_flow", (F.col("credits") - F.col("debits")).cast("decimal(33,2)")).orderBy(
        F.desc("net_flow"), F.asc_nulls_first("account_type")
    )


def segment_profile(monthly: DataFrame) -> DataFrame:
    """Per segment: transacting customers, debit total and spend per customer."""
    per_customer = monthly.groupBy("segment", "customer_id").agg(F.sum("total_debit").alias("spend"))
    agg = per_customer.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("spend").cast("decimal(32,2)").alias("total_spend"),
    )
    per = F.round(F.try_divide(F.col("total_spend").cast("double"), F.col("customers").cast("double")), 2)
    return agg.withColumn("spend_per_customer", per).orderBy(F.desc("spend_per_customer"), F.asc_nulls_first("segment"))


def portfolio_by_segment(portfolio: DataFrame) -> DataFrame:
    """Per segment and product: investors, trades, amount invested and rank in the segment."""
    per_customer = portfolio.groupBy("segment", "product", "customer_id").agg(
        F.sum("num_trades").alias("trades"), F.sum("total_invested").alias("invested")
    )
    agg = per_customer.groupBy("segment", "product").agg(
        F.count(F.lit(1)).alias("investors"),
        F.sum("trades").cast("bigint").alias("trades"),
        F.sum("invested").cast("decimal(38,2)").alias("invested"),
    )
    # A handful of products per segment: the window sees the small aggregate only.
    rank = F.rank().over(Window.partitionBy("segment").orderBy(F.desc("invested")))
    return agg.withColumn("rank_in_segment", rank.cast("int")).orderBy(
        F.asc_nulls_first("segment"), "rank_in_segment", F.asc_nulls_first("product")
    )


def outlier_transactions(fact: DataFrame, year: int = 2026, sigmas: float = 3.0, k: int = 20) -> DataFrame:
    """The ``k`` debits of ``year`` furthest above their category mean, beyond ``sigmas`` deviations."""
    debits = fact.where((F.col("txn_type") == "DEBIT") & (F.col("year") == year) & F.col("category").isNotNull())
    amt = F.col("amount").cast("double")
    stats = debits.groupBy("category").agg(F.avg(amt).alias("_mean"), F.stddev_samp(amt).alias("_sd"))
    # One row per category; category text is free, so the broadcast is size-checked.
    joined = lookup_join(debits, stats, "category", "inner")
    outliers = joined.where(F.col("_sd").isNotNull() & (amt > F.col("_mean") + F.lit(sigmas) * F.col("_sd")))
    z = F.round(F.try_divide(amt - F.col("_mean"), F.col("_sd")), 1)
    return (
        outliers.select("txn_id", "customer_id", "category", "amount", z.alias("z_score"))
        .orderBy(F.desc("z_score"), F.asc("txn_id"), F.asc("amount"))
        .limit(k)
    )


def customer_spend(monthly: DataFrame) -> DataFrame:
    """Per customer: total debit spend over all months."""
    return monthly.groupBy("customer_id").agg(F.sum("total_debit").cast("decimal(38,2)").alias("spend"))


def _decile_summary(placed: DataFrame) -> DataFrame:
    agg = placed.groupBy("decile").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("spend").cast("decimal(38,2)").alias("spend")
    )
    # At most ten rows.
    grand = F.sum(F.col("spend").cast("double")).over(Window.partitionBy())
    return agg.withColumn("pct_of_total", _pct(F.col("spend"), grand, 1)).orderBy("decile")


def spend_concentration(monthly: DataFrame, buckets: int = 10) -> DataFrame:
    """Customers cut into equal-count spend buckets, largest spenders in bucket 1.

    Positions come from an exact distributed sort (ties by customer id), so
    no task ever holds all customers.
    """
    spend = customer_spend(monthly)
    n = spend.count()
    if n == 0:
        return _decile_summary(spend.withColumn("decile", F.lit(1).cast("int")))
    ranked = global_positions(spend, [F.desc("spend"), F.asc("customer_id")], "_pos")
    placed = ranked.withColumn("decile", equal_count_bucket(F.col("_pos"), n, buckets))
    return _decile_summary(placed)


def approx_decile_placement(monthly: DataFrame, buckets: int = 10, accuracy: int = 10_000) -> DataFrame:
    """Each customer's spend and decile, placed by boundaries from a quantile sketch.

    The sketch covers all customers and misplaces a boundary by at most
    ``n / accuracy`` positions.  Customers on either side of a boundary are
    placed by comparing with it; only those who spend exactly a boundary's
    amount are ranked.  Larger spend never gets a larger decile.
    """
    spend = customer_spend(monthly)
    shares = [1 - j / buckets for j in range(1, buckets)]
    n, bounds = spend.agg(F.count("*"), F.percentile_approx("spend", shares, accuracy)).first()
    if not n:
        return spend.withColumn("decile", F.lit(1).cast("int"))
    above = sum((F.col("spend") < F.lit(b)).cast("int") for b in bounds)
    placed = spend.withColumn("decile", above + 1)
    on_bound = F.col("spend").isin(bounds)
    # Positions among the ranked customers are moved on by those with other amounts above.
    amounts = sorted(set(bounds))
    others = [F.count_if((F.col("spend") > F.lit(b)) & ~on_bound) for b in amounts]
    moved = F.create_map(*(F.lit(x) for pair in zip(amounts, spend.agg(*others).first(), strict=True) for x in pair))
    tied = global_positions(spend.where(on_bound), [F.desc("spend"), F.asc("customer_id")], "_pos")
    tied = tied.withColumn("decile", equal_count_bucket(F.col("_pos") + moved[F.col("spend")], n, buckets)).drop("_pos")
    return placed.where(~on_bound).unionByName(tied)


def approx_spend_deciles(monthly: DataFrame, buckets: int = 10) -> DataFrame:
    """Spend deciles from approximate boundaries instead of one global ordering of all customers."""
    return _decile_summary(approx_decile_placement(monthly, buckets))


def approx_segment_customers(monthly: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per segment: estimated distinct customers (HyperLogLog++) and exact debit total."""
    return monthly.groupBy("segment").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_est"),
        F.sum("total_debit").cast("decimal(32,2)").alias("total_spend"),
    )


# ---------------------------------------------------------------- period reports


def month_index(year: int, month: int) -> int:
    return year * 12 + (month - 1)


def period_months(start: str, end: str) -> list[tuple[int, int]]:
    """Calendar months covered by the half-open date range [start, end)."""
    s, e = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    out = []
    y, m = s.year, s.month
    while dt.date(y, m, 1) < e:
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def month_filter(months: list[tuple[int, int]]) -> Column:
    """A predicate on the ``year`` and ``month`` partition columns.

    Consecutive months become one range on ``year * 12 + month``, which Spark
    evaluates against partition values and prunes.
    """
    if not months:
        return F.lit(False)
    idx = sorted({month_index(y, m) for y, m in months})
    key = F.col("year") * 12 + F.col("month") - 1
    ranges, lo, hi = [], idx[0], idx[0]
    for i in idx[1:]:
        if i == hi + 1:
            hi = i
        else:
            ranges.append((lo, hi))
            lo = hi = i
    ranges.append((lo, hi))
    pred = None
    for lo, hi in ranges:
        p = key.between(lo, hi)
        pred = p if pred is None else pred | p
    return pred


def _in_period(fact: DataFrame, start: str, end: str, by_partition: bool) -> DataFrame:
    debits = fact.where(F.col("txn_type") == "DEBIT")
    if by_partition:
        debits = debits.where(month_filter(period_months(start, end)))
        if start.endswith("-01") and end.endswith("-01"):
            # Whole months: the partitions say it all, and no date is read.
            return debits
    return debits.where((F.col("txn_date") >= F.lit(start).cast("date")) & (F.col("txn_date") < F.lit(end).cast("date")))


def period_spend_by_category(fact: DataFrame, start: str = "2026-01-01", end: str = "2026-04-01", by_partition: bool = True) -> DataFrame:
    """Debit total and count per category over [start, end)."""
    rows = _in_period(fact, start, end, by_partition)
    agg = rows.groupBy("category").agg(
        F.sum("amount").cast("decimal(22,2)").alias("total_spend"), F.count(F.lit(1)).alias("txns")
    )
    return agg.orderBy(F.desc("total_spend"), F.asc_nulls_first("category"))


def period_top_customers(fact: DataFrame, start: str = "2025-10-01", end: str = "2026-07-01", k: int = 10, by_partition: bool = True) -> DataFrame:
    """The ``k`` customers with the greatest debit total over [start, end)."""
    rows = _in_period(fact, start, end, by_partition)
    agg = rows.groupBy("customer_id").agg(F.sum("amount").cast("decimal(22,2)").alias("total_spend"))
    return agg.orderBy(F.desc("total_spend"), F.asc("customer_id")).limit(k)


def period_segment_volume(fact: DataFrame, start: str = "2025-07-01", end: str = "2026-01-01", by_partition: bool = True) -> DataFrame:
    """Debit total per calendar month number and segment over [start, end)."""
    rows = _in_period(fact, start, end, by_partition)
    month = F.col("month") if by_partition else F.month("txn_date")
    agg = rows.groupBy(month.cast("int").alias("month"), "segment").agg(
        F.sum("amount").cast("decimal(22,2)").alias("total_spend")
    )
    return agg.orderBy("month", F.asc_nulls_first("segment"))


def period_top_customers_from_mart(monthly: DataFrame, start: str = "2025-10-01", end: str = "2026-07-01", k: int = 10) -> DataFrame:
    """The period top-``k`` answered from the monthly customer mart; the period must be whole months."""
    if not (start.endswith("-01") and end.endswith("-01")):
        raise ValueError(f"the monthly mart can't answer a period that is not whole months: {start} to {end}")
    rows = monthly.where(month_filter(period_months(start, end)))
    agg = rows.groupBy("customer_id").agg(F.sum("total_debit").cast("decimal(32,2)").alias("total_spend"))
    return agg.orderBy(F.desc("total_spend"), F.asc("customer_id")).limit(k)


# ------------------------------------------------------------ more questions


def inactive_account_activity(fact: DataFrame) -> DataFrame:
    """Monthly activity on accounts whose status is not ACTIVE (dormant or closed).

    Movement on such accounts is a data-quality and fraud signal: per year,
    month and status, the accounts involved, their transactions and the
    debit and credit totals.
    """
    rows = fact.where(F.col("account_status").isNull() | (F.col("account_status") != "ACTIVE"))
    per_account = rows.groupBy("year", "month", "account_status", "account_id").agg(
        F.count(F.lit(1)).alias("txns"),
        F.sum(F.when(F.col("txn_type") == "DEBIT", F.col("amount"))).alias("debits"),
        F.sum(F.when(F.col("txn_type") == "CREDIT", F.col("amount"))).alias("credits"),
    )
    return per_account.groupBy("year", "month", "account_status").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("txns").cast("bigint").alias("txns"),
        F.sum("debits").cast("decimal(32,2)").alias("debit_total"),
        F.sum("credits").cast("decimal(32,2)").alias("credit_total"),
    ).orderBy("year", "month", F.asc_nulls_first("account_status"))


def reject_rate_trend(txn_raw: DataFrame, txn_rejected: DataFrame) -> DataFrame:
    """Per batch and reason: quarantined rows and their share of the rows read, in percent."""
    read = txn_raw.groupBy("ingest_date").agg(F.count(F.lit(1)).alias("rows_read"))
    rej = txn_rejected.groupBy("ingest_date", "reject_reason").agg(F.count(F.lit(1)).alias("rejected"))
    out = rej.join(read, "ingest_date")
    return out.select(
        "ingest_date", "reject_reason", "rejected", "rows_read",
        _pct(F.col("rejected"), F.col("rows_read"), 3).alias("pct_of_rows"),
    ).orderBy("ingest_date", "reject_reason")


def merchant_concentration(fact: DataFrame) -> DataFrame:
    """Per category: how much of its debit spend its largest merchant takes.

    Merchant totals are folded per category with partial aggregation; the
    largest merchant (ties to the smaller name) is a ``min`` over
    (negated total, merchant), so no category's merchants are ever gathered
    into one list.
    """
    per_merchant = (
        fact.where(F.col("txn_type") == "DEBIT")
        .groupBy("category", "merchant")
        .agg(F.sum("amount").alias("spend"))
    )
    top = F.min(F.struct((-F.col("spend")).alias("neg"), F.col("merchant").alias("merchant"))).alias("_top")
    agg = per_merchant.groupBy("category").agg(
        F.count(F.lit(1)).alias("merchants"), top, F.sum("spend").cast("decimal(32,2)").alias("total_spend")
    )
    top_spend = (-F.col("_top.neg")).cast("decimal(32,2)")
    return agg.select(
        "category", "merchants", F.col("_top.merchant").alias("top_merchant"), top_spend.alias("top_spend"),
        "total_spend", _pct(top_spend, F.col("total_spend"), 2).alias("top_share_pct"),
    ).orderBy(F.desc("top_share_pct"), F.asc_nulls_first("category"))


def late_arrival_lag(stored: DataFrame) -> DataFrame:
    """Per batch: rows it stored into months an earlier batch had loaded, and how late they came.

    The lag is the days from the business date to the batch date.
    """
    first = stored.groupBy("year", "month").agg(F.min("ingest_date").alias("_first"))
    # One row per business month: bounded by the calendar span of the data.
    late = stored.join(F.broadcast(first), ["year", "month"]).where(F.col("ingest_date") > F.col("_first"))
    lag = F.datediff(F.to_date("ingest_date"), F.col("txn_date"))
    return late.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.min(lag).alias("min_lag_days"),
        F.round(F.avg(lag), 1).alias("avg_lag_days"),
        F.max(lag).alias("max_lag_days"),
    ).orderBy("ingest_date")
