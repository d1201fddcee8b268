"""Tables about single accounts and customers: statements, standing payments and profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.operators.joins import lookup_join
from tallylake.plans.curated import debit_credit_totals
from tallylake.session import ensure_checkpoint_dir


def account_statements(monthly: DataFrame, accounts: DataFrame, **join_opts) -> DataFrame:
    """One statement per account and month with transactions, worked back from the account's balance.

    ``monthly`` holds the totals of ``account_totals_monthly``.  The balance of
    the latest snapshot closes the latest statement; every earlier one closes
    with what the next one opens with.  Months without transactions have no
    statement.
    """
    # Dealt out by account once, rows are not shuffled again by the window below.
    totals = monthly.repartition("account_id").groupBy("account_id", "year", "month").agg(
        F.sum("txn_count").alias("txn_count"), *(F.sum(c).cast("decimal(22,2)").alias(c) for c in ("total_debit", "total_credit"))
    )
    rows = lookup_join(totals, accounts.select("account_id", "customer_id", "balance"), "account_id", "inner", **join_opts)
    # One row per month and account: a window is as long as the account is old.
    later = Window.partitionBy("account_id").orderBy(F.desc("year"), F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    net = F.col("total_debit") - F.col("total_credit")
    closing = F.col("balance") + F.coalesce(F.sum(net).over(later), F.lit(0).cast("decimal(22,2)"))
    rows = rows.withColumn("closing_balance", closing.cast("decimal(25,2)"))
    return rows.select(
        "account_id", "customer_id", "year", "month",
        (F.col("closing_balance") + net).cast("decimal(25,2)").alias("opening_balance"),
        "txn_count", "total_debit", "total_credit", "closing_balance",
    )


def recurring_payments(fact: DataFrame, min_months: int = 3) -> DataFrame:
    """Payments of an account to the same merchant in at least ``min_months`` consecutive calendar months.

    Merchants are compared in upper case; amounts may vary.  A month without a
    payment ends a series.  ``ongoing`` tells whether a series reaches the last
    month of the whole fact table.
    """
    month = F.col("year") * 12 + F.col("month") - 1
    last = fact.agg(F.max(F.year("txn_date") * 12 + F.month("txn_date") - 1)).first()[0]
    paid = fact.where("txn_type = 'DEBIT' and merchant is not null").withColumn("merchant", F.upper("merchant"))
    # Payments fold into one row per month before any window sees them.
    monthly = paid.groupBy("account_id", "merchant", month.alias("at")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"), F.max("customer_id").alias("customer_id")
    )
    # Consecutive months keep the same distance to their position.
    place = F.row_number().over(Window.partitionBy("account_id", "merchant").orderBy("at"))
    runs = monthly.withColumn("run", F.col("at") - place).groupBy("account_id", "merchant", "run").agg(
        F.max_by("customer_id", "at").alias("customer_id"),
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("months"),
        F.sum("payments").alias("payments"), F.sum("amount").cast("decimal(22,2)").alias("total_amount"),
    )

    def first_day(at: str) -> Column:
        return F.make_date(F.floor(F.col(at) / 12).cast("int"), (F.col(at) % 12 + 1).cast("int"), F.lit(1))

    return runs.where(F.col("months") >= min_months).select(
        "account_id", "customer_id", "merchant", first_day("first").alias("first_month"), first_day("last").alias("last_month"),
        "months", "payments", "total_amount", (F.col("last") == F.lit(last)).alias("ongoing"),
    )


def customer_profile(customers: DataFrame, accounts: DataFrame, fact: DataFrame, investments: DataFrame) -> DataFrame:
    """One row per clean customer with their accounts, balance, spending and investments.

    Every source folds to one row per customer before it is joined.
    ``top_category`` is the category with the greatest debit total, ties going
    to the smaller name; it is null without debits that name a category.
    """
    held = accounts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if(F.col("status") == "ACTIVE").alias("active_accounts"),
        F.sum("balance").cast("decimal(24,2)").alias("balance"),
    )
    spent = fact.groupBy("customer_id", "category").agg(
        F.count(F.lit(1)).alias("txn_count"), *debit_credit_totals(), F.max("txn_date").alias("last_txn_date"),
        F.count_if(F.col("txn_type") == "DEBIT").alias("debits"),
    )
    favourite = F.when((F.col("debits") > 0) & F.col("category").isNotNull(), F.struct((-F.col("total_debit")).alias("less"), "category"))
    spent = spent.groupBy("customer_id").agg(
        F.sum("txn_count").alias("txn_count"),
        *(F.sum(c).cast("decimal(22,2)").alias(c) for c in ("total_debit", "total_credit")),
        F.max("last_txn_date").alias("last_txn_date"), F.min(favourite)["category"].alias("top_category"),
    )
    traded = investments.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("trades"), F.sum(F.col("units") * F.col("price")).cast("decimal(33,2)").alias("total_invested")
    )
    rows = customers.select("customer_id", "segment", "city", "signup_date")
    for part in (held, spent, traded):
        rows = rows.join(part, "customer_id", "left")
    zero = {"accounts", "active_accounts", "balance", "txn_count", "total_debit", "total_credit", "trades", "total_invested"}
    types = {f.name: f.dataType for f in rows.schema}
    names = [
        "customer_id", "segment", "city", "signup_date", "accounts", "active_accounts", "balance", "txn_count",
        "total_debit", "total_credit", "last_txn_date", "top_category", "trades", "total_invested",
    ]
    return rows.select(*(F.coalesce(c, F.lit(0).cast(types[c])).alias(c) if c in zero else F.col(c) for c in names))


def dashboard_totals(fact: DataFrame) -> DataFrame:
    """Totals of the fact table for every choice of month, segment, account type and category.

    Each dimension is split by value or taken as a whole, as its ``all_`` column
    tells, down to one grand total.  Amounts add up from one row per combination
    of values, of which there are few.  Each combination lists the sixteen groups
    it belongs to by number; a customer counts once in every group that any of
    their combinations lists.  So distinct customers are exact, and transactions
    are neither repeated nor shuffled whole.
    """
    dims = {"all_months": ["year", "month"], "all_segments": ["segment"], "all_account_types": ["account_type"], "all_categories": ["category"]}
    columns = [c for names in dims.values() for c in names]
    cells = fact.groupBy(*columns).agg(F.count(F.lit(1)).alias("txn_count"), *debit_credit_totals())

    def group_number(choice: int) -> Column:
        split = [c for i, names in enumerate(dims.values()) if choice >> i & 1 for c in names]
        return F.dense_rank().over(Window.orderBy(*(split or [F.lit(0)]))).cast("bigint") * 16 + choice

    ensure_checkpoint_dir(fact.sparkSession)
    # One row per combination, far fewer than the result has groups' members; kept so that both uses see the same numbers.
    cells = cells.withColumn("groups", F.array(*map(group_number, range(16)))).checkpoint()
    choice = F.col("group") % 16
    is_split = {flag: choice.bitwiseAND(1 << i) > 0 for i, flag in enumerate(dims)}
    totals = cells.withColumn("group", F.explode("groups")).groupBy("group").agg(
        F.sum("txn_count").alias("txn_count"), *(F.sum(c).cast("decimal(22,2)").alias(c) for c in ("total_debit", "total_credit")),
        F.first(F.struct(*columns)).alias("of"),
    )
    same = [F.col(f"t.{c}").eqNullSafe(F.col(f"c.{c}")) for c in columns]
    combined = fact.select("customer_id", *columns).alias("t").join(F.broadcast(cells.select(*columns, "groups").alias("c")), same)
    groups_of = combined.groupBy("customer_id").agg(F.array_distinct(F.flatten(F.collect_set("c.groups"))).alias("groups"))
    customers = groups_of.select(F.explode("groups").alias("group")).groupBy("group").agg(F.count(F.lit(1)).alias("customers"))
    return totals.join(customers, "group").select(
        *((~split).alias(flag) for flag, split in is_split.items()),
        *(F.when(is_split[flag], F.col("of")[c]).alias(c) for flag, names in dims.items() for c in names),
        "txn_count", "customers", "total_debit", "total_credit",
    )
