"""Statements, standing payments, profiles and change feeds on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from tallylake.plans import accounts_and_customers as plans
from tallylake.plans.changes import  row_changes
from tallylake.plans.extract_profile import profile_extract
from tallylake.sources.lake import schema_of


def fact_rows(spark, rows):
    """Fact rows from (txn_id, customer, account, date, amount, type, category, merchant)."""
    full = []
    for txn, cust, acct, day, amount, kind, category, merchant in rows:
        d = dt.date.fromisoformat(day)
        full.append((txn, cust, acct, d, Decimal(amount), kind, category, merchant, "Savings", "ACTIVE", "Retail", "Oslo", d.year, d.month))
    return spark.createDataFrame(full, schema_of("fact_transactions"))


def test_statements_shuffle_monthly_totals_once(spark):
    day, amount = dt.date(2026, 7, 3), Decimal("30.00")
    totals = spark.createDataFrame([("A1", "C1", "Savings", "ACTIVE", 1, amount, amount, day, day, 2026, 7)], schema_of("account_totals_monthly"))
    accounts = spark.createDataFrame([("A1", "C1", Decimal("100.00"))], "account_id string, customer_id string, balance decimal(14,2)")
    plan = plans.account_statements(totals, accounts)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_a_missing_month_ends_a_series_of_payments(spark):
    days = ["2025-11-01", "2025-12-05", "2026-01-02", "2026-01-30", "2026-03-01", "2026-04-01", "2026-05-01"]
    rows = [(f"T{i}", "C1", "A1", d, "10.00", "DEBIT", "Rent", "Hall" if i % 2 else "HALL") for i, d in enumerate(days)]
    rows += [("U1", "C1", "A1", "2026-02-01", "10.00", "CREDIT", "Rent", "Hall"), ("U2", "C1", "A1", "2026-02-01", "10.00", "DEBIT", "Rent", None)]
    rows += [("U3", "C1", "A2", d, "1.00", "DEBIT", None, "Gym") for d in ("2026-01-01", "2026-02-01")]
    got = plans.recurring_payments(fact_rows(spark, rows)).orderBy("first_month").collect()
    assert [(r["merchant"], str(r["first_month"]), str(r["last_month"]), r["months"], r["payments"], str(r["total_amount"]), r["ongoing"]) for r in got] == [
        ("HALL", "2025-11-01", "2026-01-01", 3, 4, "40.00", False), ("HALL", "2026-03-01", "2026-05-01", 3, 3, "30.00", True),
    ]


def test_extract_profile_counts_exactly(spark):
    rows = [("2026-01-01", "a"), ("2026-01-01", "b"), ("2026-01-01", None), ("2026-01-01", "  "), ("2026-01-08", " a"), ("2026-01-08", "a"), ("2026-01-08", "a"), ("2026-01-15", None)]
    got = profile_extract(spark.createDataFrame(rows, "ingest_date string, v string"), "feed").orderBy("ingest_date").collect()
    assert [tuple(r) for r in got] == [
        ("feed", "2026-01-01", "v", 4, 1, 1, 0, 3, 3, 2, "  ", 1), ("feed", "2026-01-08", "v", 3, 0, 0, 1, 2, 1, 2, "a", 2),
        ("feed", "2026-01-15", "v", 1, 1, 0, 0, 0, 0, None, None, 0),
    ]


def test_row_changes_do_not_sort_rows_before_they_are_shuffled(spark):
    state = spark.range(3).selectExpr("id k", "cast(id as string) a")
    plan = row_changes(state, state.where("k > 0"), ["k"])._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan


def test_dashboard_counts_customers_once_without_repeating_transactions(spark):
    # Made-up transactions; the third one has neither a customer nor a category.
    fact = fact_rows(spark, [
        ("t1", "C1", "A1", "2026-01-05", "10.00", "DEBIT", "Rent", "M"),
        ("t2", "C1", "A1", "2026-02-05", "20.00", "CREDIT", "Food", "M"),
        ("t3", None, "A2", "2026-01-06", "30.00", "DEBIT", None, "M"),
        ("t4", "C2", "A3", "2026-01-07", "40.00", "DEBIT", "Rent", "M"),
    ])
    totals = plans.dashboard_totals(fact)
    assert "Expand" not in totals._jdf.queryExecution().executedPlan().toString()
    by = {
        (r["all_months"], r["all_categories"], r["month"], r["category"]): (r["txn_count"], r["customers"], r["total_debit"], r["total_credit"])
        for r in totals.where("all_segments and all_account_types").collect()
    }
    assert by == {
        (True, True, None, None): (4, 3, Decimal("80.00"), Decimal("20.00")),
        (False, True, 1, None): (3, 3, Decimal("80.00"), Decimal("0.00")),
        (False, True, 2, None): (1, 1, Decimal("0.00"), Decimal("20.00")),
        (True, False, None, "Rent"): (2, 2, Decimal("50.00"), Decimal("0.00")),
        (True, False, None, "Food"): (1, 1, Decimal("0.00"), Decimal("20.00")),
        (True, False, None, None): (1, 1, Decimal("30.00"), Decimal("0.00")),
        (False, False, 1, "Rent"): (2, 2, Decimal("50.00"), Decimal("0.00")),
        (False, False, 2, "Food"): (1, 1, Decimal("0.00"), Decimal("20.00")),
        (False, False, 1, None): (1, 1, Decimal("30.00"), Decimal("0.00")),
    }
    assert totals.count() == 4 * len(by)
