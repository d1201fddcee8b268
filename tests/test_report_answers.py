"""Every report on a few rows, with its answer written out in output order."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tallylake.plans import reports
from tallylake.plans.transactions import affected_months
from tallylake.sources.lake import schema_of


def plain(df) -> list[tuple]:
    return [tuple(str(v) if isinstance(v, Decimal) else v for v in r) for r in df.collect()]


def fact_of(spark, rows):
    """Fact rows from (txn_id, customer_id, segment, date, amount, txn_type, category)."""
    full = []
    for txn, customer, segment, day, amount, kind, category in rows:
        d = dt.date.fromisoformat(day)
        full.append((txn, customer, "A-" + customer, d, Decimal(amount), kind, category, "Shop", "Savings", "ACTIVE", segment, "Oslo", d.year, d.month))
    return spark.createDataFrame(full, schema_of("fact_transactions")).repartition(3)


ROWS = [
    ("T1", "C1", "Retail", "2025-11-03", "40.00", "DEBIT", "Fuel"),
    ("T2", "C2", "Retail", "2025-12-03", "10.00", "CREDIT", "Fuel"),
    ("T3", "C1", "Retail", "2026-01-03", "50.00", "DEBIT", None),
    ("T4", "C2", "Retail", "2026-01-04", "25.00", "DEBIT", "Rent"),
    ("T5", "C3", None, "2026-01-05", "5.00", None, "Rent"),
    ("T6", "C3", None, "2026-02-05", "90.00", "DEBIT", "Rent"),
    ("T7", "C4", "Premium", "2026-02-06", "90.00", "DEBIT", "Fuel"),
]


def test_monthly_volume(spark):
    # December has no debit, November no credit; a missing type counts as neither.
    assert plain(reports.monthly_volume(fact_of(spark, ROWS))) == [
        (2025, 11, 1, "40.00", None), (2025, 12, 1, None, "10.00"), (2026, 1, 3, "75.00", None), (2026, 2, 2, "180.00", None),
    ]


def test_growth_compares_with_the_previous_month_present(spark):
    rows = [*ROWS, ("T8", "C1", "Retail", "2026-03-01", "0.00", "DEBIT", "Fuel"), ("T9", "C1", "Retail", "2026-04-01", "10.00", "DEBIT", "Fuel")]
    assert plain(reports.mom_growth(fact_of(spark, rows))) == [
        (2025, 11, 40.0, None, None), (2026, 1, 75.0, 40.0, 87.5), (2026, 2, 180.0, 75.0, 140.0),
        (2026, 3, 0.0, 180.0, -100.0), (2026, 4, 10.0, 0.0, None),
    ]


def test_account_type_cashflow(spark):
    rows = [("A1", "Savings", 2, "10.00", "70.00"), ("A2", "Savings", 1, "5.00", "0.00"), ("A3", "Current", 4, "0.00", "55.00"), ("A4", None, 1, "0.00", "55.00"), ("A5", "Loan", 1, "9.00", "1.00")]
    mart = spark.createDataFrame([(a, t, n, Decimal(d), Decimal(c)) for a, t, n, d, c in rows],
                                 "account_id string, account_type string, txn_count bigint, total_debit decimal(22,2), total_credit decimal(22,2)")
    assert plain(reports.account_type_cashflow(mart)) == [
        (None, 1, 1, "55.00", "0.00", "55.00"), ("Current", 1, 4, "55.00", "0.00", "55.00"),
        ("Savings", 2, 3, "70.00", "15.00", "55.00"), ("Loan", 1, 1, "1.00", "9.00", "-8.00"),
    ]


def test_portfolio_ranks_leave_gaps_after_ties(spark):
    rows = [("C1", "Retail", "Bond", 2, "60.00"), ("C2", "Retail", "Bond", 1, "40.00"), ("C1", "Retail", "Fund", 1, "100.00"),
            ("C2", "Retail", "Gold", 3, "99.99"), ("C3", None, "Gold", 1, "1.00")]
    mart = spark.createDataFrame([(*r[:4], Decimal(r[4])) for r in rows], "customer_id string, segment string, product string, num_trades bigint, total_invested decimal(33,2)")
    assert plain(reports.portfolio_by_segment(mart)) == [
        (None, "Gold", 1, 1, "1.00", 1), ("Retail", "Bond", 2, 3, "100.00", 1), ("Retail", "Fund", 1, 1, "100.00", 1), ("Retail", "Gold", 1, 3, "99.99", 3),
    ]


def test_outliers_lie_beyond_three_deviations_of_their_category(spark):
    # Fuel: twenty payments of 10 and two of 120 have a mean of 20 and a sample deviation of 32.37.
    rows = [(f"F{i:02d}", "C1", "Retail", "2026-01-03", "10.00", "DEBIT", "Fuel") for i in range(20)]
    rows += [("X2", "C2", "Retail", "2026-01-03", "120.00", "DEBIT", "Fuel"), ("X1", "C3", "Retail", "2026-02-03", "120.00", "DEBIT", "Fuel")]
    # No outliers: another year, another type, no category, and a category of one payment.
    rows += [("N1", "C1", "Retail", "2025-01-03", "9000.00", "DEBIT", "Fuel"), ("N2", "C1", "Retail", "2026-01-03", "9000.00", "CREDIT", "Fuel"),
             ("N3", "C1", "Retail", "2026-01-03", "9000.00", "DEBIT", None), ("N4", "C1", "Retail", "2026-01-03", "9000.00", "DEBIT", "Rent")]
    expected = [("X1", "C3", "Fuel", "120.00", 3.1), ("X2", "C2", "Fuel", "120.00", 3.1)]
    assert plain(reports.outlier_transactions(fact_of(spark, rows))) == expected
    assert plain(reports.outlier_transactions(fact_of(spark, rows), k=1)) == expected[:1]
    assert plain(reports.outlier_transactions(fact_of(spark, rows), sigmas=3.2)) == []


def test_affected_months_of_every_batch(spark):
    rows = [("2026-07-08", 2026, 7), ("2026-07-08", 2026, 7), ("2026-07-08", 2025, 12), ("2026-07-15", 2026, 7)]
    clean = spark.createDataFrame(rows, "ingest_date string, year int, month int")
    assert sorted(plain(affected_months(clean))) == [("2026-07-08", 2025, 12), ("2026-07-08", 2026, 7), ("2026-07-15", 2026, 7)]
