"""Validation, deduplication and cleaning on small hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallylake.functions import decimal_text, int_text, strict_date, title_words
from tallylake.plans import dimensions, transactions
from tallylake.sources.feeds import feed_schema

TXN = feed_schema("txn_feed")


def txn_rows(spark, rows):
    full = [tuple(list(r) + [None] * (9 - len(r))) if len(r) < 9 else r for r in rows]
    return spark.createDataFrame(full, TXN)


def accounts(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "account_id string")


def reasons(checked):
    return {r["txn_id"]: r["reject_reason"] for r in checked.checked.collect()}


def test_rule_order(spark):
    b = ("2026-07-01", "f1")
    rows = [
        ("T1", "A1", "2025-01-05", None, "DEBIT", "Retail", "M", *b),
        ("T2", "A1", "2025-01-05", "", "DEBIT", "Retail", "M", *b),
        ("T3", "A1", "2025-01-05", "n/a", "DEBIT", "Retail", "M", *b),
        ("T4", "A1", "2025-01-05", "0", "DEBIT", "Retail", "M", *b),
        ("T5", "A1", "2025-01-05", "-5.00", "DEBIT", "Retail", "M", *b),
        ("T6", "A1", "2025-02-30", "5.00", "DEBIT", "Retail", "M", *b),
        ("T7", "A1", "2025-1-5", "5.00", "DEBIT", "Retail", "M", *b),
        (None, "A1", "2025-01-05", "5.00", "DEBIT", "Retail", "M", *b),
        ("T9", "A1", "bad", "bad", "DEBIT", "Retail", "M", *b),
        ("T10", "A9", "2025-01-05", "5.00", "DEBIT", "Retail", "M", *b),
        ("T11", None, "2025-01-05", "5.00", "DEBIT", "Retail", "M", *b),
        ("T12", "A1", "2025-01-05", " 12.50 ", "DEBIT", "Retail", "M", *b),
        ("T13", "A1", "2025-01-05", "0.004", "DEBIT", "Retail", "M", *b),
        ("T14", "A1", "2025-01-05", "0.005", "DEBIT", "Retail", "M", *b),
        ("T15", "A1", "2025-01-05", "1e3", "DEBIT", "Retail", "M", *b),
        ("T16", "A1", "2025-01-05", "12.50\t", "DEBIT", "Retail", "M", *b),
        ("T17", "A1", "2025-01-05", "NaN", "DEBIT", "Retail", "M", *b),
        ("T18", "A1", "2025-01-05", "99999999999.00", "DEBIT", "Retail", "M", *b),
    ]
    got = reasons(transactions.check_transactions(txn_rows(spark, rows), accounts(spark, ["A1"])))
    assert got == {
        "T1": "null_or_invalid_amount", "T2": "null_or_invalid_amount", "T3": "null_or_invalid_amount",
        "T4": "non_positive_amount", "T5": "non_positive_amount", "T6": "invalid_date", "T7": "invalid_date",
        None: "null_txn_id", "T9": "null_or_invalid_amount", "T10": "orphan_account", "T11": "orphan_account",
        "T12": None, "T13": "non_positive_amount", "T14": None, "T15": "null_or_invalid_amount",
        "T16": "null_or_invalid_amount", "T17": "null_or_invalid_amount", "T18": "null_or_invalid_amount",
    }


def test_null_ids_are_each_quarantined(spark):
    b = ("2026-07-01", "f1")
    rows = [(None, "A1", "2025-01-05", "5.00", "DEBIT", "Retail", "M", *b)] * 3
    chk = transactions.check_transactions(txn_rows(spark, rows), accounts(spark, ["A1"]))
    assert chk.rejected.count() == 3


def test_dedupe_keeps_smallest_row_per_batch(spark):
    rows = [
        ("T1", "A2", "2025-01-05", "5.00", "DEBIT", "Retail", "M", "2026-07-01", "f1"),
        ("T1", "A1", "2025-01-05", "9.00", "DEBIT", "Retail", "M", "2026-07-01", "f2"),
        ("T1", "A1", "2025-01-05", "7.00", "DEBIT", "Retail", "M", "2026-07-01", "f3"),
        ("T1", None, "2025-01-05", "7.00", "DEBIT", "Retail", "M", "2026-07-08", "f4"),
        ("T1", "A1", "2025-01-05", "3.00", "DEBIT", "Retail", "M", "2026-07-08", "f5"),
    ]
    chk = transactions.check_transactions(txn_rows(spark, rows), accounts(spark, ["A1", "A2"]))
    got = {(r["ingest_date"], r["amount"], r["account_id"], r["copies"]) for r in chk.checked.collect()}
    # Nulls sort lowest, so the null-account copy survives in the second batch.
    assert got == {("2026-07-01", "7.00", "A1", 3), ("2026-07-08", "7.00", None, 2)}


def test_standardization(spark):
    rows = [("T1", "A1", "2025-03-09", "12.5", " debit ", "  CASH withdrawal ", " Shop\t ", "2026-07-01", "f")]
    clean = transactions.check_transactions(txn_rows(spark, rows), accounts(spark, ["A1"])).clean.first()
    assert clean["amount"] == Decimal("12.50")
    assert clean["txn_type"] == "DEBIT"
    assert clean["category"] == "Cash Withdrawal"
    assert clean["merchant"] == "Shop\t"
    assert (clean["year"], clean["month"], clean["ingest_date"]) == (2025, 3, "2026-07-01")
    assert clean["txn_date"] == dt.date(2025, 3, 9)


def test_scalar_parsers(spark):
    df = spark.createDataFrame([(" 7",), ("1.5",), ("2e2",), ("+7",), ("2147483648",), (None,)], "s string")
    got = [r[0] for r in df.select(int_text("s")).collect()]
    assert got == [7, None, None, 7, None, None]
    df = spark.createDataFrame([("1.005",), ("9999999999.995",), ("-0.00",), ("5.",)], "s string")
    got = [r[0] for r in df.select(decimal_text("s", 12)).collect()]
    assert got == [Decimal("1.01"), None, Decimal("0.00"), None]
    df = spark.createDataFrame([("2024-02-29",), ("2025-02-29",), (" 2025-01-01",), ("2025-01-01T00:00",)], "s string")
    assert [r[0] for r in df.select(strict_date("s")).collect()] == [dt.date(2024, 2, 29), None, None, None]
    df = spark.createDataFrame([("ETF",), ("fixed  deposit",), ("\tgroceries",)], "s string")
    assert [r[0] for r in df.select(title_words("s")).collect()] == ["Etf", "Fixed  Deposit", "\tgroceries"]


def customer_feed(spark, rows):
    return spark.createDataFrame(rows, feed_schema("customer_feed"))


def test_customers(spark):
    snap = "2026-07-31"
    rows = [
        ("C1", " Ann ", " ANN@Example.com ", " Pune ", "retail", "2020-01-01", snap),
        ("C1", " Ann ", " ANN@Example.com ", " Pune ", "retail", "2020-01-01", snap),
        ("C2", "Bo", "bo@example.com", "Oslo", "PREMIUM", "2020-13-01", snap),
        ("C3", "Cy", "cy@example.com", "Rome", "corporate", "2021-05-05", snap),
        ("C4", "Old", "old@example.com", "Rome", "retail", "2021-05-05", "2026-06-30"),
        # An unreadable line: every field null.
        (None, None, None, None, None, None, snap),
    ]
    chk = dimensions.check_customers(customer_feed(spark, rows))
    clean = {r["customer_id"]: r for r in chk.clean.collect()}
    assert set(clean) == {"C1", "C3"}
    assert (clean["C1"]["name"], clean["C1"]["email"], clean["C1"]["city"], clean["C1"]["segment"]) == (
        "Ann", "ann@example.com", "Pune", "Retail")
    assert {(r["customer_id"], r["reject_reason"]) for r in chk.rejected.collect()} == {
        ("C2", "invalid_signup_date"), (None, "null_customer_id")}


def test_accounts_and_investments(spark):
    snap = "2026-07-31"
    customers = spark.createDataFrame([("C1",)], "customer_id string")
    acct_rows = [
        ("A1", "C1", "savings", "2020-01-01", "-10.50", " active ", snap),
        ("A2", "C9", "Savings", "2020-01-01", "10.00", "ACTIVE", snap),
        ("A3", "C1", "Savings", "2020/01/01", "10.00", "ACTIVE", snap),
        ("A4", "C1", "Savings", "2020-01-01", "1,204.50", "ACTIVE", snap),
        ("A5", None, "Savings", "2020-01-01", "10.00", "ACTIVE", snap),
        (None, "C1", "Savings", "2020-01-01", "10.00", "ACTIVE", snap),
    ]
    acct = dimensions.check_accounts(spark.createDataFrame(acct_rows, feed_schema("account_feed")), customers)
    assert {(r["account_id"], r["reject_reason"]) for r in acct.checked.collect()} == {
        ("A1", None), ("A2", "orphan_customer"), ("A3", "invalid_open_date"), ("A4", "invalid_balance"),
        ("A5", "null_customer_id"), (None, "null_account_id")}
    a1 = acct.clean.first()
    assert (a1["account_type"], a1["balance"], a1["status"]) == ("Savings", Decimal("-10.50"), "ACTIVE")

    trade_rows = [
        ("I1", "C1", "ETF", "10", "5.50", "2025-01-01", snap),
        ("I2", "C1", "Stock", "1.5", "5.50", "2025-01-01", snap),
        ("I3", "C1", "Stock", "0", "5.50", "2025-01-01", snap),
        ("I4", "C1", "Stock", "3", "0.001", "2025-01-01", snap),
        ("I5", "C9", "Stock", "3", "5.50", "2025-01-01", snap),
        ("I6", "C1", "Stock", "3", "5.50", "01-01-2025", snap),
        ("I7", "C1", "Stock", " 7", "5.50", "2025-01-01", snap),
    ]
    inv = dimensions.check_investments(spark.createDataFrame(trade_rows, feed_schema("trade_feed")), customers)
    assert {(r["investment_id"], r["reject_reason"]) for r in inv.checked.collect()} == {
        ("I1", None), ("I2", "invalid_units"), ("I3", "invalid_units"), ("I4", "invalid_price"),
        ("I5", "orphan_customer"), ("I6", "invalid_trade_date"), ("I7", None)}
    assert {r["investment_id"]: (r["product"], r["units"]) for r in inv.clean.collect()} == {
        "I1": ("Etf", 10), "I7": ("Stock", 7)}


def test_latest_snapshot_only(spark):
    rows = [("C1", "A", "a@x", "P", "Retail", "2020-01-01", "2026-06-30"),
            ("C2", "B", "b@x", "P", "Retail", "2020-01-01", "2026-07-31")]
    chk = dimensions.check_customers(customer_feed(spark, rows))
    assert [r["customer_id"] for r in chk.clean.collect()] == ["C2"]
    assert chk.clean.select(F.max("ingest_date")).first()[0] == "2026-07-31"
