"""Extract readers, the one-batch-at-a-time load, full refresh and the two streams."""

from __future__ import annotations

import os
from tallylake.plans.layers import FeedLayers
from tallylake.plans.loads import build_curated_layer, load_transaction_batches, refresh_dimensions
from tallylake.sources.feeds import CUSTOMER_COLUMNS, read_csv_extracts, read_jsonl_extracts
from tallylake.sources.lake import read_table
from tallylake.sources.ledger import ledger


def write_text_extracts(root):
    """Made-up extracts: odd but valid text, nulls beside empty values, a row of nulls and an unreadable line."""
    texts = {
        "transactions/ingest_date=2026-07-01/a.csv": 'txn_id,account_id,txn_date,amount,txn_type,category,merchant\n'
        'T1,A1,2026-06-01,12.40,DEBIT,"",\n"T2","A1","2026-06-02"," 3.00 ","CREDIT","Rent","  Tab\there, ""quoted"" \\ é "\n,,,,,,\n',
        "transactions/ingest_date=2026-07-08/b.csv": "txn_id,account_id,txn_date,amount,txn_type,category,merchant\nT3,A9,2026-07-01,1.00,DEBIT,Rent,M\n",
        "accounts/ingest_date=2026-06-30/a.csv": "account_id,customer_id,account_type,open_date,balance,status\nA1,C1,savings,2020-01-01,10.00,active\n",
        "trades/ingest_date=2026-06-30/a.csv": "investment_id,customer_id,product,units,price,trade_date\nI1,C1,stock,5,2.00,2025-01-01\n",
        "customers/ingest_date=2026-06-30/a.json": '{"customer_id":"C1","name":"Ann","email":"","city":null,"segment":"retail","signup_date":"2020-01-01"}\n{broken\n',
    }
    for name, text in texts.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8")


def test_text_extracts_keep_exact_values(spark, tmp_path):
    write_text_extracts(tmp_path)
    rows = {r["txn_id"]: tuple(r)[1:8] for r in FeedLayers.from_extracts(spark, str(tmp_path)).txn_feed.collect()}
    assert rows == {
        "T1": ("A1", "2026-06-01", "12.40", "DEBIT", "", None, "2026-07-01"),
        "T2": ("A1", "2026-06-02", " 3.00 ", "CREDIT", "Rent", '  Tab\there, "quoted" \\ é ', "2026-07-01"),
        "T3": ("A9", "2026-07-01", "1.00", "DEBIT", "Rent", "M", "2026-07-08"),
        None: (None, None, None, None, None, None, "2026-07-01"),
    }


def test_command_builds_a_lake_from_text_extracts(spark, tmp_path, capsys):
    from tallylake.__main__ import main

    write_text_extracts(tmp_path / "landing")
    main(["--extracts", str(tmp_path / "landing"), "--lake", str(tmp_path / "lake"), "--database", "lake_from_text"])
    counts = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert [counts[t] for t in ("fact_transactions", "rejected_transactions", "customers", "rejected_customers", "portfolio_summary")] == ["2", "2", "1", "1", "1"]
    found = {(r["reject_reason"], r["source_file"].rsplit("/", 1)[-1]) for r in read_table(spark, str(tmp_path / "lake"), "rejected_transactions").collect()}
    assert found == {("null_txn_id", "a.csv"), ("orphan_account", "b.csv")}


def test_jsonl_extracts_keep_unreadable_lines(spark, tmp_path):
    folder = tmp_path / "raw" / "customers" / "ingest_date=2026-07-31"
    folder.mkdir(parents=True)
    # Made-up customer lines for the test, one of them unreadable.
    (folder / "part-0.json").write_text(
        '{"customer_id": "C1", "name": "Ann", "email": "a@example.com", "city": "Pune", '
        '"segment": "Retail", "signup_date": "2020-01-01"}\n'
        "{not json\n"
    )
    rows = read_jsonl_extracts(spark, str(tmp_path / "raw" / "customers"), CUSTOMER_COLUMNS).collect()
    assert len(rows) == 2
    assert sorted((r["customer_id"] or "", r["ingest_date"]) for r in rows) == [("", "2026-07-31"), ("C1", "2026-07-31")]


def test_flat_folder_extracts_get_the_given_date(spark, tmp_path):
    folder = tmp_path / "flat"
    folder.mkdir()
    # Made-up account lines for the test.
    (folder / "accounts.csv").write_text(
        "account_id,customer_id,account_type,open_date,balance,status\nA1,C1,Savings,2020-01-01,10.00,ACTIVE\n"
    )
    from tallylake.sources.feeds import ACCOUNT_COLUMNS

    rows = read_csv_extracts(spark, str(folder), ACCOUNT_COLUMNS, ingest_date="2026-07-31").collect()
    assert [(r["account_id"], r["ingest_date"]) for r in rows] == [("A1", "2026-07-31")]
    assert rows[0]["source_file"].endswith("accounts.csv")
