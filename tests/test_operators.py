"""Operators checked against brute-force answers on small rows."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from tallylake.operators.dedupe import keep_smallest_per_key
from tallylake.operators.joins import flag_missing_key
from tallylake.operators.ranking import equal_count_bucket, global_positions
from tallylake.plans.transactions import new_rows
from tallylake.sources.lake import OPEN_FILES, append_months, overwrite_months


def test_global_positions_match_sorted_order(spark):
    rng = random.Random(5)
    rows = [(f"c{i:04d}", Decimal(rng.choice([0, 0, 0, 5, 7, 100, 250]))) for i in range(500)]
    df = spark.createDataFrame(rows, "customer_id string, spend decimal(10,0)").repartition(7)
    got = {r["customer_id"]: r["pos"] for r in global_positions(df, [F.desc("spend"), F.asc("customer_id")], "pos").collect()}
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {cid: i + 1 for i, (cid, _) in enumerate(expected)}


def test_equal_count_buckets_like_ntile(spark):
    for n in (1, 7, 10, 23, 100):
        df = spark.range(1, n + 1).withColumnRenamed("id", "pos")
        got = [r[0] for r in df.select(equal_count_bucket(F.col("pos"), n, 10)).orderBy("pos").collect()]
        # Brute force NTILE: the first n % 10 buckets get one extra row.
        q, rem = divmod(n, 10)
        expected = []
        for b in range(1, 11):
            expected += [b] * (q + (1 if b <= rem else 0))
        assert got == expected


def test_keep_smallest_nulls_first(spark):
    df = spark.createDataFrame([("k", "b", "1"), ("k", None, "9"), ("k", "a", "0"), ("j", "z", None)],
                               "key string, a string, b string")
    got = {r["key"]: (r["a"], r["b"], r["copies"]) for r in keep_smallest_per_key(df, ["key"], ["a", "b"]).collect()}
    assert got == {"k": (None, "9", 3), "j": ("z", None, 1)}


def test_flag_missing_key_keeps_every_row(spark):
    df = spark.createDataFrame([("A1",), ("A1",), (None,), ("A9",)], "account_id string")
    known = spark.createDataFrame([("A1",)], "account_id string")
    got = sorted((r["account_id"] or "", r["bad"]) for r in flag_missing_key(df, known, "account_id", "bad").collect())
    assert got == [("", True), ("A1", False), ("A1", False), ("A9", True)]


def test_missing_keys_are_flagged_without_shuffling_the_rows(spark):
    # More known keys than may be broadcast, but few that are missing.
    df = spark.range(200).select(F.when(F.col("id") % 10 > 0, F.col("id") % 50).alias("key"), "id")
    known = spark.range(3, 50).withColumnRenamed("id", "key")
    got = flag_missing_key(df, known, "key", "bad", max_broadcast_rows=10)
    assert {r["id"]: r["bad"] for r in got.collect()} == {i: i % 10 == 0 or i % 50 < 3 for i in range(200)}
    assert "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString()


def test_rows_with_keys_of_their_own_pass_without_a_sort(spark):
    # Made-up keys: one occurs three times, null twice, the others once.
    rows = [(str(i), f"v{i}") for i in range(50)] + [("7", "v1"), ("7", None), (None, "b"), (None, "a")]
    got = keep_smallest_per_key(spark.createDataFrame(rows, "k string, a string").repartition(3), ["k"], ["a"])
    expected = {(str(i), f"v{i}", 1) for i in range(50) if i != 7} | {("7", None, 3), (None, "a", 2)}
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
    assert "LeftAnti" in got._jdf.queryExecution().executedPlan().toString()


def test_months_are_written_side_by_side(spark, tmp_path, monkeypatch):
    seen = []
    write = DataFrameWriter.parquet

    def noted(self, path, *args, **kwargs):
        seen.append(int(spark.conf.get(OPEN_FILES)))
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    before = spark.conf.get(OPEN_FILES)
    # Made-up rows over more months than a task keeps open at once.
    rows = spark.range(400).selectExpr("id", "cast(2000 + id % 4 as int) year", "cast(1 + id % 12 as int) month", "cast(id % 40 as int) other")
    rows = rows.withColumn("year", F.col("year") + F.col("other")).drop("other")
    for save in (append_months, overwrite_months):
        save(rows.coalesce(1), str(tmp_path / save.__name__))
        assert spark.read.parquet(str(tmp_path / save.__name__)).select("id", "year", "month").exceptAll(rows).isEmpty()
        assert spark.read.parquet(str(tmp_path / save.__name__)).count() == 400
    assert min(seen) > 0 and spark.conf.get(OPEN_FILES) == before


def test_new_rows_are_told_without_shuffling_them(spark):
    # Made-up transactions: a stored one in the same month, one in another month, and a new one.
    clean = spark.createDataFrame([("a", 2026, 1, "x"), ("b", 2026, 1, "y"), ("c", 2026, 2, "z")], "txn_id string, year int, month int, merchant string")
    stored = spark.createDataFrame([("a", 2026, 1), ("b", 2025, 12), ("d", 2026, 1)], "txn_id string, year int, month int")
    new = new_rows(clean, stored)
    assert sorted(r["txn_id"] for r in new.collect()) == ["b", "c"]
    assert new.columns == clean.columns
    assert "SortMergeJoin" not in new._jdf.queryExecution().executedPlan().toString()
    assert new_rows(clean, stored.limit(0)).count() == 3


def test_new_rows_of_large_batches_are_told_by_their_keys(spark):
    stored = spark.range(0, 300, 2).select(F.col("id").cast("string").alias("txn_id"), F.lit(2026).alias("year"), F.lit(1).alias("month"))
    for first, new_ids in ((0, range(1, 100, 2)), (290, [*range(291, 300, 2), *range(300, 390)])):
        clean = spark.range(first, first + 100).select(
            F.col("id").cast("string").alias("txn_id"), F.lit(2026).alias("year"), F.lit(1).alias("month"), F.col("id").alias("amount")
        )
        # Keys as hashes, then as they are with few and with many new ones.
        for bounds in ((60, 1000), (60, 10), (5, 10), (0, 0)):
            new = new_rows(clean, stored, *bounds)
            assert sorted(r["amount"] for r in new.collect()) == list(new_ids)
            if bounds == (60, 1000):
                assert "SortMergeJoin" not in new._jdf.queryExecution().executedPlan().toString()
