"""Physical plan properties the jobs rely on at scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallylake.operators.joins import lookup_join
from tallylake.plans import transactions
from tallylake.plans.layers import FeedLayers

from conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedupe_folds_on_the_map_side_before_the_shuffle(spark):
    L = FeedLayers.from_folder(spark, data_dir("sf0.001"))
    text = plan(transactions.check_transactions(L.txn_feed, L.accounts).checked)
    exchange = text.index("Exchange hashpartitioning(ingest_date")
    # The partial aggregate sits below (after, in the printed tree) the exchange on the key.
    assert "partial_min(struct(account_id" in text[exchange:]


def test_feed_scans_prune_columns_and_push_filters(spark):
    L = FeedLayers.from_folder(spark, data_dir("sf0.001"))
    df = L.txn_feed.where(F.col("ingest_date") == "2026-07-08").select("txn_id", "amount")
    text = plan(df)
    assert "PushedFilters: [IsNotNull(ingest_date), EqualTo(ingest_date,2026-07-08)]" in text
    assert "ReadSchema: struct<txn_id:string,amount:string,ingest_date:string>" in text


def test_lookup_join_strategy_follows_the_size_check(spark):
    big = spark.range(1000).select(F.concat(F.lit("A"), (F.col("id") % 10).cast("string")).alias("k"))
    small = spark.createDataFrame([(f"A{i}", i) for i in range(10)], "k string, v int")
    assert "BroadcastHashJoin" in plan(lookup_join(big, small, "k", max_broadcast_rows=100))
    forced = plan(lookup_join(big, small, "k", max_broadcast_rows=5))
    assert "SortMergeJoin" in forced and "BroadcastHashJoin" not in forced
