"""Fault injection and its audit, the layout check and the stream of stored rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallylake.plans import feed_queries as q
from tallylake.plans.quality import FAULT_BUCKETS

from conftest import data_dir


def test_every_injected_fault_is_detected(spark):
    rows = {r["fault"]: r for r in q.audit_fault_detection(spark, data_dir("sf0.01")).collect()}
    assert set(rows) == {n for n, _, _ in FAULT_BUCKETS}
    assert all(r["ok"] for r in rows.values())
    assert all(r["injected"] > 0 for r in rows.values())


def test_injected_faults_are_disjoint_and_copies_exact(spark):
    inj = q.inject_faults(spark, data_dir("sf0.01"))
    per_id = inj.groupBy("txn_id").agg(F.count(F.lit(1)).alias("n"), F.count("fault").alias("faults"))
    assert per_id.where("n > 2 or faults > 1").count() == 0
    dup = inj.where("fault = 'duplicate'").drop("fault")
    first = inj.where("fault is null").drop("fault")
    assert dup.exceptAll(first).count() == 0


def test_layout_checks_all_ok(spark):
    rows = q.layout_equivalence(spark, data_dir("sf0.001")).collect()
    assert len(rows) == 4 and all(r["ok"] for r in rows)


def test_join_cardinality_all_ok(spark):
    assert all(r["ok"] for r in q.check_join_cardinality(spark, data_dir("sf0.01")).collect())
