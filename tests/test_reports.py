"""Reports on derived layers: approximate reports within their bounds, plans
that prune partitions and stay on the JVM."""

from __future__ import annotations

from pyspark.sql import functions as F
import pytest
from tallylake.plans import feed_queries as q
from tallylake.plans import reports
from tallylake.plans.layers import FeedLayers
from tallylake.sources.lake import read_table

from conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_approx_segment_customers_within_ten_percent(spark):
    folder = data_dir("sf0.01")
    est = {r["segment"]: r for r in q.approx_segment_customers(spark, folder).collect()}
    exact = {r["segment"]: r for r in q.segment_profile(spark, folder).collect()}
    assert set(est) == set(exact)
    for seg, r in exact.items():
        assert abs(est[seg]["customers_est"] - r["customers"]) <= 0.1 * r["customers"]
        assert est[seg]["total_spend"] == r["total_spend"]


def _exact_positions(placed):
    rows = sorted(((r["spend"], r["customer_id"], r["decile"]) for r in placed.collect()), key=lambda r: (-r[0], r[1]))
    return rows


def test_approx_deciles_respect_position_bounds(spark):
    L = FeedLayers.from_folder(spark, data_dir("sf0.01"))
    rows = _exact_positions(reports.approx_decile_placement(L.monthly_spend, accuracy=150))
    n = len(rows)
    assert n > 150
    deciles = [d for _, _, d in rows]
    q, rem = divmod(n, 10)
    start = 0
    for d in range(1, 11):
        size = q + (1 if d <= rem else 0)
        # Exact positions of decile d widened by 1% of n on each side.
        lo, hi = start + 1 - 0.01 * n, start + size + 0.01 * n
        assert all(lo <= i + 1 <= hi for i, dd in enumerate(deciles) if dd == d)
        start += size
    approx = reports.approx_spend_deciles(L.monthly_spend).collect()
    exact = {r["decile"]: r["customers"] for r in reports.spend_concentration(L.monthly_spend).collect()}
    assert all(abs(r["customers"] - exact[r["decile"]]) <= 0.02 * n for r in approx)


def scan_metrics(df) -> list[dict]:
    """Run ``df`` and return the metrics of its Parquet scans."""
    df.collect()

    def walk(node):
        yield node
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            yield from walk(node.executedPlan())
        elif name.endswith("QueryStageExec"):
            yield from walk(node.plan())
        kids = node.children()
        for i in range(kids.size()):
            yield from walk(kids.apply(i))

    out = []
    for n in walk(df._jdf.queryExecution().executedPlan()):
        if n.getClass().getSimpleName() == "FileSourceScanExec":
            m = n.metrics()
            out.append({k: m.get(k).get().value() for k in ("numFiles", "numPartitions") if m.contains(k)})
    return out


def test_period_queries_open_only_requested_months(spark):
    lake, _ = q.shared_lake(spark, data_dir("sf0.001"))
    fact = read_table(spark, lake, "fact_transactions")
    for fn, months in ((reports.period_spend_by_category, 3), (reports.period_top_customers, 9),
                       (reports.period_segment_volume, 6)):
        assert [m["numPartitions"] for m in scan_metrics(fn(fact))] == [months]
    monthly = read_table(spark, lake, "monthly_spend_by_customer")
    assert [m["numPartitions"] for m in scan_metrics(reports.period_top_customers_from_mart(monthly))] == [9]
    stored = q.read_month_partitions(spark, data_dir("sf0.001"))
    assert [m["numPartitions"] for m in scan_metrics(stored)] == [3]


def test_no_python_in_report_plans(spark):
    L = FeedLayers.from_folder(spark, data_dir("sf0.001"))
    for df in (reports.monthly_volume(L.fact), reports.top_customers(L.monthly_spend), L.stored,
               reports.outlier_transactions(L.fact), reports.category_share(L.category_monthly)):
        text = plan_text(df)
        assert "Python" not in text and "ArrowEval" not in text


def test_spend_concentration_buckets(spark):
    L = FeedLayers.from_folder(spark, data_dir("sf0.001"))
    rows = reports.spend_concentration(L.monthly_spend).collect()
    n = L.monthly_spend.select("customer_id").distinct().count()
    sizes = [r["customers"] for r in rows]
    assert sum(sizes) == n and max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)
    assert abs(sum(r["pct_of_total"] for r in rows) - 100.0) < 0.6


def test_period_forms_agree_within_a_month(spark):
    rows = [("C1", "Fuel", "DEBIT", 2026, 1, "2026-01-14", "10.00"), ("C1", "Fuel", "DEBIT", 2026, 1, "2026-01-15", "20.00"),
            ("C2", "Fuel", "CREDIT", 2026, 2, "2026-02-01", "40.00"), ("C2", "Rent", "DEBIT", 2026, 2, "2026-02-09", "80.00")]
    fact = spark.createDataFrame(rows, "customer_id string, category string, txn_type string, year int, month int, txn_date string, amount string")
    fact = fact.withColumn("txn_date", F.col("txn_date").cast("date")).withColumn("amount", F.col("amount").cast("decimal(14,2)"))
    for by_partition in (True, False):
        got = reports.period_spend_by_category(fact, "2026-01-15", "2026-02-09", by_partition).collect()
        assert [(r["category"], str(r["total_spend"]), r["txns"]) for r in got] == [("Fuel", "20.00", 1)]
    with pytest.raises(ValueError):
        reports.period_top_customers_from_mart(fact, "2026-01-15", "2026-03-01")
