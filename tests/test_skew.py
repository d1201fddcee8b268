"""Hot keys: the shuffled and spread join paths give the default answers."""

from __future__ import annotations

from pyspark.sql import functions as F
from tallylake.operators.joins import  lookup_join
from tallylake.operators.dedupe import keep_smallest_per_key

SPREAD = {"max_broadcast_rows": 0}
SHUFFLED = {"max_broadcast_rows": 0, "split_hot_keys": False}


def test_one_key_with_a_third_of_all_rows(spark):
    # Made-up rows: one key repeated across a third of the input, with varying values.
    rows = [("HOT", f"v{i % 97:03d}", str(i)) for i in range(3000)] + [(f"K{i}", "v", str(i)) for i in range(6000)]
    df = spark.createDataFrame(rows, "k string, a string, b string").repartition(8)
    got = {r["k"]: (r["a"], r["b"], r["copies"]) for r in keep_smallest_per_key(df, ["k"], ["a", "b"]).collect()}
    assert got["HOT"] == ("v000", "0", 3000)
    assert len(got) == 6001


def test_keys_of_different_types_still_meet(spark):
    large, lookup = spark.range(50).select((F.col("id") % 2).cast("int").alias("k"), "id"), spark.range(2).select(F.col("id").alias("k"))
    assert lookup_join(large, lookup, "k", max_broadcast_rows=0).count() == 50
