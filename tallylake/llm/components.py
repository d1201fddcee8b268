"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.llm.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node it sees."""
    both = links.union(links.select("b", "a")).toDF("node", "near")
    least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
    return both.where("near > node").join(least, "node").select(F.col("near").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    rest = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return rest.union(least)


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has two columns of one orderable type; direction, repeats, links
    of a node to itself and nulls don't matter.  Returns ``node, component``
    for every node with a link to another; an empty table gives an empty one.
    Each step only aggregates and joins, so a node with very many links is
    folded before the shuffle; steps grow with the logarithm of a component's
    length.
    """
    a, b = (F.col(c) for c in links.columns)
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = state
        links = stored(_small_star(_large_star(links).distinct()).distinct(), "links")
