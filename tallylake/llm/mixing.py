"""Mixing sources to target weights by hash thresholds.

A document's hash places it in one of 4096 buckets, and in one of 4096 cells
of that bucket.  Word totals per source and bucket show in which bucket the
source's budget runs out; only that bucket is looked at by cell.  A document
is taken when its hash lies below the source's threshold, so nothing is
sorted, reruns agree, and a larger budget only adds documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.llm.storage import broadcast_within, stored

WORD = r"[^\x20\x09-\x0D]+"
CELLS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def _place(id_col: str) -> Column:
    """The document's hash as a number below 4096 * 4096."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(id_col)), 40)


def _key(source_col: str) -> Column:
    """The source as a key that is never null and sorts null last."""
    return F.coalesce(F.concat(F.lit("0"), F.col(source_col).cast("string")), F.lit("1"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words to take of each source: adds ``target`` to ``key, source_size``.

    The windows run over one small row per source.
    """
    turn = F.row_number().over(Window.orderBy("key")) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most))
    # Sources reach their caps in the order of cap to weight.  What is left per
    # weight after the first k caps is largest at the k that end up capped.
    order = Window.orderBy(F.col("cap") / F.col("weight"), "key")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    capped = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = ranked.withColumn("level", (F.sum("source_size").over(whole) * float(share) - capped) / others)
    return levels.withColumn("level", F.max("level").over(whole)).select("key", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))


def mixing_plan(sized: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Per source ``key``: its words, target, whole passes over it, and the threshold of one pass more.

    ``sized`` has the columns of ``sized_documents``.  Sources, ordered by
    code point with null last, weigh ``weights`` in turn and share ``share``
    times all words; no target exceeds ``most`` times its source's words, and
    the excess goes to the others by weight.
    """
    buckets = stored(sized.groupBy("key", F.shiftrightunsigned("place", 12).alias("bucket")).agg(F.sum("size").alias("words")), "buckets")
    targets = source_targets(buckets.groupBy("key").agg(F.sum("words").alias("source_size")), weights, share, most)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    targets = targets.withColumn("passes", passes).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    targets = stored(targets, "targets")

    by_bucket = Window.partitionBy("key").orderBy("bucket")
    run = buckets.withColumn("upto", F.sum("words").over(by_bucket)).join(broadcast_within(targets), "key")
    edge = run.where("rest > 0 and upto - words < rest and upto >= rest").select("key", "bucket", (F.col("rest") - F.col("upto") + F.col("words")).alias("left"))
    edge = stored(edge, "edges")
    cells = sized.withColumn("bucket", F.shiftrightunsigned("place", 12)).join(broadcast_within(edge), ["key", "bucket"])
    cells = cells.groupBy("key", "bucket", "left", (F.col("place") % CELLS).alias("cell")).agg(F.sum("size").alias("words"))
    # The last cell is taken if that comes nearer to the target than leaving it.
    cells = cells.withColumn("upto", F.sum("words").over(Window.partitionBy("key").orderBy("cell")))
    taken = F.max(F.when(F.col("upto") - F.col("words") / 2 <= F.col("left"), F.col("cell") + 1))
    edges = cells.groupBy("key").agg((F.first("bucket") * CELLS + F.coalesce(taken, F.lit(0))).alias("threshold"))
    return targets.join(edges, "key", "left").select("key", "source_size", "target", "passes", F.coalesce("threshold", F.lit(0)).alias("threshold"))


def sized_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Each row's source key, word count and place, written once; the texts are not read again."""
    return stored(documents.select(F.col(id_col).alias("doc_id"), _key(source_col).alias("key"), word_count(F.col(text_col)).alias("size"), _place(id_col).alias("place")), "sizes")


def copies_taken() -> Column:
    """How often a row is taken, beside its ``place`` and its source's plan."""
    return F.col("passes") + (F.col("place") < F.col("threshold")).cast("bigint")


def mix_sources(documents: DataFrame, plan: DataFrame, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """The mixed corpus: every row as often as ``plan`` takes it, with its own columns.

    Rows that repeat an id are taken or left together; a null id or source is
    a value like any other.  Rows without words cost nothing and follow their
    hash.  An empty table gives an empty mix.
    """
    own = F.struct(*documents.columns).alias("row")
    placed = documents.select(own, _key(source_col).alias("key"), _place(id_col).alias("place"))
    taken = placed.join(broadcast_within(plan), "key").withColumn("copies", copies_taken()).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of half as many words again takes of each row of ``documents``."""
    sized = sized_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    rows = sized.join(broadcast_within(mixing_plan(sized)), "key")
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * copies_taken()).alias("taken"))
