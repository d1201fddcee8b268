"""A Merkle manifest of a table: one root hash, and for every row a proof.

Rows are hashed into leaves and numbered in key order within their part of the
table.  Each aligned block of leaves keeps a tree level as one string of joined
hex digests: fixed-width substrings of it are hashed into the next level, and
the substrings beside a row's ancestors are the row's proof.  The top hashes of
the blocks are the leaves of a tree one block higher, up to one root per part
and one for the whole table.  A block holds a fixed number of leaves, so no
task sees more of a part than that, however large the part is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.llm.storage import broadcast_within, stored

# Leaves of a block: a whole number of levels, few enough to cut substrings cheaply.
LEVELS = 8
WIDTH = 2**LEVELS
DIGEST = 64


def row_hash(*columns: Column) -> Column:
    """SHA-256 of a row's values, each with its length in bytes, so that no two rows read alike; null is ``-``."""

    def field(c: Column) -> Column:
        text = c.cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def _numbered(rows: DataFrame, part: str, order: list[str]) -> DataFrame:
    """Add ``position`` (from 0) within a part, in order, and ``total``, the rows of the part.

    Range partitioning splits a part of any size over tasks; the rows that each
    task holds of a part, one number per task and part, give the offsets.
    """
    sort = [F.col(c).asc_nulls_first() for c in (part, *order)]
    rows = stored(rows.orderBy(*sort).withColumn("_task", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()), "leaves")
    runs = rows.groupBy("_task", part).agg(F.min("_row").alias("_first"), F.count("_row").alias("_n"))
    every = Window.partitionBy(part)
    earlier = every.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")
    runs = runs.select(F.col("_task").alias("_t"), F.col(part).alias("_p"), shift.alias("_shift"), F.sum("_n").over(every).alias("total"))
    rows = rows.join(broadcast_within(runs), (F.col("_task") == F.col("_t")) & F.col(part).eqNullSafe(F.col("_p")))
    return rows.withColumn("position", F.col("_row") + F.col("_shift")).drop("_task", "_row", "_t", "_p", "_shift")


def _parents(level: Column) -> Column:
    """Hashes of every two neighbouring digests of a level; a last single one is hashed alone."""
    pairs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (2 * DIGEST)).cast("int"))
    return F.array_join(F.transform(pairs, lambda i: F.sha2(F.substring(level, i * 2 * DIGEST + 1, F.lit(2 * DIGEST)), 256)), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Trees over rows of ``part, position, total, node`` and an ``item`` to carry along.

    Returns blocks of up to WIDTH nodes: ``part``, ``block``, ``items``,
    ``levels`` (the joined digests of each level), ``above`` (the proof of the
    block's own top hash) and ``top``, the root of the part.
    """
    block = F.floor(F.col("position") / WIDTH).alias("block")
    grouped = nodes.groupBy("part", block).agg(F.sort_array(F.collect_list(F.struct("position", "node", "item"))).alias("nodes"), F.max("total").alias("total"))
    whole = F.col("total") <= WIDTH

    def climb(levels: Column, _: Column) -> Column:
        last = F.element_at(levels, -1)
        return F.when(whole & (F.length(last) == DIGEST), levels).otherwise(F.concat(levels, F.array(_parents(last))))

    leaves = F.array(F.array_join(F.col("nodes.node"), ""))
    levels = F.aggregate(F.sequence(F.lit(1), F.lit(LEVELS)), leaves, climb)
    blocks = stored(grouped.select("part", "block", "total", F.col("nodes.item").alias("items"), levels.alias("levels")), "blocks")
    blocks = blocks.withColumn("top", F.element_at("levels", -1))
    tall = blocks.where(~whole)
    if tall.isEmpty():
        return blocks.withColumn("above", F.array().cast("array<struct<sibling:string,on_left:boolean>>"))
    total = F.ceil(F.col("total") / WIDTH).alias("total")
    higher = _proofs(_blocks(tall.select("part", F.col("block").alias("position"), total, F.col("top").alias("node"), F.col("block").alias("item"))))
    higher = higher.select(F.col("part").alias("_p"), F.col("item").alias("_b"), F.col("proof").alias("above"), F.col("top").alias("_top"))
    joined = blocks.join(higher, F.col("part").eqNullSafe(F.col("_p")) & (F.col("block") == F.col("_b")), "left")
    above = F.coalesce("above", F.array().cast("array<struct<sibling:string,on_left:boolean>>"))
    return joined.withColumn("above", above).withColumn("top", F.coalesce("_top", "top")).drop("_p", "_b", "_top")


def _proofs(blocks: DataFrame) -> DataFrame:
    """One row per item of the blocks: ``part, item, proof, top``."""

    def sibling(place: Column, level: Column) -> Column:
        at = F.call_function("shiftright", place, level)
        beside = F.substring(F.element_at("levels", level + 1), at.bitwiseXOR(F.lit(1)) * DIGEST + 1, F.lit(DIGEST))
        return F.struct(beside.alias("sibling"), (at.bitwiseAND(F.lit(1)) == 1).alias("on_left"))

    items = blocks.select("part", "levels", "above", "top", F.posexplode("items").alias("place", "item"))
    # One step for each level below the block's top; a block of one leaf has none.
    steps = F.filter(F.sequence(F.lit(0), F.lit(LEVELS - 1)), lambda k: k < F.size("levels") - 1)
    own = F.transform(steps, lambda k: sibling(F.col("place"), k))
    return items.select("part", "item", F.concat(own, "above").alias("proof"), "top")


def folded(proof: Column, leaf: Column) -> Column:
    """The root that a leaf and its proof lead to."""

    def step(node: Column, s: Column) -> Column:
        return F.sha2(F.when(s["on_left"], F.concat(s["sibling"], node)).otherwise(F.concat(node, s["sibling"])), 256)

    return F.aggregate(proof, leaf, step)


def merkle_manifest(leaves: DataFrame, part: str, key: str, leaf: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to a table of leaf hashes.

    Leaves of each ``part`` are ordered by ``key`` and, if keys repeat, by their
    hash; every two consecutive nodes become the SHA-256 of their joined hex
    digests, a last single one that of its own, until one is left, the part's
    ``subroot``.  The subroots, ordered by part, lead to ``root`` in the same
    way.  ``proof`` lists the siblings from the leaf up to the root, each with
    its side; an empty sibling stands for a node without one.

    Null parts form a part of their own, which comes first, and null keys come
    first in their part.  Repeated rows are leaves of their own.  Other columns
    come back unchanged, but for those named like the added ones, which are
    replaced.  A single leaf is its own root; an empty table gives an empty result.
    """
    names = F.struct(*(F.col(c) for c in leaves.columns if c not in ("subroot", "root", "proof")))
    given = leaves.select(F.col(part).alias("part"), F.col(key).alias("key"), F.col(leaf).alias("node"), names.alias("item"))
    trees = _blocks(_numbered(given, "part", ["key", "node"]))
    parts = trees.where("block = 0").select(F.lit(0).alias("all"), "part", F.col("top").alias("node"))
    tops = _numbered(parts, "all", ["part"]).select(F.col("all").alias("part"), "position", "total", "node", F.col("part").alias("item"))
    tops = stored(_proofs(_blocks(tops)).select(F.col("item").alias("_p"), F.col("proof").alias("_proof"), F.col("top").alias("root")), "roots")
    rows = _proofs(trees).join(broadcast_within(tops), F.col("part").eqNullSafe(F.col("_p")))
    return rows.select("item.*", F.col("top").alias("subroot"), "root", F.concat("proof", "_proof").alias("proof"))


def documents_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of the ``documents`` table, one part per language, tried on rows tampered with.

    One document in seven, picked by a checksum of its id, claims one character
    more than it has.  ``verified`` tells whether the claimed row still leads
    to the root.
    """

    def leaf(n_chars: Column) -> Column:
        return row_hash(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    documents = spark.read.parquet(f"{folder}/documents.parquet")
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, leaf(F.col("n_chars") + 1))
    leaves = documents.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"), tampered.alias("claimed"))
    rows = merkle_manifest(leaves, part="lang", key="doc_id")
    siblings = F.array_join(F.transform("proof", lambda s: s["sibling"]), "")
    rows = rows.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded(F.col("proof"), F.coalesce("claimed", "leaf")).alias("folded_root"))
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))
