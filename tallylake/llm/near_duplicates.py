"""Near-duplicate documents by MinHash, banding and exact confirmation.

Documents with the same shingle set fold into one class first, so copies cost
one row each from then on.  The minima of many universal hash functions, in
bands, put similar classes into common buckets.  A bucket proposes links from
its members to a few pivots instead of all its pairs; signatures drop the
hopeless ones and the full shingle sets confirm the rest.  Pairs that share a
bucket but still lie in different components are then compared as well, so
leaving out pairs inside a component loses no link between components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm.components import connected_components
from tallylake.llm.hashing import mix, pieces, powers, shingle_sets
from tallylake.llm.storage import stored

BANDS, ROWS = 32, 5
MINIMA = 512
# Each constant gives a third of the buckets another order, and so another pivot.
PIVOT_ORDERS = (0, 0x2545F4914F6CDD1D, 0x5851F42D4C957F2D)
_rng = np.random.default_rng(5)
_FACTORS = _rng.integers(0, 2**31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_TERMS = _rng.integers(0, 2**32, MINIMA, dtype=np.uint32)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Minimum of each universal hash function over a shingle set."""
    low = np.full(MINIMA, 2**32 - 1, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(values), 2048):
        hashed = _FACTORS[:, None] * values[None, i : i + 2048] + _TERMS[:, None]
        np.minimum(low, hashed.min(axis=1), out=low)
    return low


def _features(words: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, buf, off in pieces(batch.column(1)):
                rows = []
                for shingles in shingle_sets(buf, off, words):
                    if not len(shingles):
                        rows.append((0, 0, 0, None, None))
                        continue
                    low = signature(shingles)
                    bands = (low[: BANDS * ROWS].reshape(BANDS, ROWS) * powers(ROWS + 1)[1:]).sum(axis=1, dtype=np.uint64)
                    bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
                    packed = ((low & np.uint32(15)).astype(np.uint64).reshape(-1, 16) << np.arange(0, 64, 4, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
                    keys = shingles.sum(dtype=np.uint64), mix(~shingles).sum(dtype=np.uint64)
                    rows.append((len(shingles), *(int(k.astype(np.int64)) for k in keys), packed.view(np.int64), bands.view(np.int64)))
                n, k1, k2, low, bands = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(n, pa.int64()), pa.array(k1, pa.int64()), pa.array(k2, pa.int64()), pa.array(low, pa.list_(pa.int64())), pa.array(bands, pa.list_(pa.int64()))],
                    names=["id", "n", "k1", "k2", "minima", "bands"],
                )

    return of


def _shingles(words: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, buf, off in pieces(batch.column(1)):
                sets = [s.view(np.int64) for s in shingle_sets(buf, off, words)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])

    return of


def _may_be_similar(a: Column, b: Column, percent: int) -> Column:
    """Whether two signatures allow the wanted similarity.

    Of each minimum four bits are kept.  They differ in more places than this
    allows, six standard deviations above the expected number, for about one
    in a billion pairs that are similar enough.
    """
    differ = (1 - percent / 100) * 15 / 16
    most = int(MINIMA * differ + 6 * (MINIMA * differ * (1 - differ)) ** 0.5)

    def places(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        return F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))

    return F.aggregate(F.zip_with(a, b, places), F.lit(0), lambda total, n: total + n) <= most


def _sizes_fit(a: str, b: str, percent: int) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _star_pairs(buckets: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs of each bucket's members with the bucket's pivot."""
    order = F.element_at(F.array(*map(F.lit, PIVOT_ORDERS)), (F.pmod("value", F.lit(len(PIVOT_ORDERS))) + 1).cast("int"))
    pivots = buckets.groupBy("value").agg(F.min(F.col("id").bitwiseXOR(order)).alias("first"))
    pairs = buckets.join(pivots.select("value", F.col("first").bitwiseXOR(order).alias("pivot")), "value").where("id != pivot")
    pairs = pairs.select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct()
    for end in ("a", "b"):
        pairs = pairs.join(classes.select("id", "n", "minima").toDF(end, f"n_{end}", f"minima_{end}"), end)
    return pairs.where(_sizes_fit("n_a", "n_b", percent)).where(_may_be_similar(F.col("minima_a"), F.col("minima_b"), percent)).select("a", "b")


def _pairs_across(buckets: DataFrame, classes: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a bucket, lie in different components and may be similar."""
    own = classes.select("id", "n", "minima", "bands").join(components.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    labelled = buckets.join(own.select("id", "component"), "id")
    mixed = labelled.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    left = stored(buckets.join(mixed.select("value"), "value", "left_semi").join(own, "id"), "buckets")
    right = left.toDF(*(f"{c}_b" for c in left.columns))
    fits = (F.col("value") == F.col("value_b")) & (F.col("component") < F.col("component_b")) & _sizes_fit("n", "n_b", percent)
    # Of the buckets that a pair shares, only the one with the smallest value proposes it.
    once = F.array_min(F.array_intersect("bands", "bands_b")) == F.col("value")
    pairs = left.join(right, fits & _may_be_similar(F.col("minima"), F.col("minima_b"), percent) & once)
    return pairs.select(F.least("id", "id_b").alias("a"), F.greatest("id", "id_b").alias("b")).distinct()


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    wanted = pairs.select("a").union(pairs.select("b")).distinct().toDF("id")
    sets = stored(texts.join(wanted, "id", "left_semi").mapInArrow(_shingles(words), "id bigint, shingles array<bigint>"), "shingles")
    for end in ("a", "b"):
        pairs = pairs.join(sets.toDF(end, f"set_{end}"), end)
    both = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.where(both * 100 >= (F.size("set_a") + F.size("set_b") - both) * percent).select("a", "b")


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingles overlap by ``percent`` or more.

    Words are runs of characters other than ASCII white space, with A-Z lower
    case; a document's set holds its distinct ``words``-word shingles, or its
    whole word sequence if it has fewer.  Two documents are linked when
    100 * intersection >= percent * union.  Returns for every row the id,
    ``n_shingles``, ``component_id`` (the smallest id reachable by links) and
    ``kept`` (true for that smallest one).

    Null, empty and blank texts have no shingles and stand alone.  Rows that
    repeat an id are one document to the links and share its result.  A null
    id is never linked: its component is null and it is kept.  Other columns
    are ignored; an empty table gives an empty result.
    """
    texts = documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    schema = "id bigint, n bigint, k1 bigint, k2 bigint, minima array<bigint>, bands array<bigint>"
    features = stored(texts.mapInArrow(_features(words), schema), "minhash")
    same = ["n", "k1", "k2"]
    first = features.where("n > 0 and id is not null").groupBy(*same).agg(F.min("id").alias("first"))
    first = stored(first, "classes")
    classes = stored(features.join(first.withColumnRenamed("first", "id"), [*same, "id"], "left_semi").dropDuplicates([*same, "id"]), "classes")
    every = classes.select("id", F.explode("bands").alias("value"))
    shared = every.groupBy("value").agg(F.count("id").alias("members")).where("members > 1").select("value")
    buckets = stored(every.join(shared, "value"), "buckets")

    tried = stored(_star_pairs(buckets, classes, percent), "pairs")
    links = stored(_confirmed(tried, texts, words, percent), "links")
    components = connected_components(links)
    rest = stored(_pairs_across(buckets, classes, components, percent).join(tried, ["a", "b"], "left_anti"), "pairs")
    if not rest.isEmpty():
        components = connected_components(links.union(_confirmed(rest, texts, words, percent)))
    found = first.join(components.withColumnRenamed("node", "first"), "first", "left").select(*same, F.coalesce("component", "first").alias("component_id"))
    rows = features.select("id", *same).join(found, same, "left").withColumn("component_id", F.coalesce("component_id", "id"))
    rows = rows.withColumn("component_id", F.when(F.col("id").isNotNull(), F.col("component_id")))
    kept = F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))
    return rows.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), "component_id", kept.alias("kept"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates of the ``documents`` table at 85 percent shared five-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), percent=85)
