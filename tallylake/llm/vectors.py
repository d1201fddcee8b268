"""Nearest neighbours by randomly rotated one-bit codes.

Every vector is turned by one random rotation and keeps only the signs of its
coordinates, with two correction scalars: its length and the inner product of
its direction with the code.  They give an estimate of any inner product and a
bound on its error.  Queries meet all vectors block by block; a vector is
compared exactly only if its upper bound reaches the k-th best lower bound of
its block, so codes decide what is looked at and exact products decide the
result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.llm.storage import stored


def rotation(size: int, seed: int = 11) -> np.ndarray:
    """A random rotation, the same for every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def _coded(size: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(size)
        for batch in batches:
            vectors = _matrix(batch.column(1), size)
            length = np.linalg.norm(vectors, axis=1)
            turned = (vectors / length[:, None]) @ turn.T
            codes = np.packbits(turned > 0, axis=1)
            fit = np.abs(turned).sum(axis=1) / np.sqrt(size)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(length), pa.array(fit)], names=["id", "vector", "code", "length", "fit"])

    return of


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    flat = column.combine_chunks().flatten() if isinstance(column, pa.ChunkedArray) else column.flatten()
    return np.asarray(flat, np.float64).reshape(-1, size)


def _search(size: int, k: int, deviations: float):
    def of(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if queries.num_rows and rows.num_rows:
            asked, ids = queries["id"].to_numpy(), rows["id"].to_numpy()
            wanted, vectors = _matrix(queries["vector"], size), _matrix(rows["vector"], size)
            length, fit = rows["length"].to_numpy(), rows["fit"].to_numpy()
            packed = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
            signs = np.unpackbits(packed, axis=1, count=size).astype(np.float32) * 2 - 1
            turned = (wanted @ rotation(size).T).astype(np.float32)
            error = deviations * np.sqrt(np.maximum(1 - fit**2, 0)) / fit / np.sqrt(max(size - 1, 1)) * length
            for query, vector, direction in zip(asked, wanted, turned, strict=True):
                about = (signs @ direction) * (length / fit / np.sqrt(size))
                room = error * np.linalg.norm(vector)
                others = ids != query
                low = np.where(others, about - room, -np.inf)
                least = np.partition(low, -k)[-k] if len(low) > k else -np.inf
                near = np.flatnonzero(others & (about + room >= least))
                score = (vectors[near] * vector).sum(axis=1)
                best = near[np.lexsort((ids[near], -score))[:k]]
                found.append((np.full(len(best), query), ids[best], (vectors[best] * vector).sum(axis=1)))
        columns = zip(*found, strict=True) if found else ([np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)])
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, columns), strict=True)))

    return of


def usable(vector: Column) -> Column:
    """Whether a vector is neither null, empty nor zero and has only finite components."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, deviations: float = 3.0, block: int = 16_384, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for every query row.

    Returns ``query_id, rank, vec_id, score``; ties go to the smaller id and
    the query's own id is left out.  Codes cover every row; ``deviations``
    widens the error bound (three keep nearly all true neighbours).  Vectors
    that aren't ``usable``, or not as long as most usable ones, and null ids
    take no part.  Rows that repeat an id each count.  Fewer candidates than
    ``k`` give fewer rows; an empty table gives none.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asked"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector")))
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.count_if("asked").alias("asked")).orderBy(F.desc("n"), "size").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    size, n_rows, n_asked = sizes
    rows = rows.where(F.size("vector") == size)
    coded = stored(rows.select("id", "vector").mapInArrow(_coded(size), "id bigint, vector array<double>, code binary, length double, fit double"), "codes")

    # Each block of queries meets each block of rows in one task.
    n_row_blocks, n_query_blocks = ceil(n_rows / block), max(1, ceil(n_asked / (block // 8)))

    def own_block(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def all_blocks(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    held = coded.withColumn("r", own_block(n_row_blocks)).withColumn("q", all_blocks(n_query_blocks))
    asked = rows.where("asked").select("id", "vector").withColumn("q", own_block(n_query_blocks)).withColumn("r", all_blocks(n_row_blocks))
    found = asked.groupBy("q", "r").cogroup(held.groupBy("q", "r")).applyInArrow(_search(size, k, deviations), "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows for every twentieth row of the ``embeddings`` table."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
