"""Quality rules judged by an isolation forest.

Each text gets the statistics that quality rules look at.  Trees of random
splits are grown over the statistics of documents labelled good; a document
that random splits separate after few steps is unlike them.  Labelled rows of
both kinds set how short a mean path may be.  Fitting uses a bounded sample of
labelled rows; statistics and verdicts cover every row and whole texts, in one
pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from tallylake.llm.hashing import CODES, mix, pieces, running_hash, sequence_hashes, span_hashes, word_bounds

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
TREES, SAMPLE, DEPTH = 100, 256, 10
_byte = np.arange(256)
_CLASSES = {
    "inner": ((_byte & 0xC0) != 0x80) & ~np.isin(_byte, [32, 9, 10, 11, 12, 13]),
    "symbol": np.isin(_byte, list(b"#*$%&|<>")),
    "upper": (_byte >= 65) & (_byte <= 90),
    "lower": (_byte >= 97) & (_byte <= 122),
    "loud": np.isin(_byte, list(b"!?")),
    "digit": (_byte >= 48) & (_byte <= 57),
}


def _repeated(hashes: np.ndarray, rows: np.ndarray, first_too: bool) -> np.ndarray:
    """Marks values that occur more than once in their row, or that occurred in it before."""
    keys = hashes ^ mix(rows.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    marked = np.zeros(len(keys), bool)
    marked[order[1:][same]] = True
    if first_too:
        marked[order[:-1][same]] = True
    return marked


def text_counts(buf: np.ndarray, off: np.ndarray) -> np.ndarray:
    """Rule counts of each row (the columns of COUNTS), then counts of capitals, small letters, ! or ?, and digits."""

    def per_row(marks: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))[at])

    n_rows, sums = len(off) - 1, running_hash(buf, CODES)
    starts, ends, word_at = word_bounds(buf, off)
    windows = sequence_hashes(span_hashes(sums, starts, ends), 3)
    row_of_word = np.repeat(np.arange(n_rows), np.diff(word_at))
    inside = row_of_word[: len(windows)] == row_of_word[2:] if len(windows) else np.zeros(0, bool)
    repeated = np.flatnonzero(inside)[_repeated(windows[inside], row_of_word[: len(windows)][inside], True)]
    in_repeat = np.zeros(len(starts), bool)
    for i in range(3):
        in_repeat[repeated + i] = True

    breaks = np.flatnonzero(buf == 10)
    begin = np.unique(np.concatenate((off[:-1], breaks + 1)))
    begin = begin[begin < len(buf)]
    end = np.append(begin[1:], len(buf))[: len(begin)]
    end = end - ((buf[end - 1] == 10) if len(end) else 0)
    full = np.searchsorted(starts, end) > np.searchsorted(starts, begin)
    begin, end = begin[full], end[full]
    row_of_line = np.searchsorted(off, begin, "right") - 1
    copies = _repeated(span_hashes(sums, begin, end), row_of_line, False)

    of_class = [per_row(marks[buf], off) for marks in _CLASSES.values()]
    dup = np.bincount(row_of_line[copies], minlength=n_rows)
    return np.stack([np.diff(word_at), *of_class[:2], dup, per_row(in_repeat, word_at), *of_class[2:]], axis=1)


def rule_statistics(counts: np.ndarray) -> np.ndarray:
    """Counts made comparable between texts of different length."""
    words, chars, symbols, dup, repeat, upper, lower, loud, digit = counts.T.astype(float)
    some, letters = np.maximum(words, 1), np.maximum(upper + lower, 1)
    return np.stack([chars / some, np.log1p(20 * symbols / some), dup / (1 + dup), repeat / some, upper / letters, np.log1p(20 * loud / some), digit / np.maximum(chars, 1)], axis=1)


def _mean_path(n: np.ndarray) -> np.ndarray:
    """Mean steps to a leaf in a search tree over ``n`` values."""
    n = np.asarray(n, float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / np.maximum(n, 1), np.where(n == 2, 1.0, 0.0))


class IsolationForest:
    """Trees of random splits, as arrays over the nodes of complete binary trees."""

    def __init__(self, rows: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        nodes = 2 ** (DEPTH + 1)
        self.feature = np.zeros((TREES, nodes), np.int64)
        self.split = np.full((TREES, nodes), np.inf)
        self.path = np.zeros((TREES, nodes))
        # Room around the good rows, so that splits also cut off what lies outside of them.
        low, high = (rows.min(axis=0), rows.max(axis=0)) if len(rows) else (np.zeros(7), np.zeros(7))
        room = np.maximum(high - low, 0.05)
        for tree in range(TREES):
            chosen = rows[rng.choice(len(rows), min(SAMPLE, len(rows)), replace=False)] if len(rows) else rows
            todo = [(1, chosen, low - room, high + room, 0)]
            while todo:
                node, own, a, b, depth = todo.pop()
                if depth == DEPTH or len(own) <= 1:
                    self.path[tree, node] = depth + _mean_path(len(own))
                    continue
                f = int(rng.integers(rows.shape[1]))
                at = rng.uniform(a[f], b[f])
                self.feature[tree, node], self.split[tree, node] = f, at
                left, right = b.copy(), a.copy()
                left[f] = right[f] = at
                below = own[:, f] <= at
                todo += [(2 * node, own[below], a, left, depth + 1), (2 * node + 1, own[~below], right, b, depth + 1)]

    def paths(self, rows: np.ndarray) -> np.ndarray:
        """Mean path length of each row."""
        trees = np.arange(TREES)
        node, length = np.ones((len(rows), TREES), np.int64), np.zeros((len(rows), TREES))
        for _ in range(DEPTH + 1):
            length = np.maximum(length, self.path[trees, node])
            split = self.split[trees, node]
            inner = np.isfinite(split)
            step = 2 * node + (np.take_along_axis(rows, self.feature[trees, node], axis=1) > split)
            node = np.where(inner, step, node)
        return length.mean(axis=1)


def calibrated(paths: np.ndarray, good: np.ndarray, lost: float) -> float:
    """Shortest path to accept.

    It rejects all of the bad that it can at a cost of at most ``lost`` of the
    good, and lies halfway between the last rejected and the next path.
    """
    if good.all() or not good.any():
        return 0.0
    bad = paths[~good & (paths < np.quantile(paths[good], lost))]
    if not len(bad):
        return 0.0
    return float((bad.max() + paths[paths > bad.max()].min()) / 2)


def _judge(forest: IsolationForest | None, least: float):
    kinds = [StructField(c, LongType()) for c in COUNTS] + [StructField("base_failed", BooleanType()), StructField("path_length", DoubleType()), StructField("kept", BooleanType())]

    def judge(texts: pa.Array) -> pa.Array:
        parts = [text_counts(buf, off) for _, _, buf, off in pieces(texts)] or [np.zeros((0, 9), np.int64)]
        counts = np.concatenate(parts)
        failed = (counts[:, 0] < 50) | (100 * counts[:, 4] > 50 * counts[:, 0])
        paths = np.concatenate([forest.paths(rule_statistics(part)) for part in parts]) if forest else np.full(len(counts), np.inf)
        columns = [*(pa.array(counts[:, i]) for i in range(5)), pa.array(failed), pa.array(paths), pa.array(~failed & (paths >= least))]
        return pa.StructArray.from_arrays(columns, names=[k.name for k in kinds])

    return F.arrow_udf(judge, StructType(kinds))


def quality_rule(documents: DataFrame, labels: DataFrame, max_labelled: int = 20_000, lost: float = 0.003, id_col: str = "doc_id", text_col: str = "text") -> Callable[[str], Column]:
    """Fit the forest and return a function from a text column's name to a verdict column.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  Up to
    ``max_labelled`` labelled rows, picked by a hash of their id, are used:
    half of the good ones grow the trees, all others set the path length below
    which a text is rejected, so that about ``lost`` of the good ones fall.

    The verdict is a struct: the counts in COUNTS, ``base_failed`` (fewer than
    50 words, or more than half of the words in repeated three-word windows),
    ``path_length`` and ``kept``.  Null and empty texts have no words and so
    fail.  Without labels of both kinds, only the base rule rejects.  Rows
    that repeat an id are judged each on its own text.
    """
    picked = labels.where("quality is not null").select(F.col("doc_id").alias("_id"), "quality").dropDuplicates(["_id"]).orderBy(F.xxhash64("_id"), "_id").limit(max_labelled)
    rows = documents.join(F.broadcast(picked), documents[id_col] == picked["_id"]).select("quality", _judge(None, 0.0)(text_col).alias("q"), _shape(text_col).alias("s"), F.crc32(F.col("_id").cast("string")).alias("h"))
    # At most max_labelled rows of a few numbers.
    found = rows.where("not q.base_failed").select("quality", "s", "h").toPandas()
    if found["quality"].nunique() < 2:
        return _judge(None, 0.0)
    stats, good = np.stack(found["s"].to_numpy()), found["quality"].to_numpy() == 1
    grown = good & (found["h"].to_numpy() % 2 == 0)
    forest = IsolationForest(stats[grown])
    return _judge(forest, calibrated(forest.paths(stats[~grown]), good[~grown], lost))


def _shape(text_col: str) -> Column:
    def shape(texts: pa.Array) -> pa.Array:
        rows = [r for _, _, buf, off in pieces(texts) for r in rule_statistics(text_counts(buf, off))]
        return pa.array(rows, pa.list_(pa.float64()))

    return F.arrow_udf(shape, "array<double>")(text_col)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every row of the ``documents`` table."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    judge = quality_rule(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return documents.select("doc_id", judge("text").alias("q")).select("doc_id", "q.*")
