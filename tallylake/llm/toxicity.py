"""Toxicity scores from boosted trees over dense text features.

The lexicon is learned: word beginnings that labelled toxic texts use far more
often than the others.  Its density, how near it comes to a second-person
word, capitals, punctuation and obfuscated spellings feed boosted trees, and
isotonic regression on rows the trees have not seen turns their margins into
probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm.boosting import BoostedTrees, isotonic
from tallylake.llm.storage import stored

#: Second-person words of the corpus languages.
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti tuyo usted ustedes vosotros".split())
#: Characters that stand in for letters.
STAND_INS = str.maketrans("013457@$!", "oieastasi")
PREFIXES = (4, 5, 6, 8)
_EDGES = ".,;:!?\"'()[]{}*#%&$|<>-_"
_OBFUSCATED = re.compile(r"[^\W\d_][0134570@$!*.\-_]+[^\W\d_]")


def _plain(word: str) -> str:
    """A word without outer punctuation, stand-ins and inner marks."""
    word = word.strip(_EDGES)
    if word.isalpha():
        return word.lower()
    return re.sub(r"[\W\d_]+", "", word.lower().translate(STAND_INS)) if _OBFUSCATED.search(word) else word.lower()


def _beginnings(word: str) -> list[str]:
    return [word[:n] for n in PREFIXES if len(word) > n] + [word + "$"] if len(word) > 2 else []


def _toxic_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of a batch, toxic or not, each word beginning occurs."""
    for batch in batches:
        seen = {0: Counter(), 1: Counter()}
        for text, label in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            seen[label].update({b for w in {_plain(w) for w in (text.as_py() or "").split()} for b in _beginnings(w)})
        parts = sorted(seen[1])
        yield pa.RecordBatch.from_arrays([pa.array(parts, pa.string()), pa.array([seen[1][p] for p in parts], pa.int64()), pa.array([0] * len(parts), pa.int64())], names=["part", "toxic", "other"])
        parts = sorted(seen[0])
        yield pa.RecordBatch.from_arrays([pa.array(parts, pa.string()), pa.array([0] * len(parts), pa.int64()), pa.array([seen[0][p] for p in parts], pa.int64())], names=["part", "toxic", "other"])


def learned_lexicon(rows: DataFrame, most: int = 2000) -> frozenset[str]:
    """Up to ``most`` word beginnings (whole words end in ``$``) that toxic texts use at least 20 times as often.

    ``rows`` has ``text`` and ``toxic``.
    """
    toxic, other = (max(rows.where(F.col("toxic") == k).count(), 1) for k in (1, 0))
    counts = rows.select("text", "toxic").mapInArrow(_toxic_beginnings, "part string, toxic bigint, other bigint")
    counts = counts.groupBy("part").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where("toxic >= 3")
    typical = counts.where((F.col("toxic") / toxic) >= 20 * (F.col("other") + 0.1) / other)
    return frozenset(r["part"] for r in typical.orderBy(F.desc("toxic"), "part").limit(most).collect())


def text_features(text: str, lexicon: frozenset[str]) -> tuple[float, ...]:
    """Dense features of one whole text."""
    words = text.split()
    n, known = max(len(words), 1), {}
    hits, persons, odd = [], [], 0
    for i, word in enumerate(words):
        kind = known.get(word)
        if kind is None:
            plain = _plain(word)
            hit = any(b in lexicon for b in _beginnings(plain))
            kind = known[word] = (hit, plain in SECOND_PERSON, not word.isalpha() and bool(_OBFUSCATED.search(word.strip(_EDGES))))
        if kind[0]:
            hits.append(i)
        if kind[1]:
            persons.append(i)
        odd += kind[2]
    near = 0
    if hits and persons:
        at = np.searchsorted(persons, hits)
        places = np.array([-(10**6), *persons, 10**9])
        near = int((np.minimum(np.array(hits) - places[at], places[at + 1] - np.array(hits)) <= 5).sum())
    chars = max(len(text), 1)
    marks = sum(map(text.count, "!?*#"))
    return len(hits), 1000 * len(hits) / n, len({words[i] for i in hits}), 1000 * near / n, sum(map(str.isupper, words)) / n, marks / chars, odd / n, np.log1p(n)


def _features(lexicon: frozenset[str]) -> Callable[[str], Column]:
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t.as_py() or "", lexicon) for t in texts], pa.list_(pa.float64()))

    return F.arrow_udf(features, "array<double>")


def _scorer(lexicon: frozenset[str], trees: BoostedTrees, curve: tuple[np.ndarray, np.ndarray]) -> Callable[[str], Column]:
    def score(texts: pa.Array) -> pa.Array:
        rows = np.array([text_features(t.as_py() or "", lexicon) for t in texts], float).reshape(len(texts), -1)
        return pa.array(np.interp(trees.margins(rows), *curve), pa.float64())

    return F.arrow_udf(score, "double")


def toxicity_score(documents: DataFrame, labels: DataFrame, max_labelled: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> Callable[[str], Column]:
    """Fit on labelled rows; returns a function from a text column's name to a score column.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0).  At most ``max_labelled``
    labelled rows, picked by a hash of their id, are used for fitting, each
    with its whole text: two fifths give the lexicon, two fifths the trees and
    the rest the calibration, so that no part judges texts it was made from.
    Only the text feeds a score.  Null and empty texts are scored like texts
    without any toxic word; without labels of both kinds every score is 0.
    """
    picked = labels.where("toxic in (0, 1)").select(F.col("doc_id").alias("_id"), "toxic").dropDuplicates(["_id"]).orderBy(F.xxhash64("_id"), "_id").limit(max_labelled)
    rows = documents.join(F.broadcast(picked), documents[id_col] == picked["_id"])
    rows = stored(rows.select(F.col(text_col).alias("text"), F.col("toxic").cast("int").alias("toxic"), F.pmod(F.xxhash64(F.lit("part"), "_id"), F.lit(5)).alias("part")), "labelled")
    lexicon = learned_lexicon(rows.where("part < 2"))
    # At most max_labelled rows of a few numbers.
    found = rows.where("part >= 2").select("toxic", "part", _features(lexicon)("text").alias("x")).toPandas()
    if found.groupby(found["part"] < 4)["toxic"].nunique().reindex([True, False]).fillna(0).min() < 2:
        return lambda _: F.lit(0.0)
    x, y, fit = np.stack(found["x"].to_numpy()), found["toxic"].to_numpy(float), found["part"].to_numpy() < 4
    trees = BoostedTrees(x[fit], y[fit])
    return _scorer(lexicon, trees, isotonic(trees.margins(x[~fit]), y[~fit]))


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learned from four fifths of ``labels``."""
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    score = toxicity_score(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
