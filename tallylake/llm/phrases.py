"""Phrases whose words occur together more often than apart.

Texts are gathered into shards of one language each, as sequences of word ids
with a zero where a phrase cannot go on.  Every shard gets an FM-index: the
Burrows-Wheeler transforms of its sequence and of the reversed one.  All word
intervals are extended by one word at a time, to the left and to the right in
turn, which lists every phrase up to a given length with its count.  The counts
of all shards are then summed, and a phrase is scored by the way to cut it in
two that explains it best.

Only words frequent enough to be part of a frequent phrase get an id, so the rare
ones, most of a vocabulary, are never part of a listed phrase.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.llm.hashing import pieces
from tallylake.llm.storage import stored

# Bytes of text in a shard; a single longer text makes a longer one.
SHARD_BYTES = 24 << 20
# Of a word's address, the bits that number the words of a shard and the shards of a task.
WORD_BITS, SHARD_BITS = 24, 16
LONGEST = 3

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_GAP = _BREAK | np.isin(np.arange(256), list(b" \t"))


def word_sequence(buf: np.ndarray, off: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Distinct words of a run of texts, and its sequence of word numbers from 1, with 0 between pieces."""
    gap = _GAP[buf]
    edge = np.zeros(len(buf) + 1, bool)
    edge[off] = True
    inside = ~gap
    first = inside & (np.concatenate(([True], gap[:-1])) | edge[:-1])
    starts = np.flatnonzero(first)
    lengths = np.diff(np.append(np.cumsum(inside)[starts] - 1, inside.sum()))
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(_LOWER[buf[inside]]))
    coded = words.dictionary_encode()
    # Pieces end at the marks and at the end of a text.
    piece = np.cumsum(_BREAK[buf] | edge[:-1])[starts]
    breaks = np.concatenate(([0], np.cumsum(piece[1:] != piece[:-1]))) if len(starts) else piece
    sequence = np.zeros(len(starts) + (breaks[-1] if len(starts) else 0), np.int32)
    sequence[np.arange(len(starts)) + breaks] = coded.indices.to_numpy() + 1
    return coded.dictionary.cast(pa.string()), sequence


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn texts with their language and task into shards."""
    waiting, held, number = defaultdict(list), 0, 0

    def finished() -> Iterator[pa.RecordBatch]:
        nonlocal number
        for lang, texts in waiting.items():
            for _, _, buf, off in pieces(pa.chunked_array(texts), SHARD_BYTES):
                words, sequence = word_sequence(buf, off)
                if len(words):
                    counts = np.bincount(sequence, minlength=len(words) + 1)[1:]
                    columns = [
                        pa.array([lang], pa.string()), pa.array([(task << SHARD_BITS) + number], pa.int64()),
                        pa.ListArray.from_arrays([0, len(words)], words), pa.ListArray.from_arrays([0, len(words)], pa.array(counts, pa.int64())),
                        pa.array([pa.compress(sequence, "zstd", asbytes=True)], pa.binary()), pa.array([len(sequence)], pa.int64()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names=["lang", "shard", "words", "counts", "sequence", "length"])
                    number += 1
        waiting.clear()

    for batch in batches:
        task = batch.column(2)[0].as_py() if len(batch) else 0
        for lang in pc.unique(batch.column(0)):
            texts = batch.column(1).filter(pc.equal(batch.column(0), lang))
            waiting[lang.as_py()].append(texts)
            held += texts.nbytes
        if held >= 2 * SHARD_BYTES:
            yield from finished()
            held = 0
    yield from finished()


class _Index:
    """The order of a sequence's suffixes by their first words, and the words before them."""

    def __init__(self, sequence: np.ndarray, depth: int):
        keys = sequence.astype(np.int64)
        for k in range(1, depth):
            # Suffixes ranked by k words, then by the word that follows those.
            rank = np.unique(keys, return_inverse=True)[1].reshape(-1) if k > 1 else keys
            ahead = np.concatenate((sequence[k:], np.zeros(min(k, len(sequence)), sequence.dtype)))
            keys = rank * (int(sequence.max()) + 1) + ahead
        order = np.argsort(keys, kind="stable")
        self.before = sequence[order - 1]
        # Where the suffix that starts one word earlier stands.
        self.earlier = np.empty(len(order), np.int64)
        self.earlier[np.argsort(self.before, kind="stable")] = np.arange(len(order))


def _extended(index: _Index, low: np.ndarray, mirrored: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
    """Put every possible word before the phrases of the intervals ``low``, ``size`` of ``index``.

    ``mirrored`` holds the same phrases' intervals in the other direction's
    index.  Returns, for each new phrase, the one it extends, the new word, and
    its two intervals and size.
    """
    source = np.repeat(np.arange(len(low)), size)
    begins = np.cumsum(size) - size
    at = np.arange(len(source)) + (low - begins)[source]
    word = index.before[at].astype(np.int64)
    order = np.argsort(source * (int(word.max(initial=0)) + 1) + word, kind="stable")
    source, word, at = source[order], word[order], at[order]
    new = np.ones(len(order), bool)
    new[1:] = (source[1:] != source[:-1]) | (word[1:] != word[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(order)))
    # In the other direction, a phrase's interval is sorted by the very word that was added.
    other = mirrored[source[first]] + first - begins[source[first]]
    real = word[first] > 0
    first = first[real]
    return source[first], word[first], index.earlier[at[first]], other[real], count[real]


def shard_phrases(sequence: np.ndarray, longest: int = LONGEST) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every phrase of 2 to ``longest`` words in a sequence, as a row of word numbers, with its count."""
    # A break at both ends: no phrase runs from the last word on to the first.
    sequence = np.concatenate(([0], sequence, [0])).astype(np.int32)
    ahead, back = _Index(sequence, longest), _Index(sequence[::-1], longest)
    count = np.bincount(sequence)
    word = np.flatnonzero(count[1:]) + 1
    low = mirrored = (np.cumsum(count) - count)[word]
    phrases, size = word[:, None], count[word]
    for n in range(2, longest + 1):
        if n % 2 == 0:
            source, word, low, mirrored, size = _extended(ahead, low, mirrored, size)
            phrases = np.column_stack((word, phrases[source]))
        else:
            source, word, mirrored, low, size = _extended(back, mirrored, low, size)
            phrases = np.column_stack((phrases[source], word))
        yield phrases, size


def _count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            data, length, places, ids = (batch.column(i)[row] for i in range(4))
            sequence = np.frombuffer(pa.decompress(data.as_buffer(), length.as_py() * 4, "zstd"), np.int32)
            places, ids = places.values.to_numpy(), ids.values.to_numpy()
            # Words too rare for a phrase become breaks; the others are numbered anew.
            number = np.zeros(max(sequence.max(initial=0), places.max(initial=0)) + 1, np.int32)
            number[places] = np.arange(1, len(places) + 1)
            named = np.concatenate(([0], ids))
            for phrases, count in shard_phrases(number[sequence]):
                for a in range(0, len(count), 1 << 17):
                    part = named[phrases[a : a + (1 << 17)]]
                    columns = [part[:, i] if i < part.shape[1] else np.zeros(len(part), np.int64) for i in range(LONGEST)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, count[a : a + (1 << 17)])], names=["w1", "w2", "w3", "n"])


def frequent_words(shards: DataFrame, least: int) -> DataFrame:
    """Words with at least ``least`` occurrences in their language, in every shard that has them.

    ``id`` is the address of the word's first place among all shards, ``f`` its
    count over all of them.
    """
    words = shards.select("lang", "shard", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "w"))
    # Counted from 1, as 0 stands for no word.
    address = F.col("shard") * (1 << WORD_BITS) + F.col("place") + 1
    words = words.select("lang", "shard", (F.col("place") + 1).alias("place"), F.col("w.words").alias("word"), F.col("w.counts").alias("n"), address.alias("address"))
    everywhere = Window.partitionBy("lang", "word")
    return words.withColumn("f", F.sum("n").over(everywhere)).where(F.col("f") >= least).withColumn("id", F.min("address").over(everywhere))


def _scored(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Add the words and, for the cut that gives the lowest score, the counts of both parts."""
    for i in range(1, LONGEST + 1):
        phrases = phrases.join(words.toDF("lang" if i == 1 else f"lang{i}", f"w{i}", f"word{i}", f"f{i}"), f"w{i}", "left")
    pairs = phrases.where("w3 = 0").select("w1", "w2", "n")
    phrases = phrases.join(pairs.toDF("w1", "w2", "f12"), ["w1", "w2"]).join(pairs.toDF("w2", "w3", "f23"), ["w2", "w3"], "left")

    def cut(after: int, left: Column, right: Column) -> Column:
        # Exact for counts of up to 15 digits.
        a, l, r = (c.cast("decimal(15,0)") for c in (F.col("n"), left, right))
        score = F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r)
        return F.struct(score.alias("score"), F.lit(after).alias("after"), left.alias("l"), right.alias("r"))

    triple = F.col("w3") > 0
    first = cut(1, F.col("f1"), F.when(triple, F.col("f23")).otherwise(F.col("f2")))
    return phrases.withColumn("cut", F.least(first, F.when(triple, cut(2, F.col("f12"), F.col("f3")))))


def collocations(documents: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words of every language by how much their words belong together.

    Texts are lower-cased (A-Z), cut into pieces at punctuation and line ends and
    into words at spaces and tabs; phrases lie within a piece.  A phrase with
    ``a`` occurrences, at least ``least``, is cut in two parts with ``l`` and
    ``r`` occurrences; of its cuts the one with the lowest
    ``score = floor(1000000 * a * a / (l * r))`` counts, and of equal ones the
    first.  A phrase is left out if a longer one around it, itself frequent
    enough, has ``covered`` percent of its occurrences or more.

    Returns ``lang, rank, phrase, a, l, r, n, score`` with ``n``, the number of
    words of the language; equal scores are ranked by ``a``, then by phrase.
    Null languages count as ``und``; null and blank texts have no words; repeated
    rows count each time.  Other columns are ignored; an empty table gives an
    empty result.
    """
    texts = documents.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"), F.spark_partition_id().cast("bigint").alias("task"))
    schema = "lang string, shard bigint, words array<string>, counts array<bigint>, sequence binary, length bigint"
    shards = stored(texts.mapInArrow(_shards, schema), "shards")
    known = stored(frequent_words(shards, least).select("lang", "shard", "place", "word", "f", "id", "address"), "words")
    words = known.where("id = address").select("lang", "id", "word", "f")

    coded = known.groupBy("shard").agg(F.collect_list(F.struct("place", "id")).alias("coded"))
    # A fixed number of tasks: shards are small to move but take long to search.
    tasks = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ready = shards.select("shard", "sequence", "length").repartition(tasks, "shard").join(coded, "shard")
    ready = ready.select("sequence", "length", F.col("coded.place").alias("places"), F.col("coded.id").alias("ids"))
    names = [f"w{i}" for i in range(1, LONGEST + 1)]
    found = ready.mapInArrow(_count_phrases, ", ".join(f"{c} bigint" for c in [*names, "n"]))
    # Each shard sends a phrase once, so another partial sum before the shuffle would only cost memory.
    phrases = stored(found.repartition(*names).groupBy(*names).agg(F.sum("n").alias("n")).where(F.col("n") >= least), "phrases")

    longer = phrases.where("w3 > 0")
    around = longer.select("w1", "w2", "n").union(longer.select("w2", "w3", "n")).groupBy("w1", "w2").agg(F.max("n").alias("around"))
    kept = _scored(phrases, words).join(around.withColumn("w3", F.lit(0).cast("bigint")), names, "left").where(F.coalesce(100 * F.col("around") < covered * F.col("n"), F.lit(True)))
    total = shards.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("bigint"), lambda s, c: s + c)).alias("total"))
    rows = kept.select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")
    # The best of each slice of a language first, so that no task ranks all of its phrases.
    best_first = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    sliced = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*best_first)
    rows = rows.withColumn("rank", F.row_number().over(sliced)).where(F.col("rank") <= top)
    rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best_first)).cast("bigint")).where(F.col("rank") <= top)
    return rows.join(total.withColumnRenamed("total", "n"), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrases_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations of the ``documents`` table, for each language."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
