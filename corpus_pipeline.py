"""The corpus pipeline: from raw documents to a mixed, tokenized training set.

Each stage takes the rows that the one before it kept and returns rows with
the columns of ``documents``; the last one adds the piece ids.  Between stages
the rows are written to shared storage, so a lost executor repeats only its
part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm.mixing import mix_sources, mixing_plan, sized_documents
from tallylake.llm.near_duplicates import near_duplicates
from tallylake.llm.personal_data import redacted, with_personal_data
from tallylake.llm.pieces import piece_coders
from tallylake.llm.quality import quality_rule
from tallylake.llm.storage import BATCH_BYTES, broadcast_within, stored


def bound_batches(spark: SparkSession, megabytes: int = 4) -> None:
    """Hand texts to Python in small batches for the rest of the session.

    These stages are written by their caller, after they have returned.
    """
    spark.conf.set(BATCH_BYTES, str(megabytes << 20))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    bound_batches(spark)
    judge = quality_rule(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(judge("text")["kept"])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    dropped = stored(near_duplicates(docs).where("not kept").select("doc_id").distinct(), "dropped")
    return docs.join(broadcast_within(dropped), "doc_id", "left_anti").select(docs.columns)


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    found = with_personal_data(docs)
    text = F.when(F.col("text").isNotNull(), redacted(F.col("text"), F.col("spans")))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take every source as often as its target weight asks."""
    return mix_sources(docs, stored(mixing_plan(sized_documents(docs)), "plan"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the piece ids of every text, with a tenth of the merges skipped, differently in each copy of a document."""
    bound_batches(spark)
    encode, _ = piece_coders(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    return numbered.withColumn("ids", encode("text", "_row")).drop("_row")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("personal data", redact),
    ("source mixing", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
