"""The load ledger: one small Parquet table of attempted and finished work.

Each row is one attempt of a stage at one ingest date: ``transactions`` (the
batch load), ``curated`` (the build of the marts), ``corrections`` and
``customer_history``.  It is written after the data it describes, so a restart
repeats at most the batch that was in flight.  An attempt whose counts don't add
up is kept for the record but leaves its batch pending.  ``new_rows`` counts the
rows that a batch has stored so far, over all attempts; ``added`` those of this
attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.sources.lake import read_table, replace_table, schema_of, table_path

_SAME_UNLESS = ("rows_read", "duplicates", "rejected", "valid", "new_rows", "ok", "months")


def ledger(spark: SparkSession, lake: str, stage: str | None = None) -> DataFrame:
    """One row per stage and finished batch: its last attempt that reconciled."""
    # Ledgers written before attempts were numbered hold finished ones only.
    df = read_table(spark, lake, "ledger").where(F.coalesce("ok", F.lit(True)))
    df = df.groupBy("stage", "ingest_date").agg(F.max_by(F.struct("*"), F.coalesce("run", F.lit(0))).alias("r")).select("r.*")
    return df if stage is None else df.where(F.col("stage") == stage)


def attempts(spark: SparkSession, lake: str, stage: str = "transactions") -> DataFrame:
    """Every recorded attempt of a stage, also those that left their batch pending."""
    return read_table(spark, lake, "ledger").where(F.col("stage") == stage)


def recorded(spark: SparkSession, lake: str, stage: str) -> dict[str, dict]:
    """Finished ingest dates of a stage with their counts and months (one small row per batch)."""
    out = {}
    for r in ledger(spark, lake, stage).collect():
        out[r["ingest_date"]] = {**r.asDict(), "months": [(m["year"], m["month"]) for m in (r["months"] or [])]}
    return out


def next_run(spark: SparkSession, lake: str) -> int:
    """Number of the next run of a job; later runs have higher numbers."""
    return (read_table(spark, lake, "ledger").agg(F.max("run")).first()[0] or 0) + 1


def record(spark: SparkSession, lake: str, stage: str, run: int, entries: list[dict], done: dict[str, dict]) -> None:
    """Append attempts that tell something new against ``done``, what ``recorded`` gave before.

    An entry names its ``ingest_date``, ``months`` and any of the counts.
    """
    rows = []
    for e in entries:
        e = {"rows_read": None, "duplicates": None, "rejected": None, "valid": None, "new_rows": None, "added": None, "ok": True, **e}
        old = done.get(e["ingest_date"])
        if old is None or any(old[k] != e[k] for k in _SAME_UNLESS):
            rows.append((stage, run, *(e[c] for c in schema_of("ledger").names[2:])))
    if rows:
        spark.createDataFrame(rows, schema_of("ledger")).coalesce(1).write.mode("append").parquet(table_path(lake, "ledger"))


def built_from(spark: SparkSession, lake: str) -> dict[str, str]:
    """Per derived table, the version of the input that it reflects (one small row per table)."""
    return {r["table_name"]: r["source"] for r in read_table(spark, lake, "built_from").collect()}


def set_built_from(spark: SparkSession, lake: str, table: str, source: str) -> None:
    rows = sorted({**built_from(spark, lake), table: source}.items())
    replace_table(spark.createDataFrame(rows, schema_of("built_from")).coalesce(1), table_path(lake, "built_from"))
