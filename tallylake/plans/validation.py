"""Survivor selection and reject reasons shared by every raw feed.

Rows with a null key are quarantined one by one.  Rows sharing a key within a
batch or snapshot collapse to one survivor (the smallest by the feed's other
columns); the survivor then gets the first rule it fails, or none.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.operators.dedupe import keep_smallest_per_key
from tallylake.operators.rules import first_failing_rule


def survivors_with_reasons(
    rows: DataFrame,
    key: str,
    order: list[str],
    null_key_reason: str,
    rules: Callable[[DataFrame], tuple[DataFrame, Sequence[tuple[Column, str]]]],
) -> DataFrame:
    """Survivors of ``rows`` per ``(ingest_date, key)`` with ``reject_reason`` and ``copies``.

    ``rules`` receives the survivors and returns them (possibly with helper
    columns added, such as a foreign-key flag) together with the ordered
    ``(fails, reason)`` list.  Each null-key row forms its own group (keyed by
    a row id, so the input is scanned once) and gets ``null_key_reason``.
    """
    tagged = rows.withColumn("_row", F.when(F.col(key).isNull(), F.monotonically_increasing_id()))
    kept = keep_smallest_per_key(tagged, ["ingest_date", key, "_row"], order)
    checked, rule_list = rules(kept)
    reason = first_failing_rule(rule_list, prior=F.when(F.col(key).isNull(), F.lit(null_key_reason)))
    return checked.withColumn("reject_reason", reason).select("ingest_date", key, *order, "copies", "reject_reason")


def reconcile(rows_read: DataFrame, checked: DataFrame, group: list[str]) -> DataFrame:
    """Per ``group``: rows_read, duplicates, rejected and valid, each counted directly.

    ``rows_read`` counts raw rows; duplicates sum ``copies - 1`` over
    survivors; rejected and valid count survivors with and without a reason.
    """
    read = rows_read.groupBy(*group).agg(F.count(F.lit(1)).alias("rows_read"))
    outcome = checked.groupBy(*group).agg(
        F.sum(F.col("copies") - 1).cast("bigint").alias("duplicates"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
        F.count_if(F.col("reject_reason").isNull()).alias("valid"),
    )
    out = read.join(outcome, group, "full")
    return out.select(
        *group,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows_read", "duplicates", "rejected", "valid")],
    )


def outcome_counts(checked: DataFrame) -> dict[str, int]:
    """The counts of ``reconcile`` that don't need the raw rows, for one batch."""
    row = checked.agg(
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("duplicates"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
        F.count_if(F.col("reject_reason").isNull()).alias("valid"),
    ).first()
    return row.asDict()
