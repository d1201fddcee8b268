"""Ordered validation rules: the first failing rule names the reject reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_failing_rule(rules: Sequence[tuple[Column, str]], prior: Column | None = None) -> Column:
    """A ``when`` chain over ``(fails, reason)`` pairs; null means every rule passed.

    ``prior`` is an earlier reason that always wins when it is set.
    """
    expr = None
    for fails, reason in rules:
        cond = F.coalesce(fails, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    if expr is None:
        expr = F.lit(None).cast("string")
    return expr if prior is None else F.coalesce(prior, expr)


def split_valid_rejected(flagged: DataFrame, reason_col: str = "reject_reason") -> tuple[DataFrame, DataFrame]:
    """Rows without a reason and rows with one."""
    return flagged.where(F.col(reason_col).isNull()), flagged.where(F.col(reason_col).isNotNull())
