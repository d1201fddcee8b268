"""Text standardization used when raw values are cleaned."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallylake.functions.parsing import trim_spaces


def upper_trim(c: str | Column) -> Column:
    """Trim spaces and upper-case: `` debit `` -> ``DEBIT``."""
    return F.upper(trim_spaces(c))


def lower_trim(c: str | Column) -> Column:
    """Trim spaces and lower-case, as for e-mail addresses."""
    return F.lower(trim_spaces(c))


def title_words(c: str | Column) -> Column:
    """Trim spaces, then capitalize each space-separated word.

    The first character of every word is upper-cased and the rest lower-cased,
    so ``'CASH withdrawal '`` gives ``'Cash Withdrawal'`` and ``'ETF'`` gives
    ``'Etf'``.  Words are separated by spaces only.
    """
    return F.initcap(trim_spaces(c))
