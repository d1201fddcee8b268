"""Strict parsing of raw extract text into typed values.

Raw extracts arrive as text.  A value is accepted only in one exact layout,
so that junk such as ``n/a``, ``12,50``, ``1e3``, ``NaN`` or ``2025-1-5``
is rejected instead of being coerced.  All functions return Spark Columns
and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional point followed by
# digits.  ``\z`` anchors at the very end, so a trailing newline fails too.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A plain integer: optional sign and digits only.
INT_TEXT = r"^[+-]?[0-9]+\z"
# A calendar date written exactly as yyyy-MM-dd.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing space characters; tabs and other white space stay."""
    return F.trim(_col(c))


def is_decimal_text(c: str | Column) -> Column:
    """True when the space-trimmed text is a plain decimal number."""
    return F.coalesce(trim_spaces(c).rlike(DECIMAL_TEXT), F.lit(False))


def decimal_text(c: str | Column, precision: int, scale: int = 2) -> Column:
    """Parse plain decimal text, rounding half up to ``scale`` places.

    Null when the text is not a plain decimal number or when the rounded value
    needs more than ``precision - scale`` integer digits.
    """
    text = trim_spaces(c)
    return F.when(is_decimal_text(c), text.try_cast(f"decimal({precision},{scale})"))


def is_int_text(c: str | Column) -> Column:
    """True when the space-trimmed text is a plain signed integer."""
    return F.coalesce(trim_spaces(c).rlike(INT_TEXT), F.lit(False))


def int_text(c: str | Column) -> Column:
    """Parse plain integer text that fits a 32-bit int, else null."""
    return F.when(is_int_text(c), trim_spaces(c).try_cast("int"))


def strict_date(c: str | Column) -> Column:
    """Parse text written exactly as yyyy-MM-dd into a real date, else null."""
    c = _col(c)
    # With the layout checked, a cast gives the same dates as a pattern in a fraction of the time.
    return F.when(c.rlike(DATE_TEXT), c.try_cast("date"))
