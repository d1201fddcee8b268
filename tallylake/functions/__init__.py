"""Column functions: strict parsing of raw text and text standardization."""

from tallylake.functions.parsing import (
    decimal_text,
    int_text,
    is_decimal_text,
    is_int_text,
    strict_date,
    trim_spaces,
)
from tallylake.functions.text import lower_trim, title_words, upper_trim
from tallylake.functions.hashing import hash_bucket

__all__ = [
    "decimal_text",
    "int_text",
    "is_decimal_text",
    "is_int_text",
    "strict_date",
    "trim_spaces",
    "lower_trim",
    "title_words",
    "upper_trim",
    "hash_bucket",
]
