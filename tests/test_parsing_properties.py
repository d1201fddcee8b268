"""Strict parsers against plain-Python statements of the same rules, on generated text."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st

from tallylake.functions import decimal_text, int_text, strict_date

NUMBER_CHARS = "0123456789+-. ,eE\tnaNI$"
DATE_CHARS = "0123456789-/T: "


def py_decimal(text, precision=12, scale=2):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
        return None
    with localcontext() as ctx:
        ctx.prec = 400
        v = Decimal(t).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
        digits = len(format(abs(v), "f").split(".")[0].lstrip("0"))
        return v + 0 if digits <= precision - scale else None


def py_int(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def py_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date(int(text[:4]), int(text[5:7]), int(text[8:]))
    except ValueError:
        return None


numbers = st.lists(st.one_of(st.none(), st.text(NUMBER_CHARS, max_size=16),
                             st.decimals(allow_nan=False, allow_infinity=False, places=4).map(str)), min_size=50, max_size=50)
dates = st.lists(st.one_of(st.none(), st.text(DATE_CHARS, max_size=12),
                           st.dates(min_value=dt.date(1000, 1, 1)).map(lambda d: d.isoformat()),
                           st.tuples(st.integers(1000, 9999), st.integers(0, 13), st.integers(0, 32))
                           .map(lambda t: f"{t[0]:04d}-{t[1]:02d}-{t[2]:02d}")), min_size=50, max_size=50)


@settings(max_examples=8, deadline=None)
@given(numbers)
def test_decimal_and_int_text(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(decimal_text("s", 12).alias("d"), int_text("s").alias("i")).collect()
    for v, r in zip(values, got):
        assert r["d"] == py_decimal(v), v
        assert r["i"] == py_int(v), v


@settings(max_examples=8, deadline=None)
@given(dates)
def test_strict_date(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(strict_date("s")).collect()]
    assert got == [py_date(v) for v in values]
