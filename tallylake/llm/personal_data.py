"""Personal data in texts: strict patterns, and candidates judged by boosted trees.

Strict patterns for e-mail and IP addresses, card and phone numbers give base
spans.  They lose data that stands beside other digits or is written with
"(at)" and "dot", so looser generators propose further, overlapping spans.
Boosted trees judge these by their format and surroundings.  They learn from
the corpus itself: a candidate that equals a base span is an example; one that
only overlaps a base span, or is cut out of a longer word, is a counterexample.
Phone numbers serve once more without their country code, as the strict pattern
finds no national ones.  All of it is column
expressions over whole texts, in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm.boosting import BoostedTrees

KINDS = ["email", "ip", "card", "phone"]
_NAME = "[A-Za-z0-9._%+-]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Possessive repeats and looked-up starts keep the time linear in the text's length.
STRICT = {
    "email": rf"(?:(?<!{_NAME})|\G){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = [
    ("email", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?(?:@|[\[(] ?at ?[\])]) ?[A-Za-z0-9-]{1,63}+(?: ?(?:\.|[\[(] ?dot ?[\])]) ?[A-Za-z0-9-]{1,63}+){1,8}"),
    ("card", r"(?<![0-9])[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])"),
    ("phone", r"(?<![0-9.])(?:\+[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{2,4}\)|[0-9]{3})[\x20.-]?[0-9]{3}[\x20.-]?[0-9]{4}(?![0-9])"),
    ("phone", r"\+?[0-9][0-9\x20().-]{6,16}[0-9](?![0-9])"),
]
#: A country code that stands apart from the rest of the number.
COUNTRY = r"^\+[0-9]{1,3}(?:[\x20.-]+|(?=\())"
FEATURES = ["kind", "length", "digits", "marks", "plus", "brackets", "groups", "before", "after", "luhn"]


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where it is used for every element of an array."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _running(values: Column, total: Callable[[Column], Column]) -> Column:
    """The total of an array up to each of its elements: over whole blocks first, then within the element's own."""
    block = 64

    def from_blocks(v: Column, totals: Column) -> Column:
        before = F.transform(totals, lambda _, b: total(F.slice(totals, F.lit(1), b)))

        def up_to(i: Column, t: Column) -> Column:
            return total(F.array(F.get(t, F.floor(i / block).cast("int")), total(F.slice(v, i - i % block + 1, i % block + 1))))

        return _with(before, lambda t: F.transform(v, lambda _, i: up_to(i, t)))

    def of(v: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.greatest(F.floor((F.size(v) - 1) / block), F.lit(0)).cast("int"))
        return _with(F.transform(blocks, lambda b: total(F.slice(v, b * block + 1, F.lit(block)))), lambda t: from_blocks(v, t))

    return _with(values, of)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, b: a + b)


def _located(text: Column, pattern: str) -> Column:
    """Matches of a pattern with their start and end in code points."""

    def placed(found: Column) -> Column:
        # A match ends after all the gaps and matches up to it.
        lengths = F.zip_with(found, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), lambda match, gap: F.length(match) + F.length(gap))
        ends = _running(lengths, _sum)
        return F.zip_with(found, ends, lambda match, end: F.struct((end - F.length(match)).alias("start"), end.alias("end"), match.alias("match")))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return _with(found, lambda f: F.when(F.size(f) > 0, placed(f)).otherwise(F.array().cast("array<struct<start:int,end:int,match:string>>")))


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.call_function("luhn_check", _digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(8, 15)
    return F.lit(True)


def base_spans(text: Column) -> Column:
    """Spans of the strict patterns as structs of ``kind`` (index in KINDS), ``start`` and ``end``."""

    def of_kind(i: int, kind: str) -> Column:
        valid = F.filter(_located(text, STRICT[kind]), lambda x: _valid(kind, x["match"]))
        return F.transform(valid, lambda x: F.struct(F.lit(i).alias("kind"), x["start"].alias("start"), x["end"].alias("end")))

    return F.concat(*(of_kind(i, kind) for i, kind in enumerate(KINDS)))


def candidates(text: Column) -> Column:
    """Proposed spans with the features of their format and surroundings."""

    def described(kind: str) -> Callable[[Column], Column]:
        def of(x: Column) -> Column:
            match, digits = x["match"], _digits(x["match"])
            before, after = F.substr(text, x["start"], F.lit(1)), F.substr(text, x["end"] + 1, F.lit(1))
            numbers = [
                F.lit(KINDS.index(kind)), F.length(match), F.length(digits), F.length(match) - F.length(F.regexp_replace(match, "[ .-]", "")),
                match.startswith("+").cast("int"), match.contains("(").cast("int"), F.size(F.split(match, "[^0-9]+")),
                F.when(x["start"] == 0, 0).when(before.rlike("[0-9]"), 3).when(before.rlike(r"[\s]"), 0).when(before.rlike("[A-Za-z]"), 2).otherwise(1),
                F.when(after == "", 0).when(after.rlike("[0-9]"), 3).when(after.rlike(r"[\s]"), 0).when(after.rlike("[A-Za-z]"), 2).otherwise(1),
                F.call_function("luhn_check", digits).cast("int"),
            ]
            return F.struct(F.lit(KINDS.index(kind)).alias("kind"), x["start"].alias("start"), x["end"].alias("end"), F.array(*(n.cast("double") for n in numbers)).alias("x"))

        return of

    return F.concat(*(F.transform(_located(text, pattern), described(kind)) for kind, pattern in LOOSE))


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _equal(a: Column, b: Column) -> Column:
    return (a["kind"] == b["kind"]) & (a["start"] == b["start"]) & (a["end"] == b["end"])


def _national(texts: DataFrame) -> DataFrame:
    """Every base phone number without its country code, between its neighbours, as a text with one base span."""
    phone = F.explode(F.filter("base", lambda b: b["kind"] == KINDS.index("phone"))).alias("b")
    start, end = F.col("b.start"), F.col("b.end")
    before = F.when(start > 0, F.substr("text", start, F.lit(1))).otherwise("")
    number = F.substr("text", start + 1, end - start)
    cut = texts.select("_id", "text", phone).select("_id", before.alias("before"), number.alias("number"), F.substr("text", end + 1, F.lit(1)).alias("after"))
    cut = cut.where(F.col("number").rlike(COUNTRY)).withColumn("number", F.regexp_replace("number", COUNTRY, ""))
    at = F.length("before")
    base = F.array(F.struct(F.lit(KINDS.index("phone")).alias("kind"), at.alias("start"), (at + F.length("number")).alias("end")))
    return cut.select("_id", F.concat("before", "number", "after").alias("text"), base.alias("base"))


def candidate_judge(documents: DataFrame, max_documents: int = 20_000, precision: float = 0.99, id_col: str = "doc_id", text_col: str = "text") -> tuple[BoostedTrees, float]:
    """Trees, and the margin from which a candidate counts, learned from the corpus.

    Up to ``max_documents`` documents, picked by a hash of their id, supply at
    most as many examples.  Three quarters fit the trees; the rest gives the
    lowest margin at which ``precision`` of the accepted examples are right.
    """
    ids = documents.select(F.col(id_col).alias("_id")).where("_id is not null").distinct().orderBy(F.xxhash64("_id"), "_id").limit(max_documents)
    text = documents.join(F.broadcast(ids), documents[id_col] == ids["_id"]).select("_id", F.col(text_col).alias("text"))
    text = text.withColumn("base", base_spans(F.col("text")))
    rows = text.unionByName(_national(text)).select("_id", "base", candidates(F.col("text")).alias("more")).where("size(more) > 0")
    glued = F.greatest(F.col("c.x")[FEATURES.index("before")], F.col("c.x")[FEATURES.index("after")]) >= 2
    rows = rows.select("_id", "base", F.explode("more").alias("c")).where(glued | F.exists("base", lambda b: _overlap(b, F.col("c"))))
    rows = rows.select("_id", "c", F.exists("base", lambda b: _equal(b, F.col("c"))).cast("int").alias("y")).orderBy(F.xxhash64("_id", "c.start", "c.kind"), "_id", "c.start", "c.end", "c.kind").limit(max_documents)
    found = [(r["x"], r["y"]) for r in rows.select("c.x", "y").collect()]
    x, y = np.array([f[0] for f in found], float).reshape(len(found), len(FEATURES)), np.array([f[1] for f in found], float)
    fit = np.arange(len(y)) % 4 != 3
    trees = BoostedTrees(x[fit], y[fit], trees=20)
    margins, right = trees.margins(x[~fit]), y[~fit]
    order = np.argsort(-margins, kind="stable")
    good = np.flatnonzero((np.cumsum(right[order]) >= precision * np.arange(1, len(order) + 1)) & np.append(np.diff(margins[order]) != 0, True)) if len(order) else []
    return trees, float(margins[order][good[-1]]) if len(good) else float("inf")


def with_personal_data(documents: DataFrame, text_col: str = "text", judge: tuple[BoostedTrees, float] | None = None, id_col: str = "doc_id") -> DataFrame:
    """Add ``base_spans`` and ``spans`` (base and accepted ones) to every row.

    A span is a struct of ``kind`` (index in KINDS), ``start`` and ``end`` in
    code points, end exclusive; both lists are sorted.  An accepted candidate
    overlaps no base span and no candidate with a higher margin.  Null and
    empty texts have no spans.
    """
    trees, least = judge or candidate_judge(documents, id_col=id_col, text_col=text_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = documents.withColumns({"base_spans": F.array_sort(base_spans(text)), "_more": candidates(text)})
    free = F.filter("_more", lambda c: ~F.exists("base_spans", lambda b: _overlap(b, c)))

    def judged(c: Column) -> Column:
        return F.struct(trees.expression([c["x"][i] for i in range(len(FEATURES))]).alias("margin"), c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end"))

    found = found.withColumn("_more", F.filter(F.transform(free, judged), lambda c: c["margin"] >= least))
    best = F.filter("_more", lambda c: ~F.exists("_more", lambda d: _overlap(c, d) & (F.struct(d["margin"], d["end"] - d["start"], -d["start"], -d["kind"]) > F.struct(c["margin"], c["end"] - c["start"], -c["start"], -c["kind"]))))
    more = F.array_distinct(F.transform(best, lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end"))))
    return found.withColumn("spans", F.array_sort(F.concat("base_spans", more))).drop("_more")


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind, such as ``<email>``."""
    names = F.array(*(F.lit(f"<{k}>") for k in KINDS))

    def cut(at: Column) -> Column:
        # Where the text goes on before each span, and after the last one.
        ends = F.concat(F.array(F.lit(0)), _running(F.transform(at, lambda s: s["end"]), lambda v: F.coalesce(F.array_max(v), F.lit(0))))

        def piece(s: Column, end: Column) -> Column:
            kept = F.substr(text, end + 1, F.greatest(s["start"] - end, F.lit(0)))
            return F.concat(kept, F.when(s["start"] >= end, F.element_at(names, s["kind"] + 1)).otherwise(""))

        def joined(ends: Column) -> Column:
            pieces = F.zip_with(at, F.slice(ends, F.lit(1), F.size(at)), piece)
            return F.concat(F.array_join(pieces, ""), F.substr(text, F.element_at(ends, -1) + 1))

        return _with(ends, joined)

    at = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.when(F.size(spans) > 0, _with(at, cut)).otherwise(text)


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every row of ``documents``."""
    found = with_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))

    def number_of(i: int) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == i)).cast("bigint").alias(f"n_{KINDS[i]}")

    return found.select("doc_id", *map(number_of, range(len(KINDS))), F.sha2(_listed(F.col("base_spans")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
