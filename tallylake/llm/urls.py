"""URL filtering by host rules and, where no rule fits, by character models.

Two smoothed Markov models of variable order, one of URLs that rules allow
and one of URLs that they block, give every other URL a log-likelihood
difference per character.  A part of the rule-decided URLs is left out of the
counts and sets the difference from which a URL is accepted.  Counts come from
all URLs and are joined to the distinct five-character windows of the table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm.storage import broadcast_within, stored

#: Host and path of each rule; a longer rule wins over a shorter one.
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
ORDER = 5
SMOOTHING = 2.0


def _capitals_lowered(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path; both empty for null or a URL without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    return _capitals_lowered(F.regexp_extract(rest, "^[^/?#]*", 0)), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the URL's or above it and whose path starts the URL's."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _windows(text: Column) -> Column:
    """Every character of a text with the four before it, and its end."""
    padded = F.concat(F.lit("\u0001" * (ORDER - 1)), text, F.lit("\u0002"))
    return F.transform(F.sequence(F.lit(1), F.length(text) + 1), lambda i: F.substr(padded, i, F.lit(ORDER)))


def character_model(counted: DataFrame, wanted: DataFrame) -> DataFrame:
    """Log-likelihood difference of the last character of each wanted window.

    ``counted`` has ``window, allow, block`` (occurrences).  Each order's
    estimate is smoothed towards that of the next shorter context.
    """
    kinds = ["allow", "block"]
    model = wanted.select("window", *(F.lit(1 / 256).alias(f"p_{k}") for k in kinds))
    for n in range(ORDER):
        gram, context = F.right("window", F.lit(n + 1)), F.substr("window", F.lit(ORDER - n), F.lit(n))
        for name, key in (("seen", gram), ("around", context)):
            counts = counted.groupBy(key.alias(name)).agg(*(F.sum(k).alias(f"{name}_{k}") for k in kinds))
            model = model.withColumn(name, key).join(counts, name, "left")
        for k in kinds:
            seen, around = (F.coalesce(f"{name}_{k}", F.lit(0)) for name in ("seen", "around"))
            model = model.withColumn(f"p_{k}", (seen + SMOOTHING * F.col(f"p_{k}")) / (around + SMOOTHING))
        model = model.select("window", *(f"p_{k}" for k in kinds))
    return model.select("window", (F.log("p_allow") - F.log("p_block")).alias("ratio"))


def _calibrated(scores: DataFrame) -> float:
    """The difference that best parts allowed from blocked URLs, from counts per hundredth."""
    bins = scores.groupBy(F.round(F.greatest(F.least("score", F.lit(20)), F.lit(-20)), 2).alias("at")).pivot("verdict", ["allow", "block"]).count().fillna(0)
    rows = sorted((r["at"], r["allow"], r["block"]) for r in bins.collect())  # at most 4001
    allowed, blocked = sum(r[1] for r in rows), sum(r[2] for r in rows)
    if not allowed or not blocked:
        return 0.0
    best, least, below = (0.5, 0.0), 0.0, [0, 0]
    for (at, allow, block), after in zip(rows, [r[0] for r in rows[1:]] + [rows[-1][0] + 1], strict=True):
        below = [below[0] + allow, below[1] + block]
        right = (1 - below[0] / allowed + below[1] / blocked) / 2
        if right > best[0]:
            best, least = (right, at), (at + after) / 2
    return least


def filter_urls(pages: DataFrame, rules: dict[str, str] = RULES, url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``score`` to every row.

    The verdict is the longest fitting rule's, else accepted or blocked by the
    character models (``score`` is their difference per character, null where
    a rule decides).  A null URL or one without ``://`` has an empty host and
    path and is scored like any other.  If the rules decide no URL of one
    kind, the rest is allowed.  Columns of these names in ``pages`` are
    replaced; rows that repeat are all kept.
    """
    host, path = url_parts(F.col(url_col))
    judged = pages.withColumns({"host": host, "path": path})
    judged = judged.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    verdict = reduce(lambda rest, r: F.when(F.col("rule") == r, F.lit(rules[r])).otherwise(rest), rules, F.lit(None).cast("string"))
    texts = judged.select(F.concat("host", "path").alias("text"), verdict.alias("verdict")).groupBy("text", "verdict").agg(F.count("*").alias("n"))
    texts = stored(texts.withColumn("held", F.pmod(F.xxhash64("text"), F.lit(5)) == 0), "urls")

    of_kind = [F.sum(F.when(F.col("verdict") == k, F.col("n")).otherwise(0)).alias(k) for k in ("allow", "block")]
    counted = stored(texts.where("verdict is not null and not held").select("verdict", "n", F.explode(_windows(F.col("text"))).alias("window")).groupBy("window").agg(*of_kind), "windows")
    scored = texts.where("verdict is null or held").select("text", "verdict", F.explode(_windows(F.col("text"))).alias("window"))
    model = stored(character_model(counted, scored.select("window").distinct()), "model")
    scores = stored(scored.join(broadcast_within(model), "window").groupBy("text", "verdict").agg(F.avg("ratio").alias("score")), "scores")
    kinds = {r[0] for r in texts.where("verdict is not null").select("verdict").distinct().collect()}
    least = _calibrated(scores.where("verdict is not null")) if len(kinds) == 2 else float("-inf")

    rest = broadcast_within(scores.where("verdict is null").select("text", "score"))
    found = judged.withColumns({"verdict": verdict, "text_": F.concat("host", "path")}).join(rest.withColumnRenamed("text", "text_"), "text_", "left")
    by_model = F.when(F.col("score") >= least, F.lit("allow")).otherwise(F.lit("block"))
    return found.withColumn("score", F.when(F.col("verdict").isNull(), F.col("score"))).withColumn("verdict", F.coalesce("verdict", by_model)).drop("text_")


def filtered_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every row of the ``pages`` table."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict", "score")
