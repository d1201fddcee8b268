"""Licences of files, by TF-IDF cosine to templates and inheritance along paths.

Words are weighed by how many files use them, counted over all files.  Each
line and each paragraph of a file is a possible header.  One close enough to a
template gives its file that licence, as does an SPDX tag; a file that as a whole is close to a notice or to the
full text of a licence is a licence file and speaks for its directory.  Files without a header take the
licence of the nearest directory above them that has one.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from functools import partial, reduce
from importlib import resources
from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.llm.storage import stored

_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} General Public License "
    "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
_POINTER = "Use of this source code is governed by {} license that can be found in the LICENSE file."
#: Usual notices by SPDX identifier, one line or paragraph each.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", _POINTER.format("an Apache 2.0")],
    "MIT": [
        "Released under the MIT License.",
        _POINTER.format("an MIT-style"),
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions:",
    ],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", _GNU.format("", 3)],
    "GPL-2.0": [_GNU.format("", 2)],
    "LGPL-3.0": [_GNU.format("Lesser", 3)],
    "LGPL-2.1": [_GNU.format("Lesser", 2.1)],
    "AGPL-3.0": [_GNU.format("Affero", 3)],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted.",
        _POINTER.format("a BSD-style"),
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright. CC0 1.0 Universal."],
}
_TAG = r"SPDX-License-Identifier:[ \t]*([A-Za-z0-9][A-Za-z0-9.+-]*)"
_WORD = r"[a-z0-9]+(?:\.[0-9]+)*"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0))


def _word_table(spark: SparkSession, weights: dict[str, float], templates: list[dict[str, float]]) -> DataFrame:
    """Every template word with its weight and its part in each template."""
    rows = [{"word": w, "weight": v, "parts": [t.get(w, 0.0) for t in templates]} for w, v in weights.items()]
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), "array<struct<word:string,weight:double,parts:array<double>>>")))


def _matches(texts: DataFrame, keys: list[str], words: DataFrame, other: float, names: list[str], named: list[list[str]], least: float) -> DataFrame:
    """Best template of every text (``keys, text``) with at least the given cosine.

    A text must hold all ``named`` words of a template: they tell its licence from others with the same wording.
    """
    counts = texts.select(*keys, F.explode(_words(F.col("text"))).alias("word")).groupBy(*keys, "word").agg(F.count("*").alias("n"))
    weighed = counts.join(F.broadcast(words), "word", "left").withColumn("weight", F.col("n") * F.coalesce("weight", F.lit(other)))
    sums = [F.sum(F.col("weight") * F.coalesce(F.col("parts")[i], F.lit(0.0))).alias(f"sum{i}") for i in range(len(names))]
    telling = sorted({w for words_of in named for w in words_of})
    held = [F.max(F.col("word") == w).alias(f"has{i}") for i, w in enumerate(telling)]
    scored = weighed.groupBy(*keys).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"), *sums, *held)

    def score(i: int) -> Column:
        cosine = F.col(f"sum{i}") / F.col("norm")
        return reduce(lambda c, w: F.when(F.col(f"has{telling.index(w)}"), c), named[i], cosine)

    best = F.array_max(F.array(*(F.struct(score(i).alias("score"), F.lit(name).alias("licence")) for i, name in enumerate(names))))
    return scored.select(*keys, best.alias("best")).select(*keys, "best.*").where(F.col("score") >= least)


def _telling_words(template: dict[str, float], uses: dict[str, int], least: float) -> list[str]:
    """Words, as little used as possible, of which every text that matches the template has one.

    A text's cosine to a template is at most the norm of the weights of the
    words they share, so a text with none of these words stays below ``least``.
    """
    rest, telling = sum(v * v for v in template.values()), []
    for word in sorted(template, key=lambda w: ((uses.get(w, 0) + 1) / template[w] ** 2, w)):
        if rest < least * least - 1e-9:
            break
        telling.append(word)
        rest -= template[word] ** 2
    return telling


def _telling_pattern(templates: list[dict[str, float]], uses: dict[str, int], least: float) -> str:
    """Pattern that finds a telling word in every lower-case text that matches a template."""
    telling = sorted({w for t in templates for w in _telling_words(t, uses, least)})
    # Letters and digits around a word would make it another one.
    return rf"(?<![a-z])(?:{'|'.join(re.escape(w) + ('' if '.' in w else '(?![a-z0-9])') for w in telling)})"


def full_texts() -> dict[str, str]:
    """Full licence texts by SPDX identifier."""
    return {f.name.removesuffix(".txt"): f.read_text() for f in resources.files("tallylake.llm.licence_texts").iterdir() if f.name.endswith(".txt")}


def licences(files: DataFrame, templates: dict[str, list[str]] = TEMPLATES, least: float = 0.7, path_col: str = "path", text_col: str = "text", texts: dict[str, str] | None = None) -> DataFrame:
    """Licence of every file: ``path, own_licence, score, licence, inherited_from``.

    ``least`` is the cosine from which a line, paragraph or file matches a template.
    Lines and paragraphs are compared with the notices in ``templates``, whole
    files also with the full ``texts`` (``full_texts()`` if not given).  A line
    without letters or digits ends a paragraph.  A notice that names its licence
    by a part of its identifier matches only texts that name it too.  The first
    SPDX tag of a file decides over everything else, with a score of 1.
    ``inherited_from`` is the directory whose licence file decides, null where
    the file has a header of its own or no directory above it has a licence
    (``licence`` is then null).  A directory with several licence files takes
    the best match, ties by name.  Null and empty texts have no header; a null
    path inherits nothing.  Rows that repeat a path share its best header.
    """
    files = files.select(F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    notes = [(name, text) for name, several in templates.items() for text in several]
    every = [*notes, *sorted((full_texts() if texts is None else texts).items())]
    named = [sorted({*_plain_words(name)} & {*_plain_words(text)} - {"3"}) for name, text in notes]
    counted = [Counter(_plain_words(text)) for _, text in every]
    vocabulary = sorted({w for t in counted for w in t})
    held = F.array_intersect(_words(F.col("text")), F.array(*map(F.lit, vocabulary)))
    n = files.count()
    uses = {r[0]: r[1] for r in files.select(F.explode(held).alias("word")).groupBy("word").count().collect()}  # at most the templates' words
    weights = {w: log((n + 1) / (uses.get(w, 0) + 1)) + 1 for w in vocabulary}
    ready = []
    for counts in counted:
        own = {w: k * weights[w] for w, k in counts.items()}
        norm = sum(v * v for v in own.values()) ** 0.5
        ready.append({w: v / norm for w, v in own.items()})
    names, notices = [name for name, _ in every], ready[: len(notes)]

    tag = F.regexp_extract("text", _TAG, 1)
    likely = stored(files.where(F.lower("text").rlike(_telling_pattern(ready, uses, least)) | F.col("text").contains("SPDX-License-Identifier:")), "licensed")
    # A line without letters or digits ends a paragraph; paragraphs of one line are lines already.
    paragraphs = F.filter(F.split("text", r"\n[^A-Za-z0-9\n]*+(?=\n)"), lambda p: F.trim(p, F.lit("\n")).contains("\n"))
    lines = likely.select("path", F.explode(F.concat(F.split("text", "\n"), paragraphs)).alias("text")).where(F.lower("text").rlike(_telling_pattern(notices, uses, least)))
    lines = lines.withColumn("row", F.monotonically_increasing_id())
    other = log(n + 1) + 1
    first = Window.partitionBy("path").orderBy(F.desc("score"), "licence")
    table = partial(_word_table, files.sparkSession, weights)
    headers = _matches(stored(lines, "lines"), ["path", "row"], table(notices), other, names[: len(notices)], named, least)
    whole = stored(_matches(likely.withColumn("row", F.monotonically_increasing_id()), ["path", "row"], table(ready), other, names, [*named, *([] for _ in every[len(notes) :])], least), "whole")
    tagged = likely.select("path", F.lit(None).cast("bigint").alias("row"), F.lit(2.0).alias("score"), tag.alias("licence")).where("licence != ''")
    headers = headers.unionByName(whole).unionByName(tagged).withColumn("place", F.row_number().over(first)).where("place = 1").select("path", F.col("licence").alias("own_licence"), F.least("score", F.lit(1.0)).alias("score"))
    headers = stored(headers, "headers")

    folder = F.regexp_extract("path", "^(.*)/[^/]*$", 1)
    of_folder = whole.where("path is not null").withColumn("folder", folder).groupBy("folder").agg(F.min(F.struct(-F.col("score"), F.col("licence").alias("licence"))).alias("best")).select("folder", F.col("best.licence").alias("given"))
    # Folders, not files, look upwards; each has as many rows as it is deep.
    folders = files.where("path is not null").select(folder.alias("below")).distinct()
    parts = F.split("below", "/")
    above = folders.select("below", F.explode(F.sequence(F.lit(0), F.size(parts))).alias("depth")).withColumn("folder", F.array_join(F.slice(parts, F.lit(1), F.col("depth")), "/"))
    nearest = above.join(of_folder, "folder").groupBy("below").agg(F.max(F.struct("depth", "folder", "given")).alias("near"))
    found = files.select("path").withColumn("below", folder).join(headers, "path", "left").join(nearest, "below", "left")
    inherited = F.col("own_licence").isNull()
    return found.select("path", "own_licence", "score", F.coalesce("own_licence", "near.given").alias("licence"), F.when(inherited, F.col("near.folder")).alias("inherited_from"))


def _plain_words(text: str) -> list[str]:
    return re.findall(_WORD, text.lower())


def licences_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence of every row of ``documents``, filed by source and language."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    path = F.concat_ws("/", "source", "lang", F.col("doc_id").cast("string"))
    found = licences(documents.select(path.alias("path"), "text"))
    return found.select(F.regexp_extract("path", "([^/]*)$", 1).cast("bigint").alias("doc_id"), "*")
