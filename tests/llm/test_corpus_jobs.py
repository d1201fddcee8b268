"""Corpus jobs on small made-up rows, odd ones included, against plain-Python answers."""

from __future__ import annotations

import hashlib
import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallylake.llm.components import connected_components
from tallylake.llm.hashing import mix
from tallylake.llm.licences import full_texts, licences
from tallylake.llm.mixing import copies_taken, mix_sources, mixing_plan, sized_documents
from tallylake.llm.near_duplicates import near_duplicates
from tallylake.llm.personal_data import candidate_judge, redacted, with_personal_data
from tallylake.llm.pieces import PieceModel, piece_coders
from tallylake.llm.quality import quality_rule
from tallylake.llm.storage import stored
from tallylake.llm.toxicity import toxicity_score
from tallylake.llm.urls import filter_urls
from tallylake.llm.vectors import nearest_neighbours

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("ab cd ef gh".split()) + str(rng.randrange(500)) for _ in range(words))


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank and very long texts, a null id, equal texts and a repeated row."""
    texts = [None, "", " \n\t", "one", prose(1), prose(1), prose(2) + " " + prose(1), "x" * 70_000, "▁ \U0001f600  a\r\n"]
    rows = [(i, t, "en", "s" if i % 2 else None, 0) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (4, prose(1), "en", None, 0), (None, prose(1), None, "s", None)], DOCUMENTS).withColumn("id", F.lit("clash")).withColumn("key", F.lit(1))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (91, 90), (7, 7)], "x bigint, y bigint")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 90: 90, 91: 90}
    assert connected_components(links.limit(0)).count() == 0


def test_near_duplicates(spark, odd):
    near = prose(5).rsplit(" ", 1)[0] + " changed"
    more = spark.createDataFrame([(50, prose(5)), (51, near), (52, prose(6))], "doc_id bigint, text string")
    rows = near_duplicates(odd.select("doc_id", "text", "id").unionByName(more, allowMissingColumns=True)).collect()
    found = {r["doc_id"]: (r["component_id"], r["kept"]) for r in rows if r["doc_id"] is not None}
    assert found[5] == (4, False) and found[51] == (50, False) and found[52] == (52, True)
    assert all(found[i] == (i, True) for i in (0, 1, 2, 3, 4, 6, 7, 8, 50))
    assert len(rows) == 14 and [(r["component_id"], r["kept"]) for r in rows if r["doc_id"] is None] == [(None, True)]
    assert near_duplicates(odd.limit(0)).count() == 0


def test_quality_and_toxicity(spark, odd):
    junk = [" ".join(f"{w}###" for w in prose(i).split()) for i in range(60)]
    rude = [prose(i + 500) + " you blorft" for i in range(60)]  # an invented insult
    texts = [*(prose(i + 100) for i in range(60)), *junk, *rude]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(not 60 <= i < 120), int(i >= 120)) for i in range(180)], "doc_id bigint, quality int, toxic int")
    kept = {r[0]: r[1] for r in docs.select("doc_id", quality_rule(docs, labels)("text")["kept"]).collect()}
    assert sum(kept[i] == (not 60 <= i < 120) for i in kept) >= 170
    score = toxicity_score(docs, labels)
    right = docs.select((F.col("doc_id") >= 120) == (score("text") >= 0.5)).collect()
    assert sum(r[0] for r in right) >= 170
    for judge in (quality_rule(odd, labels.limit(0)), toxicity_score(odd, labels.limit(0)), quality_rule(docs, labels), score):
        assert len(odd.select(judge("text")).collect()) == 11


def test_personal_data(spark, odd):
    # Made-up addresses and numbers.
    text = "é a.b@mail.example.com, 10.0.0.300 10.0.0.7 4111 1111 1111 1111 x +1 (555) 010-7788."
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id bigint, text string")
    rows = with_personal_data(docs, judge=candidate_judge(docs)).withColumn("t", redacted(F.col("text"), F.col("spans"))).orderBy("doc_id").collect()
    assert [(s["kind"], text[s["start"] : s["end"]]) for s in rows[0]["base_spans"]] == [(0, "a.b@mail.example.com"), (1, "10.0.0.7"), (3, "+1 (555) 010-7788")]
    assert rows[0]["t"].startswith("é <email>, 10.0.0.300 <ip> ") and rows[0]["t"].endswith("x <phone>.")
    assert [r["base_spans"] for r in rows[1:]] == [[], []] and rows[1]["t"] is None
    assert with_personal_data(odd).count() == 11


def test_national_phone_numbers(spark):
    # Made-up addresses and numbers.
    rng = random.Random(4)
    seen = [f"call +1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)} or {rng.randrange(11, 250)}.0.{rng.randrange(250)}.17, 4111 1111 1111 1111 now" for _ in range(300)]
    text = "ask (555) 010-7788 or 10.20.30.300 today"
    docs = spark.createDataFrame([*enumerate(seen), (900, text)], "doc_id bigint, text string")
    row = with_personal_data(docs, judge=candidate_judge(docs)).where("doc_id = 900").select("*", redacted(F.col("text"), F.col("spans")).alias("t")).first()
    assert row["base_spans"] == [] and row["t"] == "ask <phone> or 10.20.30.300 today"


def test_many_matches_in_one_text(spark):
    # Made-up addresses, more than fit one block of running totals.
    text = "é " + " | ".join(f"10.0.{i % 250}.{i // 250}" for i in range(3000))
    row = with_personal_data(spark.createDataFrame([(1, text)], "doc_id bigint, text string"), judge=candidate_judge(spark.createDataFrame([], "doc_id bigint, text string")))
    row = row.select("*", redacted(F.col("text"), F.col("spans")).alias("t")).first()
    assert [text[s["start"] : s["end"]] for s in row["base_spans"]] == text[2:].split(" | ")
    assert row["t"] == "é " + " | ".join(["<ip>"] * 3000)


def test_mixing(spark, odd):
    rows = [(i, "w " * (1 + i % 7), "en", "abc"[i % 3], 0) for i in range(3000)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    sized = sized_documents(docs)
    plan = mixing_plan(sized)
    taken = sized.join(plan, "key").groupBy("key").agg(F.sum(F.col("size") * copies_taken()).alias("taken"), F.first("target").alias("target")).collect()
    assert len(taken) == 3 and all(abs(r["taken"] - r["target"]) <= 7 for r in taken)
    assert [round(r["target"] / sum(x["target"] for x in taken), 2) for r in sorted(taken)] == [0.44, 0.19, 0.37]
    assert mix_sources(docs, plan).columns == docs.columns
    assert mix_sources(odd, mixing_plan(sized_documents(odd))).columns == odd.columns
    assert mix_sources(odd.limit(0), mixing_plan(sized_documents(odd.limit(0)))).count() == 0


def test_urls(spark):
    urls = ["http://EXAMPLE.com/en/1?q", "https://www.example.com/en/", "ftp://a.net/fr/x#y", "http://a.net/de/", "nourl", None, "http://badexample.com/en/2"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string").withColumn("host", F.lit("old"))
    rows = filter_urls(pages).orderBy("page_id").collect()
    assert [r["rule"] for r in rows] == ["example.com/en/", "www.example.com/en/", "net/fr/", None, None, None, "com/"]
    assert [(r["host"], r["path"]) for r in rows[:3]] == [("example.com", "/en/1"), ("www.example.com", "/en/"), ("a.net", "/fr/x")]
    assert all(r["verdict"] in ("allow", "block") for r in rows) and filter_urls(pages.limit(0)).count() == 0


def test_licences(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/code", "x = 1"), ("c/code", "# Licensed under the Apache License, Version 2.0.\n" + prose(3)), ("c/more", None), (None, "")]
    files += [(f"d/{i}", prose(i)) for i in range(20)]
    found = {r["path"]: (r["licence"], r["inherited_from"]) for r in licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found["a/LICENSE"] == ("MIT", None) and found["a/b/code"] == ("MIT", "a")
    assert found["c/code"] == ("Apache-2.0", None) and found["c/more"] == (None, None) and found[None] == (None, None)


def test_licences_where_most_files_carry_one_notice(spark):
    notice = "# Licensed under the Apache License, Version 2.0.\n"
    files = [(f"d/{i}", notice + prose(i)) for i in range(30)] + [("e/1", prose(40)), ("e/2", "Released under the MIT License.\n" + prose(41))]
    found = {r["path"]: r["own_licence"] for r in licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {**{f"d/{i}": "Apache-2.0" for i in range(30)}, "e/1": None, "e/2": "MIT"}
    single = licences(spark.createDataFrame(files[:1], "path string, text string")).collect()
    assert [r["own_licence"] for r in single] == ["Apache-2.0"]


def test_usual_headers_in_comments(spark):
    gnu = """/*
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU {}General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful.
 */
"""
    permission = full_texts()["MIT"].split("\n\n")[1]
    pointer = "// Use of this source code is governed by {} license that can be\n// found in the LICENSE file.\n\n"
    heads = {
        "tag": ("# SPDX-License-Identifier: MIT\n", "MIT"), "other tag": ("// SPDX-License-Identifier: EPL-2.0\n", "EPL-2.0"),
        "mit": ("".join(f"# {line}\n" for line in permission.split("\n")) + "\n", "MIT"),
        "gpl": (gnu.format(""), "GPL-3.0"), "lgpl": (gnu.format("Lesser "), "LGPL-3.0"), "agpl": (gnu.format("Affero "), "AGPL-3.0"),
        "bsd": (pointer.format("a BSD-style"), "BSD-3-Clause"), "unknown": (pointer.format("a proprietary"), None), "none": ("", None),
    }
    files = [(path, head + prose(i)) for i, (path, (head, _)) in enumerate(heads.items())] + [(f"x{i}", prose(i)) for i in range(20, 30)]
    found = {r["path"]: r["own_licence"] for r in licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert {path: found[path] for path in heads} == {path: licence for path, (_, licence) in heads.items()}
    assert all(found[f"x{i}"] is None for i in range(20, 30))
    assert licences(spark.createDataFrame([], "path string, text string")).count() == 0


def test_full_licence_files_speak_for_their_folders(spark):
    files = [row for name, text in full_texts().items() for row in ((f"{name}/LICENSE", f"Copyright (c) 2020 Some Holder\n\n{text}"), (f"{name}/src/code", prose(7)))]
    found = {r["path"]: (r["licence"], r["inherited_from"]) for r in licences(spark.createDataFrame([*files, ("other/code", prose(8))], "path string, text string")).collect()}
    assert len(full_texts()) == 6 and found.pop("other/code") == (None, None)
    assert found == {p: (p.split("/")[0], None if p.endswith("LICENSE") else p.split("/")[0]) for p, _ in files}


def test_vectors_equal_brute_force(spark):
    x = np.random.default_rng(3).normal(size=(400, 32))
    x[7] = x[8]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32), (903, [])]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 20 == 0, k=10, block=64).collect()
    score = x @ x.T
    np.fill_diagonal(score, -np.inf)
    wanted = {(q, v) for q in range(0, 400, 20) for v in np.argsort(-score[q], kind="stable")[:10].tolist()}
    assert len({(r["query_id"], r["vec_id"]) for r in found} & wanted) >= 0.97 * len(wanted) and len(found) == len(wanted)


def test_pieces_round_trip(spark, odd):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    usual = sentencepiece.SentencePieceProcessor(model_file=path)
    for skip in (0.0, 0.3):
        encode, decode = piece_coders(path, skip=skip)
        rows = odd.select("text", encode("text").alias("ids")).withColumn("back", decode("ids")).collect()
        assert all(r["back"] == r["text"] for r in rows)
        same = [list(usual.encode(r["text"])) == r["ids"] for r in rows if r["text"] and "▁" not in r["text"]]
        assert all(same) if not skip else not all(same)


def test_every_occurrence_draws_its_own_merges(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, word = PieceModel(path), " international"
    symbols = model.symbols(np.array([list(map(ord, word))]))
    keys = mix(np.arange(3000, dtype=np.uint64))
    parts, number = model.merge_words(symbols, np.zeros(3000, np.int64), keys, 0.1)
    merged = {int(r): s[s >= 0].tolist() for rows, found in parts for r, s in zip(rows, found, strict=True)}
    assert all(merged[n] == model.merge_long(symbols[0], k, 0.1).tolist() for n, k in zip(number.tolist(), keys, strict=True))
    assert len({tuple(merged[n]) for n in number.tolist()}) > 8
    encode, decode = piece_coders(path)
    rows = spark.range(40).select(F.lit("some international words").alias("t"), "id").select("t", encode("t", "id").alias("ids")).withColumn("back", decode("ids")).collect()
    assert len({tuple(r["ids"]) for r in rows}) > 8 and all(r["back"] == r["t"] for r in rows)


def test_pipeline_keeps_columns(spark, odd, tmp_path):
    odd.select(DOCUMENTS.replace(" bigint", "").replace(" string", "").split(", ")).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert rows and all(len(r["ids"]) > 50 for r in rows)


def test_stored_tables_leave_no_shuffle_files(spark):
    def shuffle_files() -> set[str]:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {f for f in files.split("\n") if os.path.basename(f).startswith("shuffle_") and f.endswith(".data")}

    before = shuffle_files()
    table = stored(spark.range(1000).repartition(7, "id"), "shuffled")
    table = stored(table.groupBy((F.col("id") % 10).alias("k")).count(), "counted")
    # Spark deletes the files in the background.
    deadline = time.monotonic() + 20
    while shuffle_files() - before and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not shuffle_files() - before
    assert table.agg(F.sum("count")).first()[0] == 1000
