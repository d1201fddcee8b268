"""The Merkle manifest against a plain-Python tree."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from tallylake.llm import manifest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc_id, text, lang, source, n_chars) -> str:
    fields = (None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text))
    return digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in fields))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, bool]]]]:
    """Root, and per leaf its siblings with their side."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, places, strict=True):
            proof.append((nodes[i ^ 1] if i ^ 1 < len(nodes) else "", bool(i & 1)))
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        places = [i // 2 for i in places]
    return nodes[0], proofs


def expected(rows: list[tuple]) -> list[tuple]:
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    parts = {x: sorted((r for r in rows if r[2] == x), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(*r))) for x in langs}
    trees = {x: tree([leaf_of(*r) for r in parts[x]]) for x in langs}
    root, tops = tree([trees[x][0] for x in langs])
    out = []
    for x, top in zip(langs, tops, strict=True):
        for r, own in zip(parts[x], trees[x][1], strict=True):
            tampered = r[0] is not None and r[4] is not None and zlib.crc32(str(r[0]).encode()) % 7 == 0
            node = leaf_of(*r[:4], r[4] + 1) if tampered else leaf_of(*r)
            for sibling, on_left in own + top:
                node = digest(sibling, node) if on_left else digest(node, sibling)
            out.append((r[0], leaf_of(*r), trees[x][0], root, digest(*(s for s, _ in own + top)), node, not tampered))
    return out


def in_order(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.mark.parametrize("levels", [2, 8])
def test_manifest_equals_a_plain_tree(spark, tmp_path, monkeypatch, levels):
    """Small blocks give trees of several tiers; odd rows are null, repeated, empty or long."""
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "WIDTH", 2**levels)
    rows = [(i, f"text é {i}", "en" if i % 3 else "fr", "s", i) for i in range(150)]
    rows += [(200, None, None, None, None), (201, "", "", "", 0), (202, "x" * 70_000, "é", "s", 5), (203, "a", "z", "s", 1)]
    rows += [(204, "same", "z", "s", 4)] * 2 + [(None, "no id", "z", "s", None)] + [(205 + i, "b", "five", "s", 1) for i in range(5)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    found = manifest.documents_manifest(spark, str(tmp_path))
    assert in_order(found.collect()) == in_order(expected(rows))


def test_small_and_empty_tables(spark):
    one = spark.createDataFrame([(1, "en", digest("a"), "kept", "old")], "id int, lang string, leaf string, part string, root string")
    row = manifest.merkle_manifest(one, part="lang", key="id").first()
    assert (row["subroot"], row["root"], row["proof"], row["part"]) == (digest("a"), digest("a"), [], "kept")
    assert manifest.merkle_manifest(one.limit(0), part="lang", key="id").count() == 0
