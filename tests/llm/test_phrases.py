"""Collocations against plain-Python counts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallylake.llm import phrases


def expected(rows: list[tuple], least: int, covered: int, top: int) -> list[tuple]:
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            counts[lang or "und"].update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        total, found = sum(n for p, n in f.items() if len(p) == 1), []
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        around = Counter()
        for p, a in frequent.items():
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    around[part] = max(around[part], a)
        for p, a in frequent.items():
            if not (len(p) == 2 and 100 * around[p] >= covered * a and around[p]):
                score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, total, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_bytes, top", [(1 << 20, 2000), (300, 2000), (1 << 20, 7)])
def test_collocations_equal_plain_counts(spark, monkeypatch, shard_bytes, top):
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard_bytes)
    rng = random.Random(8)
    names = ["Red", "red", "é", "tea", "New", "York", "city", "of", "x y"]
    rows = [(rng.choice(["en", "fr", None, "und"]), "".join(rng.choice(names) + rng.choice([" ", " ", " ", "\t ", ". ", ",", "\n"]) for _ in range(60))) for _ in range(60)]
    rows += [("en", None), ("en", ""), ("en", " \n."), ("de", "one two"), ("en", "new york city " * 3000), ("fr", "a b " * 6), ("fr", "a b " * 6), (None, "  " * 30)]
    documents = spark.createDataFrame([(*r, "clash", 1) for r in rows], "lang string, text string, word string, n int").repartition(3)
    found = phrases.collocations(documents, top=top)
    assert sorted(tuple(r) for r in found.collect()) == expected(rows, 10, 50, top)


def test_no_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_long_phrases_of_one_shard():
    """Extension to both sides reaches every phrase up to the wanted length."""
    sequence = np.random.default_rng(2).integers(0, 4, 500, dtype=np.int32)
    found = {tuple(p): n for part, count in phrases.shard_phrases(sequence, 5) for p, n in zip(part.tolist(), count.tolist(), strict=True)}
    windows = [tuple(sequence[i : i + n].tolist()) for n in range(2, 6) for i in range(len(sequence) - n + 1)]
    assert found == Counter(w for w in windows if 0 not in w)
