"""Word and shingle hashes of many texts at once, over their UTF-8 bytes.

Arrow hands each task whole columns of text as one byte buffer.  A running sum
of byte codes times powers of an odd number gives the 64-bit hash of any span
of that buffer by one subtraction, so no text is cut into Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_codes = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)
CODES = _codes
LOWER_CODES = _codes.copy()
LOWER_CODES[65:91] = _codes[97:123]
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int, way: str = "up") -> np.ndarray:
    """The first ``n`` powers of the base (``up``) or of its inverse (``down``)."""
    if len(_powers[way]) < n:
        steps = np.full(max(n, 1 << 20), _BASE if way == "up" else _INVERSE, np.uint64)
        steps[0] = 1
        _powers[way] = np.multiply.accumulate(steps)
    return _powers[way][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def pieces(texts: pa.Array, limit: int = 1 << 18) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole rows of about ``limit`` bytes.

    Yields first row, end row, the run's bytes and the offset of each row in
    them.  A longer text comes alone and whole; nulls count as empty.
    """
    texts = pc.fill_null(texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, starts, data = texts.buffers()
    off = np.frombuffer(starts, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buf = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    a = 0
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(off, off[a] + limit, "right")) - 1)
        yield a, b, buf[off[a] : off[b]], off[a : b + 1] - off[a]
        a = b


def word_bounds(buf: np.ndarray, off: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and per row the number of words before it."""
    space = SPACE[buf]
    edge = np.zeros(len(buf) + 1, bool)
    edge[off] = True
    before = np.concatenate(([True], space))[:-1] | edge[:-1] if len(buf) else space
    after = np.concatenate((space[1:], [True])) | edge[1:] if len(buf) else space
    starts = np.flatnonzero(~space & before)
    return starts, np.flatnonzero(~space & after) + 1, np.searchsorted(starts, off)


def running_hash(buf: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` takes the hash of any span."""
    sums = np.zeros(len(buf) + 1, np.uint64)
    np.cumsum(codes[buf] * powers(len(buf)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * powers(len(sums), "down")[starts])


def word_hashes(buf: np.ndarray, off: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and per row the number of words before it."""
    starts, ends, rows = word_bounds(buf, off)
    return span_hashes(running_hash(buf, LOWER_CODES if lower else CODES), starts, ends), rows


def sequence_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of the ``k`` words starting at each position (for the last, none)."""
    n = max(len(words) - k + 1, 0)
    out = np.zeros(n, np.uint64)
    for i, factor in enumerate(powers(k + 1)[1:]):
        out += words[i : i + n] * factor
    return mix(out + np.uint64(k))


def shingle_sets(buf: np.ndarray, off: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """Per row the sorted distinct hashes of its ``k``-word shingles.

    A row with fewer words has its whole word sequence as the only shingle; a
    row without words has none.
    """
    words, rows = word_hashes(buf, off)
    every = sequence_hashes(words, k)
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
        yield np.unique(every[a : b - k + 1]) if b - a >= k else sequence_hashes(words[a:b], b - a) if b > a else words[:0]
