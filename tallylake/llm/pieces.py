"""SentencePiece encoding with seeded merge-dropout, and exact decoding.

A merge-type model joins the adjacent pair with the best score again and
again.  With dropout, a hash keyed by seed, text and place skips some of these
candidate merges, so one word has many segmentations, all of which decode to
it.  Every occurrence of a word draws for itself; those that skip the same
merges share the work.  Words of a batch are merged side by side as rows of a
matrix; very long ones go through a heap.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm.hashing import mix, pieces, running_hash, span_hashes, CODES

SPACE = "▁"
NONE = np.iinfo(np.int32).max
LONG = 64


def merge_codes(place: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """One number for a merge: the place of its left symbol in the word, and the rank of its result."""
    return place.astype(np.int64) << 32 | rank


def is_skipped(codes: np.ndarray, keys: np.ndarray, skip: float) -> np.ndarray:
    """Draw for every merge, by the key of its word, whether it is skipped."""
    return mix(keys ^ codes.astype(np.uint64)) >> np.uint64(11) < np.uint64(skip * 2**53)


class PieceModel:
    """Pieces of a merge-type model with byte fallback, and which pairs make which piece."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(self.size)]
        names = model.id_to_piece(list(range(self.size)))
        self.bytes_at = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)
        as_byte = {int(i): bytes([b]) for b, i in enumerate(self.bytes_at)}
        self.decoded = [b"" if special[i] else as_byte.get(i, names[i].replace(SPACE, " ").encode()) for i in range(self.size)]
        own = {names[i]: i for i in range(self.size) if not special[i] and i not in as_byte}
        order = sorted(own.values(), key=lambda i: (-model.get_score(i), i))
        self.by_rank = np.array(order, np.int32)
        rank = {i: r for r, i in enumerate(order)}
        pairs = {own[p[:k]] * self.size + own[p[k:]]: rank[i] for p, i in own.items() for k in range(1, len(p)) if p[:k] in own and p[k:] in own}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[k] for k in self.pairs.tolist()], np.int32)
        self.tables = self.hashed_pairs()
        single = {ord(p): i for p, i in own.items() if len(p) == 1 and p != SPACE}
        # Characters without a piece stand for themselves above the last id.
        self.char_at = np.arange(max(single) + 1, dtype=np.int64) + self.size
        self.char_at[list(single)] = list(single.values())
        self.char_at[32] = own[SPACE]

    def symbols(self, points: np.ndarray) -> np.ndarray:
        known = points < len(self.char_at)
        return np.where(known, self.char_at[np.where(known, points, 0)], points + self.size).astype(np.int32)

    def hashed_pairs(self) -> list[tuple[np.uint64, np.uint64, np.ndarray]]:
        """Hash tables of the pairs' places; a pair whose slot is taken goes to the next table, so few are needed."""
        left, tables, rng = np.arange(len(self.pairs), dtype=np.int32), [], np.random.default_rng(6)
        bits = len(self.pairs).bit_length() + 4
        while len(left):
            factor, shift = rng.integers(0, 2**63, dtype=np.uint64) * np.uint64(2) + np.uint64(1), np.uint64(64 - bits)
            table, slots = np.zeros(1 << bits, np.int32), self.pairs[left].view(np.uint64) * factor >> shift
            table[slots] = left
            tables.append((factor, shift, table))
            left = left[table[slots] != left]
        return tables

    def merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the piece that each pair makes, or NONE if there is none."""
        pair = np.where((left >= 0) & (right >= 0) & (left < self.size) & (right < self.size), left.astype(np.int64) * self.size + right, -1)
        rank = np.full(pair.shape, NONE, np.int32)
        for factor, shift, table in self.tables:
            at = table[pair.view(np.uint64) * factor >> shift]
            rank = np.where(self.pairs[at] == pair, self.ranks[at], rank)
        return rank

    def merge_rows(self, symbols: np.ndarray, banned: np.ndarray) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
        """Merge every row (padded with -1) without its banned merges.

        Returns row numbers and their final symbols, in parts, and the merges
        of every row in their order, padded with -1.
        """
        rows, done = np.arange(len(symbols)), []
        made = np.full((len(symbols), symbols.shape[1] - 1), -1, np.int64)

        def allowed(rank: np.ndarray, place: np.ndarray, banned: np.ndarray) -> np.ndarray:
            for ban in banned.T:
                rank = np.where(merge_codes(place, rank) == ban.reshape(-1, *[1] * (rank.ndim - 1)), NONE, rank)
            return rank

        place = np.broadcast_to(np.arange(symbols.shape[1], dtype=np.int32), symbols.shape)
        rank = allowed(self.merges(symbols[:, :-1], symbols[:, 1:]), place[:, :-1], banned)
        for step in range(symbols.shape[1]):
            if not rank.shape[1]:
                done.append((rows, symbols))
                break
            best = rank.argmin(axis=1)
            found = rank[np.arange(len(rows)), best]
            over = found == NONE
            if over.any():
                done.append((rows[over], symbols[over]))
                rows, symbols, place, rank, banned, best, found = (x[~over] for x in (rows, symbols, place, rank, banned, best, found))
                if not len(rows):
                    break
            n, every = len(rows), np.arange(len(rows))
            made[rows, step] = merge_codes(place[every, best], found)
            symbols[every, best] = self.by_rank[found]
            rest = np.ones(symbols.shape, bool)
            rest[every, best + 1] = False
            symbols, place = symbols[rest].reshape(n, -1), place[rest].reshape(n, -1)
            rest = rest[:, 1:]
            rank = rank[rest].reshape(n, -1)
            for at in (best - 1, best):
                r = np.flatnonzero((at >= 0) & (at < rank.shape[1]))
                a = at[r]
                rank[r, a] = allowed(self.merges(symbols[r, a], symbols[r, a + 1]), place[r, a], banned[r])
        return done, made

    def merge_words(self, symbols: np.ndarray, which: np.ndarray, keys: np.ndarray, skip: float) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
        """Merge row ``which[i]`` of ``symbols`` for every occurrence ``i``, each with its own key.

        Returns numbered segmentations, in parts, and the number of each
        occurrence's own.  A skipped merge changes a word only when its turn
        comes.  So occurrences follow the same merges up to the first that one
        of them skips; those that skip the same one go on together without it.
        """
        parts, number, total = [], np.zeros(len(which), np.int64), 0
        word, banned, left = np.arange(len(symbols)), np.zeros((len(symbols), 0), np.int64), np.arange(len(which))
        while len(left):
            found, made = self.merge_rows(symbols[word], banned)
            parts += [(total + rows, merged) for rows, merged in found]
            number[left] = total + which
            total += len(word)
            if not skip or not made.shape[1]:
                break
            codes = made[which]
            skipped = (codes >= 0) & is_skipped(codes, keys[left][:, None], skip)
            first = skipped.argmax(axis=1)
            again = np.flatnonzero(skipped[np.arange(len(left)), first])
            groups, which = np.unique(which[again] * made.shape[1] + first[again], return_inverse=True)
            before, at = np.divmod(groups, made.shape[1])
            left, word, banned = left[again], word[before], np.column_stack((banned[before], made[before, at]))
        return parts, number

    def merge_long(self, symbols: np.ndarray, key: np.uint64, skip: float) -> np.ndarray:
        """Merge one long row with a heap of candidates."""
        n = len(symbols)
        own, after, before = symbols.tolist(), [*range(1, n), -1], [-1, *range(n - 1)]

        def ranked(left: list[int]) -> list[tuple[int, int, int, int]]:
            a, b = np.array([own[i] for i in left]), np.array([own[after[i]] for i in left])
            ranks = self.merges(a, b)
            if skip:
                ranks = np.where(is_skipped(merge_codes(np.array(left, np.int64), ranks), key, skip), NONE, ranks)
            ranks = ranks.tolist()
            return [(r, i, own[i], own[after[i]]) for r, i in zip(ranks, left, strict=True) if r != NONE]

        agenda = ranked(list(range(n - 1)))
        heapq.heapify(agenda)
        while agenda:
            rank, i, a, b = heapq.heappop(agenda)
            j = after[i]
            if j < 0 or own[i] != a or own[j] != b:
                continue
            own[i], own[j], after[i] = int(self.by_rank[rank]), -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            after[j] = -1
            for new in ranked([k for k in (before[i], i) if k >= 0 and after[k] >= 0]):
                heapq.heappush(agenda, new)
        return np.array([x for x in own if x >= 0], np.int64)

    def with_bytes(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by the pieces of their bytes."""
        points = symbols - self.size
        width = np.where(points < 0, 1, 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000))
        if (points >= 0).any():
            ends = np.concatenate(([0], np.cumsum(width)))
            out = np.repeat(symbols, width)
            for i in np.flatnonzero(points >= 0).tolist():
                out[ends[i] : ends[i + 1]] = self.bytes_at[list(chr(points[i]).encode("utf-8", "surrogatepass"))]
            lengths = np.diff(ends[np.concatenate(([0], np.cumsum(lengths)))])
            symbols = out
        return symbols, lengths

    def encode(self, buf: np.ndarray, off: np.ndarray, row_keys: np.ndarray, skip: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows in one array, and the number of ids of each row."""
        buf, off = np.insert(buf, off[:-1], 32), off + np.arange(len(off))
        # Pieces never join across a space that follows something else, nor across a line break.
        start = np.zeros(len(buf), bool)
        start[1:] = (buf[1:] == 32) & (buf[:-1] != 32) | (buf[1:] == 10) | (buf[:-1] == 10)
        start[off[:-1]] = True
        starts = np.flatnonzero(start)
        ends = np.append(starts[1:], len(buf))
        row = np.searchsorted(off, starts, "right") - 1
        hashes = span_hashes(running_hash(buf, CODES), starts, ends)
        keys = mix(row_keys[row] ^ mix((starts - off[row]).astype(np.uint64)))
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)

        points = np.frombuffer(buf.tobytes().decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        symbols = self.symbols(points)
        char = np.concatenate(([0], np.cumsum((buf & 0xC0) != 0x80)))
        begin, length = char[starts[first]], char[ends[first]] - char[starts[first]]
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        number, total = np.zeros(len(starts), np.int64), 0
        for low, high in ((0, 6), (6, 10), (10, 16), (16, LONG)):
            fits = (length > low) & (length <= high)
            own, places = np.flatnonzero(fits), np.flatnonzero(fits[which])
            if len(own):
                at = np.arange(high)
                inside = at < length[own][:, None]
                matrix = np.where(inside, symbols[np.minimum(begin[own][:, None] + at, len(symbols) - 1)], -1)
                found, numbers = self.merge_words(matrix, (np.cumsum(fits) - 1)[which[places]], keys[places], skip)
                parts += [(total + r, s) for r, s in found]
                number[places] = total + numbers
                total += sum(len(r) for r, _ in found)
        for i in np.flatnonzero(length[which] > LONG).tolist():
            w = which[i]
            parts.append((np.array([total]), self.merge_long(symbols[begin[w] : begin[w] + length[w]], keys[i], skip)[None]))
            number[i] = total
            total += 1
        if not parts:
            return np.zeros(0, np.int64), np.zeros(len(off) - 1, np.int64)
        order = np.concatenate([r for r, _ in parts])
        lengths = np.concatenate([(s >= 0).sum(axis=1) for _, s in parts])
        flat, lengths = self.with_bytes(np.concatenate([s[s >= 0] for _, s in parts]), lengths)
        at, n = np.zeros(total, np.int64), np.zeros(total, np.int64)
        at[order], n[order] = np.cumsum(lengths) - lengths, lengths
        n = n[number]
        ids = flat[np.arange(n.sum()) + np.repeat(at[number] - (np.cumsum(n) - n), n)]
        return ids, np.bincount(row, n, len(off) - 1).astype(np.int64)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.decoded.__getitem__, ids.tolist()))[1:].decode("utf-8", "surrogatepass")


def piece_coders(path: str, seed: int = 0, skip: float = 0.1) -> tuple[Callable[..., Column], Callable[[str], Column]]:
    """Functions that encode a text column to ids and decode it back.

    ``path`` names a merge-type model with byte fallback, read where this is
    called.  ``skip`` is the share of candidate merges to skip; 0 gives the
    model's usual segmentation.  The encoder takes a whole number as a second
    column, by which equal texts draw differently.  The same seed, number and
    text give the same ids.
    Null stays null, and an empty text is one space piece.  Every text decodes
    to exactly itself, including unknown characters and repeated spaces.
    """
    model = PieceModel(path)

    def encode(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        keys = mix(pc.fill_null(numbers, 0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) ^ mix(np.array([seed], np.int64).view(np.uint64)))
        found, lengths = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for a, b, buf, off in pieces(texts, 1 << 20):
            ids, n = model.encode(buf, off, keys[a:b], skip)
            found.append(ids.astype(np.int32))
            lengths.append(n)
        ends = np.concatenate(lengths).cumsum().astype(np.int32)
        nulls = np.asarray(texts.is_null())
        return pa.ListArray.from_arrays(pa.array(ends, mask=np.append(nulls, False)), pa.array(np.concatenate(found)))

    def decode(ids: pa.Array) -> pa.Array:
        return pa.array([None if x.values is None else model.decode(x.values.to_numpy()) for x in ids], pa.string())

    coded = F.arrow_udf(encode, "array<int>")

    def encoder(text: str, number: str | Column | None = None) -> Column:
        return coded(text, F.lit(0).cast("bigint") if number is None else number)

    return encoder, F.arrow_udf(decode, "string")


def encoded_documents(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Piece counts, a digest of the ids and the round trip of every row of ``documents``."""
    encode, decode = piece_coders(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    coded = spark.read.parquet(f"{folder}/documents.parquet").withColumn("ids", encode("text", F.col("doc_id").cast("bigint")))
    same = decode("ids").eqNullSafe(F.col("text"))
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_pieces"), F.xxhash64("ids").alias("ids_hash"), same.alias("lossless"))
