"""Byte-level BPE: whole texts as token ids and back, many words at a time.

A text is split by a pattern, and each piece starts as its single bytes.
Pieces of similar length share a padded matrix with one row per piece.  Every
round merges each row's leftmost pair of the smallest rank, looked up in a
hashed table of pairs; rows without such a pair leave the matrix.

Which characters are letters depends on the Unicode tables of the installed
pattern library; others may split a few rare, recently added ones differently.
"""

from __future__ import annotations

import base64
import heapq
import os
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.storage import map_texts

# Pieces that the ranks were made for: contractions, words, numbers and marks,
# each with the space before it, and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as Unicode defines it; Python also counts four separators.
WHITE = r"\p{White_Space}"
NONE = np.int32(2**31 - 1)
# Bytes that one matrix holds, at most.
CELLS = 1 << 20
# Longer pieces are merged one by one, as a matrix would read them again each round.
LONG = 2048
# Pieces that a worker remembers before it starts anew, and how long they are.
PIECES = 1_000_000
PIECE_LENGTH = 64
# Characters whose pieces are held at a time, about.
GROUP = 1 << 21

_WORKER: dict[int, "ByteTokenizer"] = {}


class PairTable:
    """Ranks of token pairs in a hash table with open addressing."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [(ranks[token[:k]], ranks[token[k:]], rank) for token, rank in ranks.items()
                 for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks]
        left, right, rank = np.array(pairs, np.int64).reshape(-1, 3).T
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NONE, np.int32)
        keys, rank = left << 32 | right, rank.astype(np.int32)
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] < 0
            _, first = np.unique(np.where(free, slots, -1), return_index=True)
            first = first[free[first]]  # one pair takes each free slot
            self.keys[slots[first]], self.ranks[slots[first]] = keys[first], rank[first]
            left_over = np.ones(len(keys), bool)
            left_over[first] = False
            keys, rank = keys[left_over], rank[left_over]
            slots = self._next(slots[left_over])

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self.keys) - 1)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or ``NONE``; a token below 0 has no pair."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        found = np.full(keys.shape, NONE, np.int32)
        open_ = np.flatnonzero((left >= 0) & (right >= 0))
        slots = self._slots(keys[open_])
        while len(open_):
            there = self.keys[slots]
            hit = there == keys[open_]
            found[open_[hit]] = self.ranks[slots[hit]]
            on = ~hit & (there >= 0)
            open_, slots = open_[on], self._next(slots[on])
        return found


class ByteTokenizer:
    """Encodes and decodes texts by the ranks of a vocabulary."""

    def __init__(self, vocabulary: bytes, pattern: str = PATTERN):
        lines = (line.split() for line in vocabulary.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.pairs = PairTable(self.ranks)
        self.bytes_of = dict(zip(self.ranks.values(), self.ranks))
        self.first = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.pattern = regex.compile(pattern.replace(r"\S", r"[^\s]").replace(r"\s", WHITE))
        self.known: dict[str, bytes] = {}

    def _merge_matrix(self, pieces: Sequence[bytes]) -> Iterator[tuple[int, bytes]]:
        """The ids of pieces of similar length, each with its place in the list."""
        width = max(map(len, pieces))
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        data = np.frombuffer(b"".join(piece.ljust(width, b"\0") for piece in pieces), np.uint8)
        tokens = np.where(np.arange(width) < sizes[:, None], self.first[data.reshape(-1, width)], -1)
        ranks = self.pairs.find(tokens[:, :-1].ravel(), tokens[:, 1:].ravel()).reshape(len(pieces), width - 1)
        rows = np.arange(len(pieces))
        while len(rows):
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            least = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NONE)
            done = least == NONE
            left = tokens[done]
            ids = left[left >= 0].astype("<u4").tobytes()
            ends = (4 * np.cumsum((left >= 0).sum(1))).tolist()
            yield from zip(rows[done].tolist(), (ids[a:b] for a, b in zip([0, *ends], ends)))
            rows, tokens, ranks, at, least = (x[~done] for x in (rows, tokens, ranks, at, least))
            if not len(rows):
                return
            every = np.arange(len(rows))
            # Everything after the merged pair moves up by one place.
            places = np.arange(tokens.shape[1] - 1)
            tokens = np.take_along_axis(tokens, places + (places > at[:, None]), 1)
            tokens[every, at] = least
            places = np.arange(ranks.shape[1] - 1)
            ranks = np.take_along_axis(ranks, places + (places >= at[:, None]), 1)
            before, after = at > 0, at < ranks.shape[1]
            for rows_, left in ((every[before], at[before] - 1), (every[after], at[after])):
                ranks[rows_, left] = self.pairs.find(tokens[rows_, left], tokens[rows_, left + 1])

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece, with its pairs in a heap."""
        ids = self.first[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        rank_of = self.ranks.get

        def pair(a: int) -> tuple[int, int, int, int] | None:
            b = after[a]
            rank = None if b >= len(ids) else rank_of(self.bytes_of[ids[a]] + self.bytes_of[ids[b]])
            return None if rank is None else (rank, a, ids[a], ids[b])

        heap = list(filter(None, map(pair, range(len(ids)))))
        heapq.heapify(heap)
        while heap:
            rank, a, left, right = heapq.heappop(heap)
            b = after[a]
            if ids[a] != left or b >= len(ids) or ids[b] != right:
                continue  # one of the two was merged before
            ids[a], ids[b], after[a] = rank, -1, after[b]
            if after[b] < len(ids):
                before[after[b]] = a
            for new in filter(None, (pair(before[a]) if before[a] >= 0 else None, pair(a))):
                heapq.heappush(heap, new)
        return np.array([i for i in ids if i >= 0], np.int32)

    def _learn(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """The ids of new pieces, as bytes."""
        learned, buckets = {}, {}
        for piece in pieces:
            data = piece.encode("utf-8", "replace")
            rank = self.ranks.get(data)
            if rank is not None:
                learned[piece] = rank.to_bytes(4, "little")
            elif len(data) > LONG:
                learned[piece] = self._merge_long(data).astype("<u4").tobytes()
            else:
                # Lengths up to 4, 6, 8, 12, 16, 24 ... share a matrix.
                step = 1 << max(1, len(data).bit_length() - 2)
                buckets.setdefault(-(-len(data) // step) * step, []).append((piece, data))
        for width, bucket in buckets.items():
            rows = CELLS // width
            for start in range(0, len(bucket), rows):
                names, part = zip(*bucket[start:start + rows])
                learned.update((names[row], ids) for row, ids in self._merge_matrix(part))
        return learned

    def _codes(self, split: list[list[str]]) -> list[bytes]:
        """The ids of texts given as pieces."""
        if len(self.known) > PIECES:
            self.known = {}
        new = set(chain.from_iterable(split)).difference(self.known)
        self.known.update(self._learn(new))
        codes = [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]
        for piece in new:
            if len(piece) > PIECE_LENGTH:
                del self.known[piece]
        return codes

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        group, size = [], 0
        for text in [*texts, None]:
            text = text or ""
            if group and size + len(text) > GROUP:
                yield from self._codes(group)
                group, size = [], 0
            if len(text) > GROUP:
                pieces = (match[0] for match in self.pattern.finditer(text))
                yield b"".join(self._codes([list(part)])[0] for part in batched(pieces, GROUP // 4))
            else:
                group.append(self.pattern.findall(text))
                size += len(text)
        yield from self._codes(group[:-1])

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def byte_tokenizer(vocabulary: bytes) -> ByteTokenizer:
    """This worker's tokenizer for a vocabulary, kept between tasks."""
    key = zlib.crc32(vocabulary)
    if key not in _WORKER:
        _WORKER.clear()
        _WORKER[key] = ByteTokenizer(vocabulary)
    return _WORKER[key]


def read_ranks(name: str, folder: str | None = None) -> bytes:
    """A rank file's content, from ``folder`` or ``$TOKENIZER_DIR``, read
    where the job starts."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def byte_tokens(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit) of every row.

    A null or empty text has no ids; repeated rows each appear; other columns
    are left out.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(vocabulary)
        for batch in batches:
            ids = pa.array(tokenizer.encode(batch.column(1).to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").transform(
        map_texts, encode, "doc_id long, ids binary")


def byte_texts(tokens: DataFrame, vocabulary: bytes) -> DataFrame:
    """``doc_id``, ``ids`` and the decoded ``data`` of every row of ids."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(vocabulary)
        for batch in batches:
            data = pa.array(map(tokenizer.decode, batch.column(1).to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, data], ["doc_id", "ids", "data"])

    return tokens.select("doc_id", "ids").transform(map_texts, decode, "doc_id long, ids binary, data binary")
