"""Word shingles of whole texts as 64-bit hashes, computed a batch at a time.

Words are runs of characters other than ASCII white space, with A-Z
lower-cased.  A text's shingles are its windows of ``width`` words; a text
with fewer words has one shingle, its whole sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WIDTH = 5
# Texts are hashed in pieces of about this many bytes, which bounds memory.
PIECE = 1 << 18
# and texts are taken in groups of about this many bytes.
GROUP = 1 << 21

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
# A random 64-bit value per byte.  In the second table A-Z share a-z's values.
EXACT = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
EXACT[WHITE] = 0
FOLDED = EXACT.copy()
FOLDED[65:91] = FOLDED[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit value (an invertible step)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(n, _BASE, np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                table: np.ndarray = FOLDED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of the texts ``data[offsets[i]:offsets[i + 1]]``.

    Returns the hashes in order, the number of words before each text (one
    more entry than texts), and the byte at which each word begins.
    """
    size = len(data)
    hashes, begins = [], []
    text_start = np.zeros(size + 1, bool)
    text_start[offsets] = True
    at = 0
    while at < size:
        end = min(at + PIECE, size)
        while end < size and not (WHITE[data[end]] or text_start[end]):
            end += 1  # a word is never cut
        piece = data[at:end]
        ink = ~WHITE[piece]
        first = ink & text_start[at:end]
        first[0] |= ink[0]
        first[1:] |= ink[1:] & ~ink[:-1]
        starts = np.flatnonzero(first)
        if len(starts):
            lengths = np.diff(np.append(starts, len(piece)))
            place = np.arange(starts[0], len(piece)) - np.repeat(starts, lengths)
            value = table[piece[starts[0]:]] * _powers(int(lengths.max()))[place]
            hashes.append(mix(np.add.reduceat(value, starts - starts[0])))
            begins.append(starts + at)
        at = end
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64), np.empty(0, np.int64)
    places = np.concatenate(begins)
    return np.concatenate(hashes), np.searchsorted(places, offsets), places


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column of texts and where each begins."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def groups(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes and offsets of a few texts at a time."""
    data, offsets = text_buffers(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + GROUP, "right")) - 1)
        yield data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end


def within(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which values a sorted table holds."""
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def _group_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    words, begins, _ = word_hashes(data, offsets)
    windows = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        windows = mix(windows + words[k:k + len(windows)] * np.uint64(2 * k + 3))
    for a, b in zip(begins[:-1].tolist(), begins[1:].tolist()):
        if b - a >= width:
            yield distinct(windows[a:b - width + 1])
        elif b > a:
            value = np.array([b - a], np.uint64)
            for word in words[a:b]:
                value = mix(value + word)
            yield value
        else:
            yield np.empty(0, np.uint64)


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order.

    A null text or one without words gives an empty array.
    """
    for data, offsets in groups(texts):
        yield from _group_sets(data, offsets, width)
