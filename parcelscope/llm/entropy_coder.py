"""Range asymmetric numeral system (rANS) coding of symbol arrays.

All arrays of a call are coded at once: each is cut into blocks, each block
into interleaved lanes, and numpy steps through every lane of every block
together.  Blocks share one frequency table and depend on nothing else, so
each can be decoded alone.
"""

from __future__ import annotations

import zlib

import numpy as np

SCALE = 18             # a symbol's frequency is a share of 2**SCALE
LOW = np.uint64(1 << 31)  # states stay in [LOW, LOW << 32)
LANES = 4
BLOCK = 4096           # symbols in a block, a multiple of LANES
# Each block begins with a checkpoint: its symbols, its words and their CRC-32.
CHECKPOINT = np.dtype([("symbols", "<u4"), ("words", "<u4"), ("crc", "<u4"),
                       ("states", "<u8", LANES)])


class FrequencyTable:
    """Frequencies that add up to ``2**SCALE``, at least 1 for every symbol
    that occurs."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        self.symbol_at = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Scale symbol counts; without any symbol, symbol 0 gets everything."""
        counts = np.asarray(counts, np.float64)
        if not counts.any():
            counts = np.append(1.0, counts[1:])
        seen = counts > 0
        room = (1 << SCALE) - int(seen.sum())
        if room < 0:
            raise ValueError(f"more than {1 << SCALE} different symbols")
        scaled = np.floor(counts / counts.sum() * room).astype(np.int64) + seen
        scaled[np.argmax(scaled)] += (1 << SCALE) - scaled.sum()
        return cls(scaled)


def encode(arrays: list[np.ndarray], table: FrequencyTable) -> list[bytes]:
    """Code each array as blocks; an empty array gives no bytes."""
    counts = np.array([len(a) for a in arrays], np.int64)
    blocks_of = -(-counts // BLOCK)
    owner = np.repeat(np.arange(len(arrays)), blocks_of)
    if not len(owner):
        return [b""] * len(arrays)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(blocks_of) - blocks_of, blocks_of)
    sizes = np.minimum(counts[owner] - number * BLOCK, BLOCK)
    steps = -(-sizes // LANES)
    order = np.argsort(-steps, kind="stable")
    # Blocks by falling length, so that those still active are always in front.
    filler = int(np.argmax(table.frequencies))
    grid = np.full((len(order), int(steps.max()) * LANES), filler, np.int64)
    for row, k in enumerate(order.tolist()):
        at = number[k] * BLOCK
        grid[row, :sizes[k]] = arrays[owner[k]][at:at + sizes[k]]
    grid = np.ascontiguousarray(grid.reshape(len(order), -1, LANES).transpose(1, 0, 2)).reshape(
        int(steps.max()), -1)
    active = np.searchsorted(-steps[order], -np.arange(len(grid)), "left") * LANES
    state = np.full(grid.shape[1], LOW)
    words, out = np.zeros(grid.shape, np.uint32), np.zeros(grid.shape, bool)
    shift = np.uint64(63 - SCALE)
    for t in range(len(grid) - 1, -1, -1):
        m = active[t]
        x, f = state[:m], table.frequencies[grid[t, :m]]
        full = x >= f << shift
        words[t, :m], out[t, :m] = x.astype(np.uint32), full
        x = np.where(full, x >> np.uint64(32), x)
        whole = x // f
        state[:m] = (whole << np.uint64(SCALE)) + (x - whole * f) + table.starts[grid[t, :m]]
    coded: list[bytes] = [b""] * len(order)
    for row, k in enumerate(order.tolist()):
        lanes = slice(row * LANES, (row + 1) * LANES)
        kept = words[:steps[k], lanes][out[:steps[k], lanes]].astype("<u4").tobytes()
        head = np.zeros(1, CHECKPOINT)
        head[0] = (sizes[k], len(kept) // 4, zlib.crc32(kept), state[lanes])
        coded[k] = head.tobytes() + kept
    ends = np.cumsum(blocks_of).tolist()
    return [b"".join(coded[a:b]) for a, b in zip([0, *ends], ends)]


def decode(payloads: list[bytes], table: FrequencyTable) -> list[np.ndarray]:
    """The arrays behind ``encode``'s bytes.

    Raises ``ValueError`` for bytes whose checksum or final states are wrong.
    """
    heads, words, owner = [], [], []
    for k, payload in enumerate(payloads):
        at = 0
        while at < len(payload):
            head = np.frombuffer(payload, CHECKPOINT, 1, at)[0]
            at += CHECKPOINT.itemsize
            body = payload[at:at + 4 * int(head["words"])]
            if zlib.crc32(body) != head["crc"]:
                raise ValueError("a block's checksum is wrong")
            heads.append(head)
            words.append(body)
            owner.append(k)
            at += len(body)
    if not heads:
        return [np.empty(0, np.uint32) for _ in payloads]
    heads = np.array(heads, CHECKPOINT)
    steps = -(-heads["symbols"].astype(np.int64) // LANES)
    order = np.argsort(-steps, kind="stable")
    state = heads["states"][order].reshape(-1).astype(np.uint64)
    starts = np.cumsum([0, *(len(w) // 4 for w in words)])[:-1][order]
    stream = np.frombuffer(b"".join(words) + b"\0\0\0\0", "<u4")
    grid = np.zeros((int(steps.max()), len(state)), np.uint32)
    active = np.searchsorted(-steps[order], -np.arange(len(grid)), "left")
    mask = np.uint64((1 << SCALE) - 1)
    for t, m in enumerate(active.tolist()):
        x = state[:m * LANES]
        slot = x & mask
        symbol = grid[t, :m * LANES] = table.symbol_at[slot]
        x = table.frequencies[symbol] * (x >> np.uint64(SCALE)) + slot - table.starts[symbol]
        short = (x < LOW).reshape(m, LANES)
        place = np.cumsum(short, axis=1)
        at = np.minimum(starts[:m, None] + place - 1, len(stream) - 1)
        state[:m * LANES] = np.where(short.ravel(), x << np.uint64(32) | stream[at.ravel()], x)
        starts[:m] += place[:, -1]
    if (state != LOW).any():
        raise ValueError("a block does not end where it began")
    grid = grid.reshape(len(grid), -1, LANES)
    found = [np.empty(0, np.uint32)] * len(order)
    for row, k in enumerate(order.tolist()):
        found[k] = grid[:steps[k], row].reshape(-1)[:heads["symbols"][k]]
    ends = np.searchsorted(owner, np.arange(len(payloads)), "right").tolist()
    return [np.concatenate([np.empty(0, np.uint32), *found[a:b]])
            for a, b in zip([0, *ends], ends)]
