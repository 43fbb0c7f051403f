"""Whole texts as token ids, with each distinct word encoded once per worker."""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from itertools import accumulate, chain
from operator import add
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcelscope.llm.shingles import EXACT, WHITE, groups, within, word_hashes
from parcelscope.llm.storage import map_texts

# Words, and parts of words, that a worker remembers before it starts anew,
# which bounds its memory.
WORDS = 1_000_000
PARTS = 120_000
# New words that are encoded together.
STEP = 10_000
# A word of Latin letters and the ASCII marks after it never share a token
# with each other.  Apostrophes (contractions) and other scripts are left to
# the tokenizer as they are.
# Matches every line, with empty groups where a line is another kind of word.
LETTERS_MARKS = re.compile("^(?:([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-;=?@\\[-`{}~]*)|[^\n]*)$", re.MULTILINE)

_WORKER: dict[int, "WordTokenizer"] = {}


def distinct_words(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct hashes, where each occurs first, and which one each
    entry is.

    A hash table finds them, so that only the distinct ones are sorted.
    """
    table = pa.array(hashes).dictionary_encode()
    which = table.indices.to_numpy()
    found = table.dictionary.to_numpy()
    # The table lists its hashes in the order in which they appear.
    first = np.flatnonzero(np.diff(np.maximum.accumulate(which), prepend=-1))
    order = np.argsort(found)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return found[order], first[order], place[which]


class WordTokenizer:
    """Encodes texts with a vocabulary whose tokens never cross white space."""

    def __init__(self, vocabulary: str):
        self.whole = Tokenizer.from_str(vocabulary)
        # The same merges without lower-casing and splitting, which a piece
        # of one lower-case word no longer needs.
        spec = json.loads(vocabulary)
        steps = spec["pre_tokenizer"]
        lines = {"type": "Split", "pattern": {"String": "\n"}, "behavior": "Removed", "invert": False}
        last = steps["pretokenizers"][-1] if "pretokenizers" in steps else steps
        spec.update(normalizer=None, added_tokens=[],
                    pre_tokenizer={"type": "Sequence", "pretokenizers": [lines, last]})
        self.piece = Tokenizer.from_str(json.dumps(spec))
        suffix = spec["model"].get("end_of_word_suffix") or None
        self.closes = np.zeros(max(spec["model"]["vocab"].values()) + 1, bool)
        self.closes[[i for token, i in spec["model"]["vocab"].items()
                     if suffix and token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        # Known words by sorted hash, each with its place among the ids.
        self.words = np.empty(0, np.uint64)
        self.starts, self.sizes = np.empty(0, np.int32), np.empty(0, np.int32)
        self.ids = np.empty(0, np.uint32)
        self.parts = {"": b""}

    @staticmethod
    def _encoded(tokenizer: Tokenizer, words: list[str]) -> Iterator[bytes]:
        for at in range(0, len(words), 10_000):
            codes = [code.ids for code in tokenizer.encode_batch_fast(
                words[at:at + 10_000], add_special_tokens=False)]
            ids = np.fromiter(chain.from_iterable(codes), "<u4").tobytes()
            ends = list(accumulate(4 * len(code) for code in codes))
            yield from (ids[a:b] for a, b in zip([0, *ends], ends))

    def _encoded_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        """The ids of pieces without line breaks, many in one call.

        Each piece ends with the only token of it that closes a word.
        """
        for at in range(0, len(pieces), STEP):
            some = pieces[at:at + STEP]
            ids = np.array(self.piece.encode_batch_fast(["\n".join(some)], add_special_tokens=False)[0].ids,
                           np.uint32)
            ends = 4 * (np.flatnonzero(self.closes[ids]) + 1)
            if len(ends) == len(some):
                data, ends = ids.astype("<u4").tobytes(), ends.tolist()
                yield from map(data.__getitem__, map(slice, [0, *ends], ends))
            else:
                yield from self._encoded(self.piece, some)

    def _codes(self, words: list[str]) -> list[bytes]:
        """The ids of new words, sharing work between words with equal parts."""
        if len(self.parts) > PARTS:
            self.parts = {"": b""}
        # Words hold no line breaks, so that one call can treat many of them.
        letters, marks = zip(*LETTERS_MARKS.findall("\n".join(words)))
        letters = "\n".join(letters).lower().split("\n")
        new = list({*letters, *marks}.difference(self.parts))
        self.parts.update(zip(new, self._encoded_pieces(new)))
        known = self.parts.__getitem__
        codes = list(map(add, map(known, letters), map(known, marks)))
        others = [i for i, part in enumerate(letters) if not part]
        for i, code in zip(others, self._encoded(self.whole, [words[i] for i in others])):
            codes[i] = code
        return codes

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Remember new words, given with their sorted hashes."""
        # A few at a time, as words take much more memory than their ids.
        codes = [code for at in range(0, len(words), STEP) for code in self._codes(words[at:at + STEP])]
        sizes = np.fromiter(map(len, codes), np.int32, len(codes)) // 4
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.append(self.ids, np.frombuffer(b"".join(codes), "<u4"))
        at = np.searchsorted(self.words, hashes)
        self.words = np.insert(self.words, at, hashes)
        self.starts, self.sizes = np.insert(self.starts, at, starts), np.insert(self.sizes, at, sizes)

    def encode(self, texts: pa.Array, kind: str = "<u4") -> Iterator[bytes]:
        """The ids of each text, as the bytes of numbers of this numpy type."""
        for data, offsets in groups(texts):
            if len(self.words) > WORDS:
                self._forget()
            hashes, begins, places = word_hashes(data, offsets, EXACT)
            if not len(hashes):
                yield from [b""] * (len(offsets) - 1)
                continue
            distinct, first, which = distinct_words(hashes)
            new = ~within(distinct, self.words)
            if new.any():
                start = places[first[new]]
                breaks = np.append(WHITE[data], True)
                breaks[offsets[1:]] = True
                breaks = np.flatnonzero(breaks)
                ends = breaks[np.searchsorted(breaks, start, "right")]
                whole = data.tobytes()
                lines = b"\n".join(map(whole.__getitem__, map(slice, start.tolist(), ends.tolist())))
                self._learn(distinct[new], lines.decode("utf-8", "replace").split("\n"))
            known = np.searchsorted(self.words, distinct)[which]
            sizes = self.sizes[known]
            ends = np.cumsum(sizes)
            inside = np.arange(ends[-1]) + np.repeat(self.starts[known] - ends + sizes, sizes)
            ids = self.ids[inside].astype(kind).tobytes()
            cuts = (np.append(0, ends)[begins] * np.dtype(kind).itemsize).tolist()
            yield from (ids[a:b] for a, b in zip(cuts, cuts[1:]))


def word_tokenizer(vocabulary: str) -> WordTokenizer:
    """This worker's tokenizer for a vocabulary, kept between tasks."""
    key = zlib.crc32(vocabulary.encode())
    if key not in _WORKER:
        _WORKER.clear()
        _WORKER[key] = WordTokenizer(vocabulary)
    return _WORKER[key]


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """A tokenizer file's content, from ``folder`` or ``$TOKENIZER_DIR``.

    Read where the job starts and sent to the workers, which need no copy.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def token_ids(docs: DataFrame, vocabulary: str, end_id: int, kind: str = "<u4",
              keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id`` and ``ids`` of every row, as numbers of ``kind`` (a numpy
    type; by default little-endian unsigned 32-bit).

    ``end_id`` closes each document; a null or empty text is only that.
    Columns named in ``keep`` stay beside them.
    """
    end = np.array([end_id], kind).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = word_tokenizer(vocabulary)
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.slice(at, 2000)
                ids = pa.array([x + end for x in tokenizer.encode(part.column(1), kind)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), ids, *part.columns[2:]],
                                                 ["doc_id", "ids", *keep])

    kept = "".join(f", `{name}` {docs.schema[name].dataType.simpleString()}" for name in keep)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *keep).transform(
        map_texts, encode, f"doc_id long, ids binary{kept}")
