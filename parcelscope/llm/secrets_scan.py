"""Secrets in texts: a keyword automaton, patterns anchored at its hits, and
checksums for the token formats that carry one.

One Aho-Corasick automaton finds where a secret can begin.  Only there is a
pattern tried, so ordinary text costs one pass whatever the number of
formats.  Runs of hexadecimal digits have no keyword; every string of four
such digits serves as one.
"""

from __future__ import annotations

import itertools
import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.storage import map_texts

BASE_KINDS = ["assign", "access", "hex"]
# Formats whose last characters are a checksum of the rest, or whose digits
# have a check digit.
CHECKED_KINDS = ["forge", "registry", "card"]
KINDS = BASE_KINDS + CHECKED_KINDS
# Where each kind may begin (matched without regard to case) and its pattern.
KEYWORDS = {
    "assign": ["password", "passwd", "secret", "token", "apikey", "api_key"],
    "access": ["akia"],
    "hex": ["".join(x) for x in itertools.product("0123456789abcdef", repeat=4)],
    "forge": ["ghp_", "gho_", "ghu_", "ghs_", "ghr_"],
    "registry": ["npm_"],
}
PATTERNS = {
    "assign": re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*"""
                         rb"""["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(rb"AKIA[A-Z0-9]+"),
    "hex": re.compile(rb"[0-9a-f]+"),
    "forge": re.compile(rb"gh[pousr]_([0-9A-Za-z]{36})(?![0-9A-Za-z])"),
    "registry": re.compile(rb"npm_([0-9A-Za-z]{36})(?![0-9A-Za-z])"),
    "card": re.compile(rb"(?<![0-9A-Za-z])[0-9]{13,19}(?![0-9A-Za-z])"),
}
BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def _checksum_fits(match: re.Match) -> bool:
    """Whether the last six characters are the CRC-32 of the others, in base 62."""
    value, body = 0, match[1]
    for c in body[-6:]:
        value = value * 62 + BASE62.index(c)
    return value == zlib.crc32(body[:-6])


def _luhn_fits(match: re.Match) -> bool:
    """Whether the last digit is right for a payment card number."""
    digits = [c - 48 for c in match[0][::-1]]
    return len(set(digits)) > 1 and not (
        sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10


ACCEPTED = {
    "assign": lambda m: len(m[1]) >= 6,
    "access": lambda m: len(m[0]) >= 20,
    "hex": lambda m: len(m[0]) >= 24,
    "forge": _checksum_fits,
    "registry": _checksum_fits,
    "card": _luhn_fits,
}


def keyword_automaton() -> ahocorasick.Automaton:
    kinds: dict[str, list[str]] = {}
    for kind, words in KEYWORDS.items():
        for word in words:
            kinds.setdefault(word, []).append(kind)
    automaton = ahocorasick.Automaton()
    for word, of in kinds.items():
        # Four decimal digits may also begin a card number.
        also = ["card"] if word.isdigit() else []
        automaton.add_word(word, (len(word), tuple(of + also)))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """Kind, start and end (in characters) of every secret, by start and kind.

    Matches of one kind do not overlap: the leftmost wins, and one that fails
    its length or checksum still uses up its characters.
    """
    data = text.encode("utf-8", "surrogatepass")
    found, used = [], dict.fromkeys(KINDS, 0)
    for last, (length, kinds) in automaton.iter(data.lower().decode("latin-1")):
        start = last + 1 - length
        for kind in kinds:
            if start < used[kind]:
                continue
            match = PATTERNS[kind].match(data, start)
            if match:
                used[kind] = match.end()
                if ACCEPTED[kind](match):
                    found.append((start, KINDS.index(kind), match.end()))
    found.sort()
    if len(data) == len(text) or not found:
        return [(KINDS[k], a, b) for a, k, b in found]
    places, chars, at = {}, 0, 0
    for place in sorted({x for a, _, b in found for x in (a, b)}):
        chars += len(data[at:place].decode("utf-8", "surrogatepass"))
        places[place], at = chars, place
    return [(KINDS[k], places[a], places[b]) for a, k, b in found]


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's key and its ``secrets``: kind, start and end of each.

    A null or empty text has none.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = keyword_automaton()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()),
                                   ("end", pa.int64())]))
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s))
                      for s in find_secrets(value.as_py() or "", automaton)]
                     for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)],
                                             [key, "secrets"])

    return docs.select(F.col(key).cast("long").alias(key), text).transform(
        map_texts, scan, f"`{key}` long, secrets array<struct<kind: string, start: long, end: long>>")
