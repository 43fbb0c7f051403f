"""Quality rules: fixed limits on a text's statistics, then a trained model.

The model is a set of boosted trees over document statistics, fitted to
labelled documents.  More symbols, repeated lines, repeated passages or
capitals can only lower a document's verdict.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm import boosted_trees
from parcelscope.llm.shingles import EXACT, groups, mix, word_hashes
from parcelscope.llm.storage import map_texts

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
WHITE = b" \t\n\x0b\x0c\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
          "n_capitals", "n_marks"]
# Features of the model, with the direction each may move the verdict.
FEATURES = {"log_words": 0, "word_length": 0, "symbols": -1, "repeated_lines": -1,
            "repeated_words": -1, "capitals": -1, "marks": -1, "line_length": 0}
MIN_WORDS = 50
# Labelled documents that the model is fitted to, at most.
SAMPLE = 20_000
KEEP_FROM = 0.5


def _repeated(words: np.ndarray) -> int:
    """Words inside any window of three words that occurs at least twice."""
    if len(words) < 4:
        return 0
    windows = mix(mix(words[:-2] * np.uint64(3) + words[1:-1]) * np.uint64(5) + words[2:])
    order = np.argsort(windows)
    equal = windows[order[1:]] == windows[order[:-1]]
    again = order[np.append(equal, False) | np.append(False, equal)]
    inside = np.zeros(len(words), bool)
    for k in range(3):
        inside[again + k] = True
    return int(inside.sum())


def text_counts(texts: pa.Array) -> np.ndarray:
    """One row of ``COUNTS`` for each text; a null text counts as empty."""
    rows = []
    for data, offsets in groups(texts):
        words, begins, _ = word_hashes(data, offsets, EXACT)
        whole = data.tobytes()
        for k in range(len(offsets) - 1):
            text = whole[offsets[k]:offsets[k + 1]]
            size = len(text)
            ink = text.translate(None, WHITE)
            lines = [line for line in text.split(b"\n") if line.strip(WHITE)]
            own = words[begins[k]:begins[k + 1]]
            rows.append((len(own), len(ink.decode("utf-8", "replace")),
                         size - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
                         _repeated(own), len(lines), size - len(text.translate(None, CAPITALS)),
                         text.count(b"!")))
    return np.array(rows, np.int64).reshape(-1, len(COUNTS))


def features(counts: np.ndarray) -> np.ndarray:
    """The model's features, in the order of ``FEATURES``."""
    words, chars, symbols, again, repeats, lines, capitals, marks = counts.T.astype(float)
    some, ink = np.maximum(words, 1), np.maximum(chars, 1)
    return np.stack([np.log1p(words), chars / some, symbols / ink, again / np.maximum(lines, 1),
                     repeats / some, capitals / ink, marks / ink, words / np.maximum(lines, 1)], 1)


def base_failed(counts: np.ndarray) -> np.ndarray:
    """Too short, or more than half of the words in repeated windows."""
    words, repeats = counts[:, 0], counts[:, 4]
    return (words < MIN_WORDS) | (100 * repeats > 50 * words)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> boosted_trees.Trees:
    """Fit the trees to at most ``sample`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null ignored).
    The sample is the same on every run: the ids with the smallest hashes.
    """
    chosen = (labels.where("quality IS NOT NULL AND doc_id IS NOT NULL")
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = features(text_counts(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows.T)],
                                             ["quality", *FEATURES])

    table = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .select(F.col("quality").cast("long").alias("quality"), "text")
             .transform(map_texts, measure, "quality long, " + ", ".join(f"{f} double" for f in FEATURES))
             .orderBy("quality", *FEATURES).toArrow())
    rows = np.stack([np.asarray(table[f], float) for f in FEATURES], 1)
    return boosted_trees.fit(rows, np.asarray(table["quality"], float),
                             np.array(list(FEATURES.values())))


def judge_quality(docs: DataFrame, model: boosted_trees.Trees,
                  keep_from: float = KEEP_FROM) -> DataFrame:
    """Add the counts, ``base_failed``, ``quality`` and ``kept`` to each row.

    Returns every row of ``docs`` with only ``doc_id`` besides; a null or
    empty text has no words and fails.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = text_counts(batch.column(1))
            failed = base_failed(counts)
            chance = model.probability(features(counts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, counts.T), pa.array(failed), pa.array(chance),
                 pa.array(~failed & (chance >= keep_from))],
                ["doc_id", *COUNTS, "base_failed", "quality", "kept"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").transform(
        map_texts, judge, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)
        + ", base_failed boolean, quality double, kept boolean")


def keep_good(docs: DataFrame, model: boosted_trees.Trees,
              keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    text = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = text_counts(batch.column(text))
            good = model.probability(features(counts)) >= keep_from
            yield batch.filter(pa.array(good & ~base_failed(counts)))

    return docs.transform(map_texts, keep, docs.schema)
