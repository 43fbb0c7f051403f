"""Toxicity by multiple-instance learning.

Labels say whether a document is toxic, not which sentence makes it so.
Each sentence gets a probability from its words; a document is toxic if any
of its sentences is (noisy-or).  Training on document labels alone thereby
teaches the sentence scores, which then point at the offending sentences.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.storage import map_texts

WORD = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"[^.!?\n]+")
STEM = 4  # letters of a longer word that count as a feature of their own
# Labelled documents that the model is fitted to, at most.
SAMPLE = 12_000
TOXIC_FROM = 0.3


@dataclass
class SentenceModel:
    """Weights by feature, and what a sentence with a known feature starts from."""

    weights: dict[str, float]
    start: float

    def spans(self, text: str) -> list[tuple[int, int, float]]:
        """Start, end and probability of each sentence with a known feature."""
        if self.weights.keys().isdisjoint(_features(text)):
            return []
        found = []
        for sentence in SENTENCE.finditer(text):
            known = [self.weights[f] for f in _features(sentence[0]) if f in self.weights]
            if known:
                chance = 1 / (1 + np.exp(-self.start - sum(known)))
                found.append((*sentence.span(), float(chance)))
        return found


def _features(text: str) -> set[str]:
    words = set(WORD.findall(text.lower()))
    return words | {w[:STEM] + "*" for w in words if len(w) > STEM}


def held_out(doc_id: str = "doc_id"):
    """Documents that training must not see: a fixed quarter by id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def _telling_features(sample: DataFrame) -> list[str]:
    """Features seen mostly in toxic documents, the most frequent first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean, toxic = Counter(), Counter()
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                (toxic if label else clean).update(_features(text or ""))
            every = sorted(clean.keys() | toxic.keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(every, pa.string()), pa.array([clean[f] for f in every], pa.int64()),
                 pa.array([toxic[f] for f in every], pa.int64())], ["feature", "clean", "toxic"])

    totals = sample.agg(F.sum("toxic"), F.count("*")).first()
    toxic, clean = totals[0] or 0, totals[1] - (totals[0] or 0)
    rows = (sample.select("toxic", "text").transform(map_texts, count, "feature string, clean long, toxic long")
            .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .where(F.col("toxic") >= 4)
            .where(F.col("toxic") * (clean + 1) > 4 * (F.col("clean") + 1) * toxic)
            .orderBy(F.desc("toxic"), "feature").select("feature").collect())
    return [r.feature for r in rows]


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, rounds: int = 300,
                 rate: float = 0.1) -> SentenceModel:
    """Fit the model to at most ``sample`` labelled documents, held-out ones
    excluded.  ``labels`` has ``doc_id`` and ``toxic`` (null ignored).

    Without any toxic example every document scores 0.
    """
    chosen = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").where(~held_out())
              .groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    table = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    names = _telling_features(table)
    index = {name: k for k, name in enumerate(names)}

    def sentences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [[sorted(index[f] for f in _features(s) if f in index)
                     for s in SENTENCE.findall(text or "")] for text in batch.column(2).to_pylist()]
            bags = [[s for s in bag if s] for bag in bags]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(bags, pa.list_(pa.list_(pa.int64())))],
                ["doc_id", "toxic", "bag"])

    bags = (table.select("doc_id", "toxic", "text")
            .transform(map_texts, sentences, "doc_id long, toxic long, bag array<array<long>>")
            .where("size(bag) > 0").orderBy("doc_id", "bag").toArrow())
    labels_of = np.asarray(bags["toxic"], float)
    sentence_of, feature_of, of = [], [], []
    for k, bag in enumerate(bags["bag"].to_pylist()):
        for sentence in bag:
            sentence_of += [len(of)] * len(sentence)
            feature_of += sentence
            of.append(k)
    sentence_of, feature_of, of = (np.array(x, np.int64) for x in (sentence_of, feature_of, of))

    weights, start = np.zeros(len(names) + 1), -2.0
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for t in range(1, rounds + 1 if len(of) else 1):
        score = np.bincount(sentence_of, weights[feature_of], len(of)) + start + weights[-1]
        doubt = np.bincount(of, np.logaddexp(0, score), len(labels_of))  # -log of "no sentence is"
        pull = np.where(labels_of > 0, -1 / np.expm1(np.maximum(doubt, 1e-6)), 1.0)
        slope = pull[of] / (1 + np.exp(-score))
        change = np.append(np.bincount(feature_of, slope[sentence_of], len(names)), slope.sum())
        change = change / len(labels_of) + 1e-4 * weights
        first = 0.9 * first + 0.1 * change
        second = 0.99 * second + 0.01 * change ** 2
        weights -= rate * first / (1 - 0.9 ** t) / (np.sqrt(second / (1 - 0.99 ** t)) + 1e-8)
    return SentenceModel(dict(zip(names, weights.tolist())), float(start + weights[-1]))


def score_toxicity(docs: DataFrame, model: SentenceModel,
                   toxic_from: float = TOXIC_FROM) -> DataFrame:
    """Score every text and locate its offending sentences.

    Returns ``doc_id``, ``score`` (0 to 1; 0 for a null or empty text),
    ``predicted`` and ``sentences``, the start, end (in characters) and
    score of each sentence that reaches ``toxic_from`` by itself.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, located = [], []
            for text in batch.column(1):
                spans = model.spans(text.as_py() or "")
                scores.append(1 - float(np.prod([1 - s[2] for s in spans])))
                located.append([dict(zip(("start", "end", "score"), s)) for s in spans
                                if s[2] >= toxic_from])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()),
                 pa.array([int(x >= toxic_from) for x in scores], pa.int32()),
                 pa.array(located, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()),
                                                       ("score", pa.float64())])))],
                ["doc_id", "score", "predicted", "sentences"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").transform(
        map_texts, score, "doc_id long, score double, predicted int, "
               "sentences array<struct<start: long, end: long, score: double>>")
