"""Hard negatives: rows of another label that are almost as similar to an
anchor as its positives are.

Anchors are compared with all rows, block by block, as a join with a
threshold.  The index of a block leaves out each row's first dimensions while
their norm alone cannot reach the threshold.  Scores are summed over the
indexed dimensions, pairs that cannot reach the threshold with the norms that
remain are dropped, and only the others are computed in full.  Anchors whose
result is not complete yet try again with a lower threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.llm.storage import stored

# Rows of one block, and anchors that meet them in one task.
ROWS = 8192
ANCHORS = 16384
# Anchors and dimensions taken at a time.
TOGETHER = 128
CHUNK = 8
# Thresholds, as shares of the largest score that norms allow; the last one
# leaves nothing out.
SHARES = (0.5, 0.35, 0.25, 0.15, 0.0, -1.1)


class BlockIndex:
    """A block's rows by chunks of dimensions, for joins with a threshold."""

    def __init__(self, vectors: np.ndarray):
        # Dimensions with little weight come first, so that most are left out.
        self.order = np.argsort((vectors.astype(float) ** 2).sum(0), kind="stable")
        self.exact = vectors[:, self.order]
        self.vectors = self.exact.astype(float)
        self.cuts = list(range(0, vectors.shape[1], CHUNK)) + [vectors.shape[1]]
        self.norms = self._norms(self.vectors)

    def _norms(self, vectors: np.ndarray) -> np.ndarray:
        """The norm of each vector's dimensions before every cut."""
        squares = np.add.reduceat(vectors ** 2, self.cuts[:-1], axis=1)
        return np.sqrt(np.pad(np.cumsum(squares, 1), ((0, 0), (1, 0))))

    def largest(self, anchors: np.ndarray) -> np.ndarray:
        """No score of an anchor can be above this."""
        return np.linalg.norm(anchors.astype(float), axis=1) * self.norms[:, -1].max()

    def join(self, anchors: np.ndarray, least: np.ndarray,
             wanted: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, ...]:
        """Pairs of an anchor and a row that score ``least`` or more.

        ``wanted`` says of candidate pairs which to compute.  Returns anchors,
        rows and exact scores.
        """
        exact = anchors[:, self.order]
        left = exact.astype(float)
        norms = self._norms(left)
        # Chunks whose norm, times any anchor's, stays below its threshold.
        reach = (least / np.maximum(norms[:, -1], 1e-300)).min()
        skipped = np.minimum((self.norms[:, 1:] < reach * (1 - 1e-9)).sum(1), len(self.cuts) - 1)
        rows = np.argsort(skipped, kind="stable")
        sorted_skips = skipped[rows]
        vectors = self.vectors[rows]
        scores = np.zeros((len(left), len(rows)))
        for k in range(len(self.cuts) - 1):
            n = int(np.searchsorted(sorted_skips, k, "right"))
            part = slice(self.cuts[k], self.cuts[k + 1])
            scores[:, :n] += left[:, part] @ vectors[:n, part].T
        remaining = norms[:, sorted_skips] * self.norms[rows, sorted_skips]
        slack = 1e-9 * (1 + norms[:, -1:] * self.norms[:, -1].max())
        anchor, row = np.nonzero(scores + remaining + slack >= least[:, None])
        row = rows[row]
        keep = wanted(anchor, row)
        anchor, row = anchor[keep], row[keep]
        full = np.empty(len(anchor), np.int64)
        for at in range(0, len(anchor), 1 << 17):
            part = slice(at, at + (1 << 17))
            full[part] = np.einsum("ij,ij->i", exact[anchor[part]], self.exact[row[part]])
        enough = full >= least[anchor]
        return anchor[enough], row[enough], full[enough]


def _first(group: np.ndarray, ids: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """Which pairs are among the first ``n`` of their group, best first."""
    order = np.lexsort((ids, -scores, group))
    sorted_group = group[order]
    nth = np.arange(len(order)) - np.searchsorted(sorted_group, sorted_group)
    return order[nth < n]


def _positives(index: BlockIndex, ids, labels, anchors, anchor_ids, anchor_labels, n: int):
    """Each anchor's most similar other rows of its label in this block."""
    largest = index.largest(anchors)
    open_ = np.arange(len(anchors))
    for share in SHARES:
        a, r, score = index.join(
            anchors[open_], share * largest[open_] - (share < 0),
            lambda a, r: (labels[r] == anchor_labels[open_[a]]) & (ids[r] != anchor_ids[open_[a]]))
        full = (np.bincount(a, minlength=len(open_)) >= n) | (share < 0)
        best = _first(a, ids[r], score, n)
        best = best[full[a[best]]]
        yield open_[a[best]], r[best], score[best]
        open_ = open_[~full]
        if not len(open_):
            return


def _negatives(index: BlockIndex, ids, labels, anchors, anchor_labels, positives, n: int):
    """For each anchor and positive score, the best rows of other labels that
    score half to 95 % of it; ``positives`` has a score of -1 where there is none."""
    lowest = np.where(positives >= 0, positives, np.iinfo(np.int64).max).min(1)
    open_ = np.flatnonzero(positives.max(1) >= 0)
    for share in (0.9, 0.8, 0.65, 0.5):
        least = np.ceil(share * lowest[open_])
        if share == 0.5:
            least = (lowest[open_] + 1) // 2
        a, r, score = index.join(anchors[open_], least.astype(float),
                                 lambda a, r: labels[r] != anchor_labels[open_[a]])
        found, full = [], np.ones(len(open_), bool)
        for k in range(positives.shape[1]):
            positive = positives[open_, k]
            inside = np.flatnonzero((50 * positive[a] <= 100 * score) & (100 * score <= 95 * positive[a]))
            full &= (np.bincount(a[inside], minlength=len(open_)) >= n) | (positive < 0)
            found.append((k, inside[_first(a[inside], ids[r[inside]], score[inside], n)]))
        full |= share == 0.5
        for k, best in found:
            best = best[full[a[best]]]
            yield open_[a[best]], k, r[best], score[best]
        open_ = open_[~full]
        if not len(open_):
            return


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    values = lists.flatten().to_numpy()
    if len(sizes) and (sizes == sizes[0]).all():
        return values.reshape(len(sizes), -1)
    out = np.zeros((len(sizes), sizes.max(initial=1)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def _wide(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shorter vectors end in zeros."""
    width = max(a.shape[1], b.shape[1], 1)
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))


def _meet(rows: DataFrame, anchors: DataFrame, blocks: tuple[int, int], function, schema: str) -> DataFrame:
    """Run ``function`` on every block of rows with every block of anchors."""
    row_blocks, anchor_blocks = blocks
    keys = ["_row_block", "_anchor_block"]

    def every(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def part(n: int) -> F.Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    left = rows.withColumn(keys[0], part(row_blocks)).withColumn(keys[1], every(anchor_blocks))
    right = anchors.withColumn(keys[1], part(anchor_blocks)).withColumn(keys[0], every(row_blocks))
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(function, schema)


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and the embedding in whole numbers, floor(scale x).

    Rows with a null label, a null vector, or a null or non-finite component
    take no part.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (rows.filter(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def hard_negatives(rows: DataFrame, is_anchor: F.Column, scale: int = 256, n_positives: int = 5,
                   n_negatives: int = 3) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    Positives are an anchor's most similar other rows of its label.  Negatives
    have another label and score half to 95 % of the positive; the best are
    kept.  Equal scores go by ascending vec_id.  Output: anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score.

    Rows that repeat a vec_id count each, but never as their own positive.
    An anchor without positives, or a positive without such negatives, gives
    no row.
    """
    whole = stored(whole_vectors(rows, scale), "whole-vectors")
    anchors = whole.filter(is_anchor)
    n, m = whole.count(), anchors.count()
    blocks = (max(1, -(-n // ROWS)), max(1, -(-m // ANCHORS)))

    def prepared(left: pa.Table, right: pa.Table):
        vectors, queries = _wide(_matrix(left["vector"]), _matrix(right["vector"]))
        index = BlockIndex(vectors)
        ids, labels = (left[c].to_numpy() for c in ("vec_id", "label"))
        for at in range(0, len(queries), TOGETHER):
            part = slice(at, at + TOGETHER)
            yield index, ids, labels, queries[part], right.slice(at, TOGETHER)

    def find_positives(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [np.empty((3, 0), np.int64)]
        for index, ids, labels, queries, some in prepared(left, right) if len(left) else ():
            names = some["vec_id"].to_numpy()
            for a, r, score in _positives(index, ids, labels, queries, names, some["label"].to_numpy(),
                                          n_positives):
                out.append(np.stack([names[a], ids[r], score]))
        return pa.table(list(np.concatenate(out, 1)), ["anchor_id", "positive_id", "positive_score"])

    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    positives = (_meet(whole, anchors, blocks, find_positives,
                       "anchor_id long, positive_id long, positive_score long")
                 .withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= n_positives)
                 .groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct(
                     "nth", "positive_id", "positive_score"))).alias("positives"))
                 .select(F.col("anchor_id").alias("vec_id"), F.col("positives.positive_id").alias("positive_ids"),
                         F.col("positives.positive_score").alias("positive_scores")))
    searching = stored(anchors.join(positives, "vec_id"), "anchors")

    def find_negatives(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [np.empty((5, 0), np.int64)]
        for index, ids, labels, queries, some in prepared(left, right) if len(left) else ():
            names, scores = some["vec_id"].to_numpy(), some["positive_scores"].to_pylist()
            positives = np.array([s + [-1] * (n_positives - len(s)) for s in scores], np.int64)
            positive_ids = np.array([s + [-1] * (n_positives - len(s))
                                     for s in some["positive_ids"].to_pylist()], np.int64)
            for a, k, r, score in _negatives(index, ids, labels, queries, some["label"].to_numpy(),
                                             np.maximum(positives, -1), n_negatives):
                out.append(np.stack([names[a], positive_ids[a, k], ids[r], positives[a, k], score]))
        return pa.table(list(np.concatenate(out, 1)), ["anchor_id", "positive_id", "negative_id",
                                                      "positive_score", "negative_score"])

    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (_meet(whole, searching, blocks, find_negatives,
                  "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n_negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
