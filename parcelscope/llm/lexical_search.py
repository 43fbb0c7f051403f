"""Ranked search: the documents that score highest for each query.

Every worker indexes the documents of its tasks by impact: for each query
term a list of documents, highest share of the score first.  The Best Position
Algorithm reads the lists of a query side by side and looks up each new
document's score in all of them.  Such lookups also mark places further down;
a list's best position is the end of its unbroken run of seen places.  No
unseen document can score more than the impacts at the best positions
together, so reading stops once that is below the last of the top scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.llm.shingles import EXACT, groups, within, word_hashes
from parcelscope.llm.storage import map_texts, stored

TOP = 20
# Term occurrences that one index holds, about; bounds a worker's memory.
INDEX_ENTRIES = 2_000_000
# Places read from each list before the first check; later steps are longer.
STEP = 32

# Letters, digits and everything beyond ASCII form terms, A-Z as a-z; all else
# separates them.
_TERMS = np.full(256, 32, np.uint8)
_TERMS[128:] = np.arange(128, 256)
_TERMS[48:58] = np.arange(48, 58)
_TERMS[97:123] = _TERMS[65:91] = np.arange(97, 123)


class Query(NamedTuple):
    """A query's terms by their number, with how often each occurs."""
    item_id: int
    terms: np.ndarray
    repeats: np.ndarray


def term_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For a few texts at a time, the hash of every term and where each text's
    terms begin."""
    for data, offsets in groups(texts):
        hashes, begins, _ = word_hashes(_TERMS[data], offsets, EXACT)
        yield hashes, begins


def read_queries(items: DataFrame) -> tuple[list[Query], np.ndarray]:
    """The queries and the sorted hashes of all their terms.

    Queries go to every worker, so they are meant to be a fixed set such as a
    benchmark, not a table that grows with the documents.
    """
    rows = items.select("item_id", "text").distinct().collect()
    split = []
    for hashes, begins in term_hashes(pa.array([r.text for r in rows], pa.string())):
        split += [hashes[a:b] for a, b in zip(begins, begins[1:])]
    vocabulary = np.unique(np.concatenate([np.empty(0, np.uint64), *split]))
    return [Query(r.item_id, *np.unique(np.searchsorted(vocabulary, terms), return_counts=True))
            for r, terms in zip(rows, split)], vocabulary


def query_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Every document's number of terms, and how often it holds which query terms."""
    size = max(1, len(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for hashes, begins in term_hashes(batch.column(1)):
                rows = len(begins) - 1
                known = within(hashes, vocabulary)
                row = np.repeat(np.arange(rows), np.diff(begins))[known]
                keys, times = np.unique(row * size + np.searchsorted(vocabulary, hashes[known]),
                                        return_counts=True)
                cuts = pa.array(np.searchsorted(keys, np.arange(rows + 1) * size), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, rows), pa.array(np.diff(begins), pa.int64()),
                     pa.ListArray.from_arrays(cuts, pa.array(keys % size, pa.int32())),
                     pa.ListArray.from_arrays(cuts, pa.array(times, pa.int32()))],
                    ["doc_id", "n_terms", "terms", "times"])
                at += rows

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").transform(
        map_texts, count, "doc_id long, n_terms long, terms array<int>, times array<int>")


class ImpactIndex:
    """Some documents' impact lists, with direct access by document."""

    def __init__(self, documents: int, doc: np.ndarray, term: np.ndarray, impact: np.ndarray):
        order = np.lexsort((doc, term))
        self.doc, term, self.impact = doc[order], term[order], impact[order]
        self.documents = documents
        terms = np.arange(term[-1] + 2 if len(term) else 1)
        self.begins = np.searchsorted(term, terms)
        # Places in each term's list by impact, and the place of each entry there.
        self.by_impact = np.lexsort((self.doc, -self.impact, term))
        self.place = np.empty(len(term), np.int64)
        self.place[self.by_impact] = np.arange(len(term)) - self.begins[term]

    def search(self, terms: np.ndarray, repeats: np.ndarray, top: int,
               floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores that may be among the ``top``, all those above
        ``floor`` included."""
        lists = [(self.begins[t], self.begins[t + 1], n) for t, n in zip(terms, repeats)
                 if t + 1 < len(self.begins) and self.begins[t] < self.begins[t + 1]]
        seen = [np.zeros(end - begin + 1, bool) for begin, end, _ in lists]
        best = [0] * len(lists)
        known = np.zeros(self.documents, bool)
        docs, scores = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        read, step = 0, STEP
        while lists:
            new = np.unique(np.concatenate([self.doc[self.by_impact[begin + read:min(end, begin + read + step)]]
                                            for begin, end, _ in lists]))
            new = new[~known[new]]
            known[new] = True
            score = np.zeros(len(new), np.int64)
            limit = 0
            for k, (begin, end, n) in enumerate(lists):
                at = begin + np.minimum(np.searchsorted(self.doc[begin:end], new), end - begin - 1)
                holds = self.doc[at] == new
                score[holds] += n * self.impact[at[holds]]
                seen[k][self.place[at[holds]]] = True
                best[k] += int(np.argmin(seen[k][best[k]:]))  # the last flag is never set
                if best[k] < end - begin:
                    limit += n * int(self.impact[self.by_impact[begin + best[k] - 1]])
            docs.append(new)
            scores.append(score)
            read, step = read + step, step * 2
            total = np.concatenate(scores)
            last = int(np.partition(total, -top)[-top]) if len(total) >= top else 0
            if limit < max(last, floor) or limit == 0:
                break
        return np.concatenate(docs), np.concatenate(scores)


def _best(ids: np.ndarray, scores: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:top]
    return ids[order], scores[order]


def top_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The documents with the highest scores for each item.

    A term weighs floor(1000 ln((2N + 2) / (2 df + 1))), and its share of a
    score grows with its occurrences and falls with the document's length.
    Output: item_id, rank, doc_id, score; equal scores by ascending doc_id.

    Null texts have no terms, and an item without known terms finds nothing.
    Repeated items are searched once; different texts under one item_id share
    one ranking.  Rows that repeat a doc_id count as documents of their own.
    """
    queries, vocabulary = read_queries(items)
    counted = stored(query_terms(docs, vocabulary), "query-terms")
    filled, length = counted.agg(F.count_if(F.col("n_terms") > 0),
                                 F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[row.term] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1))) if n else 0
                        for n in holders.tolist()], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {k: (np.empty(0, np.int64), np.empty(0, np.int64)) for k in range(len(queries))}

        def add(part: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(part)
            ids, n_terms = (table.column(c).to_numpy() for c in ("doc_id", "n_terms"))
            terms = table.column("terms").combine_chunks()
            sizes = terms.value_lengths().to_numpy(zero_copy_only=False)
            doc = np.repeat(np.arange(len(ids)), sizes)
            term = terms.flatten().to_numpy()
            times = table.column("times").combine_chunks().flatten().to_numpy().astype(np.int64)
            norm = 75 + 25 * n_terms * filled // length
            impact = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * norm[doc]))
            worth = impact > 0
            index = ImpactIndex(len(ids), doc[worth], term[worth], impact[worth])
            for k, query in enumerate(queries):
                old_ids, old = best[k]
                found, scores = index.search(query.terms, query.repeats, top,
                                             int(old[-1]) if len(old) == top else 0)
                best[k] = _best(np.append(old_ids, ids[found]), np.append(old, scores), top)

        part, entries = [], 0
        for batch in batches:
            part.append(batch)
            entries += len(batch.column("terms").flatten())
            if entries > INDEX_ENTRIES:
                add(part)
                part, entries = [], 0
        if part:
            add(part)
        for k, (ids, scores) in best.items():
            if len(ids):
                yield pa.RecordBatch.from_pydict({"item_id": [queries[k].item_id] * len(ids),
                                                  "doc_id": ids, "score": scores})

    found = (counted.filter(F.size("terms") > 0)
             .transform(map_texts, search, "item_id long, doc_id long, score long"))
    order = (F.desc("score"), "doc_id")
    # Two steps, so that one item's results of very many tasks never meet in one.
    for keys in (["item_id", F.pmod("doc_id", F.lit(64))], ["item_id"]):
        found = (found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
                 .filter(F.col("rank") <= top))
    return found.select("item_id", "rank", "doc_id", "score")
