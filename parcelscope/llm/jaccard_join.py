"""Exact similarity join of documents on their word shingles.

Documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold.  Shingles are put in one global order, rare ones
first; two similar sets must then share a shingle near the front of both
orders, so only those prefixes are joined.  Length, positional and suffix
filters remove most of the remaining candidates before the sets of a pair
are compared, once.

Large groups of copies do not produce all their pairs.  Equal sets are
joined as one.  Of the others, each is first compared with the most typical
document that shares one of a few shingles with it; the prefix join then
looks only for links between documents that are not connected yet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.components import components
from parcelscope.llm.shingles import WIDTH, mix, shingle_sets, within
from parcelscope.llm.storage import map_texts, stored
from parcelscope.operators.sizing import bounded_broadcast

PERCENT = 80
# Shingles counted at a time, and how often one must occur there to be reported.
COUNTED = 1 << 21
FREQUENT = 3
# How many frequent shingles the global order tells apart; the rest count as
# rare.  This bounds what is broadcast and only affects speed, never links.
ORDERED = 1 << 17
# Pairs of one document that a task compares before its set is copied to others.
PAIRS = 1000
# Shingles of each set that are compared with a typical document first.
SEEDS = 4
# Parts of the shingle space whose sizes the suffix filter compares.
PARTS = 64


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def frequent_shingles(docs: DataFrame, text: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The most widespread shingles, sorted, and the rank of each by frequency."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, seen, size = [], set(), 0

        def report() -> pa.RecordBatch:
            every = np.sort(np.concatenate(held)) if held else np.empty(0, np.uint64)
            starts = np.flatnonzero(np.append(True, every[1:] != every[:-1])) if len(every) else []
            times = np.diff(np.append(starts, len(every))).astype(np.int64)
            often = times >= FREQUENT
            values = every[starts][often] if len(every) else every
            return pa.RecordBatch.from_arrays([_longs(values), pa.array(times[often])],
                                              ["shingle", "n"])

        for batch in batches:
            for found in shingle_sets(batch.column(0), width):
                key = (len(found), int(found.sum()))
                if key not in seen:
                    seen.add(key)
                    held.append(found)
                    size += len(found)
                if size >= COUNTED:
                    yield report()
                    held, seen, size = [], set(), 0
        yield report()

    counts = stored(docs.select(text).transform(map_texts, count, "shingle long, n long")
                    .groupBy("shingle").agg(F.sum("n").alias("n")), "shingle-counts")
    # How many shingles there are of each order of frequency tells which to
    # take, so no task and not the driver sees more than those.
    order = F.floor(F.log2("n") * 8)
    room, whole, part = ORDERED, [], []
    for r in counts.groupBy(order.alias("order")).count().orderBy(F.desc("order")).collect():
        if r["count"] > room:
            part = [(order == r.order) & (F.pmod(F.xxhash64("shingle"), F.lit(1 << 20)) * r["count"]
                                          < F.lit(room << 20))]
            break
        whole, room = [order >= r.order], room - r["count"]
    top = counts.where(reduce(or_, whole + part, F.lit(False))).toArrow()
    values = np.array(top["shingle"], np.int64).view(np.uint64)
    times = np.array(top["n"], np.int64)
    at, by_frequency = np.argsort(values), np.lexsort((values, -times))
    rank = np.empty(len(values), np.int32)
    rank[by_frequency] = np.arange(len(values), 0, -1)
    return values[at], rank[at]


def outlines(docs: DataFrame, key: str, text: str, width: int, common: np.ndarray) -> DataFrame:
    """What each document's set looks like: its size, a 128-bit fingerprint,
    how many of its shingles are rare, its seeds and its spread."""
    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, one, two, rare, seeds, spread = [], [], [], [], [], []
            for found in shingle_sets(batch.column(1), width):
                n.append(len(found))
                one.append(found.sum())
                two.append(mix(found ^ np.uint64(0x5851F42D4C957F2D)).sum())
                rare.append(len(found) - int(within(found, common).sum()))
                seeds.append(found[:SEEDS].view(np.int64))
                sizes = np.bincount((found & np.uint64(PARTS - 1)).astype(np.int64),
                                    minlength=PARTS)
                spread.append(np.minimum(sizes, 65535).astype("<u2").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), _longs(np.array(one, np.uint64)),
                 _longs(np.array(two, np.uint64)), pa.array(rare, pa.int64()),
                 pa.array(seeds, pa.list_(pa.int64())), pa.array(spread, pa.binary())],
                ["id", "n", "one", "two", "rare", "seeds", "spread"])

    return docs.select(F.col(key).cast("long").alias("id"), text).transform(
        map_texts, outline, "id long, n long, one long, two long, rare long, seeds array<long>, spread binary")


def _prefixes(docs: DataFrame, text: str, width: int, percent: int, common: np.ndarray,
              rank: np.ndarray) -> DataFrame:
    """The front shingles of each set in the global order, with their places."""
    def prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, groups = (np.asarray(batch.column(k)) for k in (0, 1))
            parts, sizes = [], []
            for found in shingle_sets(batch.column(2), width):
                n = len(found)
                sizes.append(n)
                keep = n - -(-n * percent // 100) + 1 if n else 0
                usual = within(found, common)
                front = found[~usual][:keep]
                if len(front) < keep:
                    rest = found[usual]
                    by_rank = np.argsort(rank[np.searchsorted(common, rest)])
                    front = np.append(front, rest[by_rank][:keep - len(front)])
                parts.append(front)
            for a in range(0, len(parts), 1000):
                lengths = [len(x) for x in parts[a:a + 1000]]
                of = np.repeat(np.arange(a, a + len(lengths)), lengths)
                place = np.arange(len(of)) - np.repeat(np.cumsum([0, *lengths[:-1]]), lengths)
                yield pa.RecordBatch.from_arrays(
                    [_longs(np.concatenate(parts[a:a + 1000])), pa.array(groups[of]),
                     pa.array(ids[of]), pa.array(np.array(sizes, np.int64)[of]),
                     pa.array(place.astype(np.int64))],
                    ["shingle", "grp", "id", "n", "place"])

    return docs.select("id", "grp", text).transform(
        map_texts, prefix, "shingle long, grp long, id long, n long, place long")


def _needed(n: str, m: str, percent: int) -> str:
    """SQL for the shingles that linked sets of these sizes share at least."""
    return f"ceil({percent} * ({n} + {m}) / {100 + percent}.0D)"


def _suffix_filter(pairs: DataFrame, outline: DataFrame, percent: int) -> DataFrame:
    """Drop pairs whose sets differ too much in how they spread over the parts."""
    side = outline.select("id", "n", "spread")
    both = (pairs.join(side.toDF("a", "n", "x"), "a").join(side.toDF("b", "m", "y"), "b")
            .select("a", "b", "n", "m", "x", "y"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(k).to_pylist()), "<u2")
                    .reshape(-1, PARTS).astype(np.int64) for k in (4, 5))
            n = np.asarray(batch.column(2)) + np.asarray(batch.column(3))
            share = -(-percent * n // (100 + percent))
            kept = pa.array(np.abs(x - y).sum(axis=1) <= n - 2 * share)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(kept),
                                              batch.column(1).filter(kept)], ["a", "b"])

    return both.transform(map_texts, keep, "a long, b long").distinct()


def _verified(pairs: DataFrame, docs: DataFrame, text: str, width: int,
              percent: int) -> DataFrame:
    """The pairs whose whole sets reach the threshold.

    A typical document is in very many pairs.  Its set is copied, so that
    these pairs spread over several tasks.
    """
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id")
                    .agg(F.expr(f"count(*) div {PAIRS}").alias("copies")), "paired")
    often, _ = bounded_broadcast(wanted.where("copies > 0"))
    wanted, _ = bounded_broadcast(wanted)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 1000):
                part = batch.slice(a, 1000)
                found = [x.tobytes() for x in shingle_sets(part.column(2), width)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1),
                                                  pa.array(found, pa.binary())], ["id", "copies", "found"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = sorted((np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y)), key=len)
                shared = int(within(x, y).sum())
                linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
            linked = pa.array(linked, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(linked),
                                              batch.column(1).filter(linked)], ["a", "b"])

    sets = (docs.join(wanted, "id").select("id", "copies", text)
            .transform(map_texts, collect, "id long, copies long, found binary")
            .select("id", F.explode(F.sequence(F.lit(0).cast("long"), "copies")).alias("copy"), "found"))
    for side in ("a", "b"):
        pairs = (pairs.join(often.toDF(side, "copies"), side, "left")
                 .withColumn(f"{side}_copy", F.pmod(F.xxhash64("a", "b"), F.coalesce("copies", F.lit(0)) + 1))
                 .drop("copies"))
    return (pairs.join(sets.toDF("b", "b_copy", "y"), ["b", "b_copy"])
            .join(sets.toDF("a", "a_copy", "x"), ["a", "a_copy"])
            .select("a", "b", "x", "y").transform(map_texts, compare, "a long, b long").distinct())


def _typical_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Pair each set with the most typical one that shares one of its seeds:
    the one with the smallest share of rare shingles."""
    seeded = sets.select(F.explode("seeds").alias("seed"),
                         F.struct((F.col("rare") * 1000 / F.col("n")).cast("long").alias("rare"),
                                  "id", "n").alias("doc"))
    hubs = (seeded.groupBy("seed").agg(F.min("doc").alias("hub"), F.count("*").alias("docs"))
            .where("docs > 1").drop("docs"))
    return (seeded.join(hubs, "seed")
            .where(f"doc.id <> hub.id AND 100 * least(doc.n, hub.n) >= "
                   f"{percent} * greatest(doc.n, hub.n)")
            .select(F.least("doc.id", "hub.id").alias("a"), F.greatest("doc.id", "hub.id").alias("b"))
            .distinct())


def _prefix_pairs(front: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets in different groups that share a front shingle and can
    still reach the threshold by their lengths and the shingle's places."""
    split = (front.groupBy("shingle").agg(F.min("grp").alias("low"), F.max("grp").alias("high"))
             .where("low < high").select("shingle"))
    split, _ = bounded_broadcast(stored(split, "shared-shingles"))
    met = stored(front.join(split, "shingle"), "front-shingles")
    x, y = met.alias("x"), met.alias("y")
    return (x.join(y, F.expr(
        f"x.shingle = y.shingle AND x.grp <> y.grp AND x.id < y.id"
        f" AND 100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n)"
        f" AND least(x.n - x.place, y.n - y.place) >= {_needed('x.n', 'y.n', percent)}"))
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      percent: int = PERCENT, width: int = WIDTH) -> DataFrame:
    """Group documents connected by links of at least ``percent`` similarity.

    Returns one row per row of ``docs``: its key, ``n_shingles`` (the size
    of its set) and ``component_id``, the smallest key it reaches by links.
    A text that is null or has no words is linked with nothing.  Rows that
    repeat a key count as one document; a row without a key gets the
    component of the documents with an equal set, or null.  Other columns
    are ignored; an empty table gives an empty result.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    common, rank = frequent_shingles(docs, "text", width)
    outline = stored(outlines(docs, "id", "text", width, common), "outlines")
    same = ["n", "one", "two"]
    first = stored(outline.where("n > 0 AND id IS NOT NULL").groupBy(*same)
                   .agg(F.min(F.struct("id", "rare", "seeds", "spread")).alias("doc"))
                   .select(*same, "doc.*"), "distinct-sets")

    tried = stored(_suffix_filter(_typical_pairs(first, percent), first, percent), "pairs")
    links = stored(_verified(tried, docs, "text", width, percent), "links")
    groups = components(links)

    # The first document of each distinct set looks for links to other groups.
    special, _ = bounded_broadcast(
        outline.select("id").distinct()
        .join(first.select("id", F.lit(True).alias("first")).distinct(), "id", "left")
        .join(groups, "id", "left").where("first IS NULL OR component_id IS NOT NULL")
        .select("id", F.coalesce("first", F.lit(False)).alias("first"), "component_id"))
    grouped = (docs.join(special, "id", "left").where("id IS NOT NULL AND first IS NOT FALSE")
               .select("id", F.coalesce("component_id", "id").alias("grp"), "text"))
    front = _prefixes(grouped, "text", width, percent, common, rank)
    met = _prefix_pairs(front, percent).join(tried, ["a", "b"], "left_anti")
    met = stored(_suffix_filter(stored(met, "pairs"), first, percent), "pairs")
    more = stored(_verified(met, docs, "text", width, percent), "links")
    if not more.isEmpty():
        groups = components(links.union(more))

    reached = (first.join(groups, "id", "left")
               .select(*same, F.coalesce("component_id", "id").alias("component_id")))
    return (outline.select("id", *same).join(reached.distinct(), same, "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id")))
