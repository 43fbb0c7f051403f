"""Token files: documents as entropy-coded token ids, in a chosen order.

A token folder holds two Parquet tables.  ``table`` has the frequency of
every token, shared by all documents.  ``documents`` has one row per
document: its id, token count, the part of the folder it lies in, how many
tokens of that part come before it, and its coded blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.llm.entropy_coder import FrequencyTable, decode, encode
from parcelscope.llm.storage import map_texts, stored

# Documents are coded in groups of about this many tokens.
GROUP = 1 << 20


def _token_counts(ids: DataFrame, kind: str) -> np.ndarray:
    """How often each token occurs, over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                seen = np.bincount(np.frombuffer(
                    b"".join(batch.column(0).slice(at, 1000).to_pylist()), kind))
                if len(seen) > len(total):
                    total, seen = seen, total
                total[:len(seen)] += seen
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token", "n"])

    rows = (ids.select("ids").transform(map_texts, count, "token long, n long")
            .groupBy("token").agg(F.sum("n").alias("n")).orderBy("token").toArrow())
    if not len(rows):
        return np.zeros(1, np.int64)
    counts = np.zeros(rows["token"][-1].as_py() + 1, np.int64)
    counts[np.asarray(rows["token"])] = np.asarray(rows["n"])
    return counts


def write_token_files(ids: DataFrame, path: str, kind: str = "<u4",
                      order: tuple[str, ...] = ("doc_id", "ids")) -> None:
    """Write ``doc_id`` and ``ids`` (numbers of this numpy type) to ``path``.

    Documents follow each other by the columns of ``order``, by default in
    ascending id order.  Repeated rows and ids are kept; a null comes first.
    """
    ids = stored(ids, "token-ids")
    counts = _token_counts(ids, kind)
    table = FrequencyTable.from_counts(counts)
    frequencies = table.frequencies.astype(np.int64)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, before = FrequencyTable(frequencies), 0
        for batch in batches:
            sizes = np.array([len(v.as_buffer()) for v in batch.column(2)], np.int64)
            sizes //= np.dtype(kind).itemsize
            ends, at = np.cumsum(sizes), 0
            while at < len(batch):
                end = max(at + 1, int(np.searchsorted(ends, ends[at] - sizes[at] + GROUP, "right")))
                part = batch.slice(at, end - at)
                arrays = [np.frombuffer(v.as_buffer(), kind) for v in part.column(2)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes[at:end]), part.column(1),
                     pa.array(encode(arrays, shared), pa.binary()),
                     pa.array(before + ends[at:end] - sizes[at:end])],
                    ["doc_id", "n_tokens", "part", "blocks", "before"])
                at = end
            before += int(ends[-1]) if len(ends) else 0

    # Coding comes after the sort, whose sampling would otherwise repeat it.
    (ids.repartitionByRange(*[c for c in order if c != "ids"]).sortWithinPartitions(*order)
     .select("doc_id", F.spark_partition_id().alias("part"), "ids")
     .transform(map_texts, code, "doc_id long, n_tokens long, part int, blocks binary, before long")
     .write.parquet(f"{path}/documents"))
    (ids.sparkSession.createDataFrame([(frequencies.tolist(),)], "frequencies array<long>")
     .coalesce(1).write.parquet(f"{path}/table"))


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Decode a token folder: ``doc_id``, ``start`` (tokens of all documents
    before it), ``n_tokens``, ``ids_crc32`` and, unless left out, ``ids``
    (little-endian unsigned 32-bit, which the checksum is of)."""
    frequencies = np.array(spark.read.parquet(f"{path}/table").first().frequencies, np.int64)
    rows = spark.read.schema("doc_id long, n_tokens long, part int, blocks binary, before long"
                             ).parquet(f"{path}/documents")
    # One number for each part of the folder.
    first, parts = 0, []
    for part, size in sorted(rows.groupBy("part").agg(F.sum("n_tokens")).collect()):
        parts.append((part, first))
        first += size
    starts = spark.createDataFrame(parts, "part int, first long")

    names = ["doc_id", "start", "n_tokens", "ids_crc32", *["ids"] * with_ids]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = FrequencyTable(frequencies)
        for batch in batches:
            ends, at = np.cumsum(np.asarray(batch.column(2))), 0
            while at < len(batch):
                before = ends[at - 1] if at else 0
                end = max(at + 1, int(np.searchsorted(ends, before + GROUP, "right")))
                part = batch.slice(at, end - at)
                ids = [x.astype("<u4").tobytes() for x in decode(part.column(3).to_pylist(), shared)]
                columns = [*part.columns[:3], pa.array(map(zlib.crc32, ids), pa.int64()),
                           pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns[:len(names)], names)
                at = end

    return (rows.join(F.broadcast(starts), "part")
            .select("doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "blocks")
            .transform(map_texts, read, "doc_id long, start long, n_tokens long, ids_crc32 long"
                        + ", ids binary" * with_ids))
