"""Intermediate results: tables in the cluster's shared folder, and columns;
and Python steps over whole texts in bounded memory."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.session import new_work_folder

# Rows that Spark hands to Python at a time, at most: texts are much longer
# than the values its default of 10,000 is meant for.
BATCH_ROWS = 1000
_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Cuts the lineage, so a later step neither repeats the work nor depends
    on an executor that may be lost.
    """
    path = new_work_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def computed_once(docs: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row.

    Functions over array elements refer to whole arrays; as a plain column,
    such an array would be computed again for every element.
    """
    return docs.select("*", F.inline(F.array(F.struct(value.alias(name)))))


def map_texts(docs: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str) -> DataFrame:
    """``mapInArrow`` for rows with whole texts.

    Lowers the session's rows per batch to ``BATCH_ROWS``.  Workers outlive
    their tasks, so each task ends by giving freed memory back to the system.
    """
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(_ROWS_SETTING)) <= BATCH_ROWS:
        conf.set(_ROWS_SETTING, BATCH_ROWS)

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
        if trim:
            trim(0)

    return docs.mapInArrow(bounded, schema)
