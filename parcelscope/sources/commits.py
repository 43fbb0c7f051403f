"""Tables whose writes appear all at once, also across several tables.

A store is a folder of Parquet tables.  Every write puts its files into a
``write=<name>`` partition of its own; one line in the store's commit log
then makes them visible, for all tables of the step together.  Readers see
exactly what the log names, so a write that broke off is never seen, and a
step that is repeated after a failure counts once.

Small files are merged by writing them anew in larger ones and committing
that the new write replaces the old ones.  Nothing is deleted: a reader that
began earlier still finds its files.  :func:`replaced_writes` names the
folders that new readers no longer need.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bytes that a merged file holds, about.
FILE_BYTES = 256 * 1024 * 1024


def nothing_written(error: AnalysisException) -> bool:
    """Whether a read failed because the folder is missing or has no files;
    damaged files must not pass for an empty table."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def _log(spark: SparkSession, store: str) -> list[dict]:
    """The store's commits, one per step."""
    try:
        lines = (spark.read.option("recursiveFileLookup", "true").text(f"{store}/commits")
                 .collect())
    except AnalysisException as error:
        if not nothing_written(error):
            raise
        return []
    steps = {}
    for commit in sorted((json.loads(line.value) for line in lines), key=lambda c: c["write"]):
        steps.setdefault(commit["step"], commit)
    return list(steps.values())


def _writes(log: list[dict], table: str) -> tuple[set[str], set[str]]:
    """The table's writes that are in force, and those replaced by others."""
    replaced = {name for c in log if table in c["tables"] for name in c["replaces"]}
    return {c["write"] for c in log if table in c["tables"]} - replaced, replaced


def commit(spark: SparkSession, store: str, step: str, tables: Mapping[str, DataFrame],
           partition_by: Mapping[str, str] | None = None, replaces: tuple[str, ...] = ()) -> bool:
    """Append rows to the store's tables as one step.

    A step that the log already holds is left alone, so a stream may repeat
    its last batch; returns whether anything was written.
    """
    if any(c["step"] == step for c in _log(spark, store)):
        return False
    write = f"w-{uuid.uuid4().hex}"
    for name, rows in tables.items():
        columns = [c for c in [(partition_by or {}).get(name)] if c]
        rows.write.partitionBy(*columns).parquet(f"{store}/{name}/write={write}")
    line = json.dumps({"step": step, "write": write, "tables": list(tables),
                       "replaces": list(replaces)})
    # A folder per commit: two jobs that write into one folder at a time would
    # remove each other's unfinished files.
    (spark.createDataFrame([(line,)], "value string").coalesce(1)
     .write.text(f"{store}/commits/{write}"))
    return True


def _folders(store: str, table: str, writes: set[str]) -> list[str]:
    return [f"{store}/{table}/write={name}" for name in sorted(writes)]


def _files(spark: SparkSession, store: str, table: str, schema: T.StructType,
           writes: set[str]) -> DataFrame:
    # With a base path the folders under each write stay partitions.
    return (spark.read.schema(schema).option("basePath", f"{store}/{table}")
            .parquet(*_folders(store, table, writes)).select(*schema.fieldNames()))


def read_committed(spark: SparkSession, store: str, table: str, schema: str) -> DataFrame:
    """The table's visible rows, as of now; a table never written is empty."""
    wanted = T.StructType.fromDDL(schema)
    writes, _ = _writes(_log(spark, store), table)
    return (_files(spark, store, table, wanted, writes) if writes
            else spark.createDataFrame([], wanted))


def data_files(spark: SparkSession, store: str, table: str, schema: str) -> int:
    """How many files a reader of the table opens now."""
    return len(read_committed(spark, store, table, schema).inputFiles())


def merge_files(spark: SparkSession, store: str, table: str, schema: str,
                partition_by: str | None = None, file_bytes: int = FILE_BYTES) -> int:
    """Merge the table's small writes into files of about ``file_bytes``.

    Only writes whose files are small on average are read, so data that was
    merged before stays as it is.  Run one merge of a table at a time, beside
    any number of appends and readers.  Returns the number of merged writes.
    """
    wanted = T.StructType.fromDDL(schema)
    writes, _ = _writes(_log(spark, store), table)
    if len(writes) < 2:
        return 0
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(_folders(store, table, writes))
             .select(F.regexp_extract("path", "/write=([^/]+)/", 1).alias("write"), "length"))
    sizes = files.groupBy("write").agg(F.sum("length").alias("bytes"), F.avg("length").alias("mean"))
    small = {r.write: r.bytes for r in sizes.collect() if r.mean < file_bytes / 2}
    if len(small) < 2:
        return 0
    rows = _files(spark, store, table, wanted, set(small))
    n_files = max(1, round(sum(small.values()) / file_bytes))
    # Rows with one partition value go to few tasks, so that each folder gets few files.
    rows = (rows.coalesce(n_files) if partition_by is None
            else rows.repartitionByRange(n_files, partition_by))
    commit(spark, store, f"merge-{uuid.uuid4().hex}", {table: rows},
           {table: partition_by} if partition_by else None, tuple(sorted(small)))
    return len(small)


def replaced_writes(spark: SparkSession, store: str, table: str) -> list[str]:
    """Folders whose rows were merged into larger files.

    They may be removed once no reader that began before the merge is left.
    """
    return _folders(store, table, _writes(_log(spark, store), table)[1])
