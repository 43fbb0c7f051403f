"""Streaming sinks with exactly-once results across restarts.

Append sinks use Spark's file sink, whose commit log under the output
folder makes a restarted query neither lose nor repeat rows.  Running
counts use a changelog sink: every micro-batch appends the groups it
changed under its own ``batch_id=N`` folder, and readers take the newest
row per key.  A batch replayed after a failure produces the same rows
under the same batch id, so the newest row per key does not change.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelscope.sources.commits import nothing_written

log = logging.getLogger(__name__)

# Default trigger: one micro-batch, and so one checkpoint, every 15 seconds.
CHECKPOINT_INTERVAL = {"processingTime": "15 seconds"}
# Trigger that processes everything available, then stops.
AVAILABLE_NOW = {"availableNow": True}


def append_to(df: DataFrame, sink: str, checkpoint: str, trigger: Mapping | None = None,
              fmt: str = "parquet", name: str | None = None) -> StreamingQuery:
    """Start an append-mode query writing ``df`` to a file sink."""
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint)
              .trigger(**(trigger or CHECKPOINT_INTERVAL)))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def changelog_to(df: DataFrame, sink: str, checkpoint: str, trigger: Mapping | None = None,
                 name: str | None = None) -> StreamingQuery:
    """Start an update-mode query writing changed rows per batch.

    Each batch lands in ``<sink>/batch_id=<n>``.  Nothing is overwritten: a
    batch replayed after a failure appends the same rows again, which
    :func:`latest_rows` reads as one value per key.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{sink}/batch_id={batch_id}")

    writer = (df.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or CHECKPOINT_INTERVAL)))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def _newest(log: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    newest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    grouped = log.groupBy(*keys).agg(newest) if keys else log.agg(newest)
    return grouped.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def _newest_snapshot(spark: SparkSession, snapshots: str | None):
    """(folder, batch id) of the newest complete snapshot, or (None, -1).

    Each marker line is ``<batch id> <snapshot folder name>``.
    """
    if not snapshots:
        return None, -1
    try:
        marks = spark.read.text(f"{snapshots}/marks")
    except AnalysisException as error:
        if not nothing_written(error):
            raise
        return None, -1
    parts = F.split(F.col("value"), " ")
    newest = (marks.select(parts.getItem(0).cast("long").alias("upto"),
                           parts.getItem(1).alias("name"))
              .agg(F.max_by("name", "upto").alias("name"), F.max("upto").alias("upto"))
              .first())
    if newest is None or newest.upto is None:
        return None, -1
    return f"{snapshots}/data/{newest.name}", int(newest.upto)


def _log_since(spark, sink, keys, values, after: int, upto: int | None = None):
    log = spark.read.parquet(sink).filter(F.col("batch_id") > F.lit(after))
    if upto is not None:
        log = log.filter(F.col("batch_id") <= F.lit(upto))
    return log.select(*keys, *values, F.col("batch_id").cast("long"))


def _with_snapshot(spark, snap, upto, keys, values, log):
    if snap is None:
        return log
    base = spark.read.parquet(snap).select(*keys, *values,
                                           F.lit(upto).cast("long").alias("batch_id"))
    return base if log is None else base.unionByName(log)


def latest_rows(spark: SparkSession, sink: str, keys: Iterable[str], values: Iterable[str],
                schema: str | None = None, snapshots: str | None = None) -> DataFrame:
    """The newest row per key of a changelog sink.

    With no keys the result is at most one row (the newest global value).
    ``schema`` (a DDL string of keys and values) lets an empty or missing
    changelog read as an empty table.  With ``snapshots`` (see
    :func:`snapshot_changelog`) only the batches after the newest snapshot
    are read, so the cost stays bounded as the stream runs on.
    """
    keys, values = list(keys), list(values)
    snap, upto = _newest_snapshot(spark, snapshots)
    try:
        log = _log_since(spark, sink, keys, values, upto)
    except AnalysisException as error:
        if not nothing_written(error) or (schema is None and snap is None):
            raise
        log = None
    combined = _with_snapshot(spark, snap, upto, keys, values, log)
    if combined is None:
        return spark.createDataFrame([], schema)
    return _newest(combined, keys, values)


def snapshot_changelog(spark: SparkSession, sink: str, snapshots: str, keys: Iterable[str],
                       values: Iterable[str]) -> int:
    """Store the newest row per key, as of the newest committed batch, in a
    new folder under ``<snapshots>/data``; returns that batch id (-1 if none).

    Run it from a scheduled batch job.  The data is written before its
    marker line in ``<snapshots>/marks``, so readers only see complete
    snapshots, and no earlier file is replaced.
    """
    keys, values = list(keys), list(values)
    newest = spark.read.parquet(sink).agg(F.max("batch_id")).first()[0]
    if newest is None:
        return -1
    newest = int(newest)
    snap, upto = _newest_snapshot(spark, snapshots)
    if newest <= upto:
        return upto
    log = _log_since(spark, sink, keys, values, upto, newest)
    current = _newest(_with_snapshot(spark, snap, upto, keys, values, log), keys, values)
    name = f"upto-{newest}-{uuid.uuid4().hex[:12]}"
    current.write.mode("errorifexists").parquet(f"{snapshots}/data/{name}")
    spark.createDataFrame([(f"{newest} {name}",)], "value string").coalesce(1) \
        .write.mode("append").text(f"{snapshots}/marks")
    return newest


def late_rows(query: StreamingQuery) -> int:
    """Rows that recent micro-batches left out because they came too late."""
    return sum(state.numRowsDroppedByWatermark for progress in query.recentProgress
               for state in progress.stateOperators)


def run_until_done(queries: Iterable[StreamingQuery]) -> None:
    """Wait for queries started with :data:`AVAILABLE_NOW` to finish.

    Raises the first query's error, if any.
    """
    for q in queries:
        q.awaitTermination()
        err = q.exception()
        if err is not None:
            raise err
        if late := late_rows(q):
            log.warning("%d rows came later than the allowed lateness and were left out", late)
