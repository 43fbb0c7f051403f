"""Intake of the reading feed: every reading stored once, malformed lines set
aside, with a table that stays fast to read.

Trackers deliver readings again, at times much later.  Remembering every
reading in stream state would let that state grow without bound, so the
intake compares each micro-batch with the stored readings instead.  Copies
share all 23 fields and so their creation time; the readings are stored by
creation day, and a batch reads the keys of just the days it brings.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelscope.operators.lines import parse_lines, short_lines
from parcelscope.schemas import READING_FIELDS
from parcelscope.sources.commits import commit, merge_files, read_committed
from parcelscope.sources.feed import read_feed
from parcelscope.streaming.sinks import CHECKPOINT_INTERVAL

READINGS, EARLIER, MALFORMED = "readings", "earlier_deliveries", "malformed_lines"
_FIELDS = ", ".join(f"{name} string" for name in READING_FIELDS)
PARSED_SCHEMA = f"seq long, arrival_ts timestamp, {_FIELDS}"
STORED_SCHEMA = f"{PARSED_SCHEMA}, reading_key binary, created_day string"
EARLIER_SCHEMA = "reading_key binary, seq long, arrival_ts timestamp"
MALFORMED_SCHEMA = "seq long, arrival_ts timestamp, line string, n_fields int"


def reading_key() -> Column:
    """A digest that only readings with 23 equal fields share.

    Fields hold no comma, so joining them by commas keeps their borders.
    """
    return F.unhex(F.sha2(F.concat_ws(",", *READING_FIELDS), 256))


def created_day() -> Column:
    """The day in ``timestamp_created`` (epoch milliseconds), or ``unknown``
    for other text and for days outside 2000 to 2099."""
    millis = F.col("timestamp_created").try_cast("long")
    known = F.col("timestamp_created").rlike("^[0-9]{12,13}$") & millis.between(
        946_684_800_000, 4_102_444_799_999)
    return F.when(known, F.date_format(F.timestamp_millis(millis), "yyyy-MM-dd")).otherwise("unknown")


def batch_step(batch: DataFrame, batch_id: int) -> str:
    """A name for this batch of this query that outlives restarts."""
    query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{query}-{batch_id}"


def each_batch(feed: DataFrame, checkpoint: str, trigger: Mapping | None, write) -> StreamingQuery:
    return (feed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or CHECKPOINT_INTERVAL)).start())


def store_batch(lines: DataFrame, batch_id: int, store: str) -> None:
    """Store the batch's new readings and malformed lines, as one step."""
    spark = lines.sparkSession
    parsed = parse_lines(lines, "drop").withColumns(
        {"reading_key": reading_key(), "created_day": created_day()})
    # Spark keeps one row per key in each task before it shuffles them, so a
    # reading delivered very often stays cheap.
    order = Window.partitionBy("reading_key").orderBy("arrival_ts", "seq")
    firsts = (parsed.withColumn("_nth", F.row_number().over(order)).filter("_nth = 1")
              .drop("_nth").persist())
    try:
        days = [r.created_day for r in firsts.select("created_day").distinct().collect()]
        known = (read_committed(spark, store, READINGS, STORED_SCHEMA)
                 .filter(F.col("created_day").isin(days))
                 .select("reading_key", F.struct("arrival_ts", "seq").alias("_known")))
        seen = firsts.join(known, "reading_key", "left")
        before = F.struct("arrival_ts", "seq") < F.col("_known")
        commit(spark, store, batch_step(lines, batch_id), {
            READINGS: seen.filter("_known IS NULL").drop("_known"),
            EARLIER: seen.filter(before).select("reading_key", "seq", "arrival_ts"),
            MALFORMED: short_lines(lines),
        }, partition_by={READINGS: "created_day"})
    finally:
        firsts.unpersist()


def intake_job(spark: SparkSession, feed_path: str, store: str, checkpoint: str,
               trigger: Mapping | None = None,
               max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Store every distinct reading of the feed once, and malformed lines in
    a table of their own.

    ``max_files_per_trigger`` bounds what one batch takes of a backlog.  All
    tables of a batch appear together, so a stop at any moment loses and
    repeats nothing.  Run one intake per store.
    """
    feed = read_feed(spark, feed_path, max_files_per_trigger=max_files_per_trigger)
    return [each_batch(feed, checkpoint, trigger,
                        lambda lines, batch_id: store_batch(lines, batch_id, store))]


def stored_readings(spark: SparkSession, store: str, since: Column | None = None) -> DataFrame:
    """Every distinct reading, with the arrival of its first delivery.

    Files may land out of order, so an earlier delivery can follow a later
    one.  The reading is then not stored again; only its arrival is noted.
    With ``since`` only readings that first arrived then or later are returned,
    and files that hold none are skipped.
    """
    earlier = (read_committed(spark, store, EARLIER, EARLIER_SCHEMA).groupBy("reading_key")
               .agg(F.min(F.struct("arrival_ts", "seq")).alias("_first")))
    stored = read_committed(spark, store, READINGS, STORED_SCHEMA)
    if since is not None:
        # A reading first arrived when its stored delivery did, or before.
        stored = stored.filter(F.col("arrival_ts") >= since)
    rows = stored.join(earlier, "reading_key", "left").select(
        F.coalesce("_first.seq", "seq").alias("seq"),
        F.coalesce("_first.arrival_ts", "arrival_ts").alias("arrival_ts"), *READING_FIELDS)
    return rows if since is None else rows.filter(F.col("arrival_ts") >= since)


def malformed_lines(spark: SparkSession, store: str) -> DataFrame:
    """The feed lines too short to be a reading, with their field count."""
    return read_committed(spark, store, MALFORMED, MALFORMED_SCHEMA)


def merge_stored_readings(spark: SparkSession, store: str, **options) -> int:
    """Merge the intake's small files of readings, beside the running intake."""
    return merge_files(spark, store, READINGS, STORED_SCHEMA, "created_day", **options)


def append_readings_job(spark: SparkSession, feed_path: str, store: str, checkpoint: str,
                        trigger: Mapping | None = None,
                        max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Append every parsed line, repeats included, to a table whose small
    files :func:`merge_appended_readings` merges while this job runs."""
    def write(lines: DataFrame, batch_id: int) -> None:
        commit(spark, store, batch_step(lines, batch_id), {READINGS: parse_lines(lines, "drop")})

    feed = read_feed(spark, feed_path, max_files_per_trigger=max_files_per_trigger)
    return [each_batch(feed, checkpoint, trigger, write)]


def appended_readings(spark: SparkSession, store: str) -> DataFrame:
    """The rows that :func:`append_readings_job` has appended so far."""
    return read_committed(spark, store, READINGS, PARSED_SCHEMA)


def merge_appended_readings(spark: SparkSession, store: str, **options) -> int:
    """Merge small files of :func:`append_readings_job`; returns how many
    writes were merged."""
    return merge_files(spark, store, READINGS, PARSED_SCHEMA, **options)
