"""Streaming jobs over the reading feed.

Time is the arrival of a line (``arrival_ts``, ties broken by ``seq``).
The watermark follows the newest arrival among the readings a query keeps
(Spark evaluates the query's filters before it); windows are appended
once the watermark passes their end, and pattern-join state is dropped
once no later reading can still match it.  Every job takes its feed, sink and
checkpoint locations as arguments and returns the started queries;
checkpoints default to every 15 seconds.

Parse once at scale: :func:`stream_readings_job` appends parsed readings
to a columnar table; with ``from_readings=True`` the window and pattern
jobs stream from that table instead of the raw feed, so no line is split
more than once and each job reads only the columns it uses.

Every job hands further options to :func:`parsed_feed`: ``lateness`` (how
far out of order a line may land and still count), ``max_files_per_trigger``
(which works off a backlog in bounded micro-batches) and ``from_readings``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelscope.operators import alerts, counts, lines, locations, patterns, readings, windows
from parcelscope.schemas import READING_SCHEMA
from parcelscope.sources.documents import query_documents
from parcelscope.sources.feed import read_feed
from parcelscope.streaming.sinks import append_to, changelog_to

# How far out of arrival order a line may land (for example from parallel
# uploads) and still be counted; lines later than this may be dropped.
ARRIVAL_LATENESS = "1 minute"
# Allowed lateness of readings timed by their own creation time.
EVENT_TIME_LATENESS = "30 minutes"

GERMANY_QUERY = {"country": "GERMANY"}
# Ways each time bucket of a pattern join is split in a stream.  Within one
# micro-batch a shipment covers only a few buckets, and streams get no
# adaptive skew splitting, so a busy shipment is spread over this many more
# tasks (the first side's state is kept this many times).
STREAM_PATTERN_SALT = 4


def parsed_feed(spark: SparkSession, feed_path: str, on_error: str = "fail",
                lateness: str | None = ARRIVAL_LATENESS,
                max_files_per_trigger: int | None = None,
                from_readings: bool = False) -> DataFrame:
    """The feed as a stream of parsed readings, watermarked on arrival.

    With ``from_readings`` the path names a parsed-readings table written by
    :func:`stream_readings_job`, read through its commit log.
    """
    if from_readings:
        feed = spark.readStream.schema(READING_SCHEMA)
        if max_files_per_trigger:
            feed = feed.option("maxFilesPerTrigger", int(max_files_per_trigger))
        parsed = feed.parquet(feed_path)
        return parsed.withWatermark("arrival_ts", lateness) if lateness else parsed
    feed = read_feed(spark, feed_path, max_files_per_trigger=max_files_per_trigger)
    if lateness:
        feed = feed.withWatermark("arrival_ts", lateness)
    return lines.parse_lines(feed, on_error)


def top_speeds(parsed: DataFrame, on_error: str = "fail", time_col: str = "arrival_ts") -> DataFrame:
    """Top speed per shipment over 5 s windows sliding by 1 s."""
    speeds = readings.speed_or_zero(parsed, on_error, time_col=time_col)
    return windows.sliding_max_speed(speeds, time_col=time_col)


def drop_alert_stream(parsed: DataFrame, salt: int = STREAM_PATTERN_SALT) -> DataFrame:
    """Drop alerts from a parsed, watermarked stream."""
    return alerts.drop_alerts(patterns.drop_pattern(parsed, salt=salt))


def speed_summaries(parsed: DataFrame, on_error: str = "fail") -> DataFrame:
    """Per-shipment summaries over 10 s windows sliding by 5 s, keeping the
    window struct and adding its watermarked time ``window_time``."""
    agg = windows.speed_summary_windows(readings.numeric_readings(parsed, on_error))
    return agg.select("shipment_number", F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"),
                      F.window_time("window").alias("window_time"),
                      "last_altitude", "last_speed", "speed_sum", "n", "avg_speed")


SUMMARY_COLUMNS = ("shipment_number", "window_start", "window_end", "last_altitude",
                   "last_speed", "speed_sum", "n", "avg_speed")


def flight_warning_stream(summaries: DataFrame, per_shipment: bool = False,
                          salt: int = STREAM_PATTERN_SALT) -> DataFrame:
    """Flight warnings (and false alarms, across shipments) from the output
    of :func:`speed_summaries`, in the same query as the aggregation."""
    pairs = patterns.flight_pattern(summaries, per_shipment=per_shipment, time_col="window_time",
                                    salt=salt)
    if per_shipment:
        return alerts.per_shipment_warnings(pairs)
    return alerts.flight_warnings(pairs)


# --- jobs ------------------------------------------------------------------

def stream_lines_job(spark: SparkSession, feed_path: str, sink: str, checkpoint: str,
                     trigger: Mapping | None = None) -> list[StreamingQuery]:
    """Land the raw feed lines, unchanged, in an append table."""
    return [append_to(read_feed(spark, feed_path), sink, checkpoint, trigger)]


def stream_readings_job(spark: SparkSession, feed_path: str, sink: str, checkpoint: str,
                        on_error: str = "fail", trigger: Mapping | None = None, **feed) -> list[StreamingQuery]:
    """Append parsed readings to a table."""
    parsed = parsed_feed(spark, feed_path, on_error, lateness=None, **feed)
    return [append_to(parsed, sink, checkpoint, trigger)]


def top_speed_job(spark: SparkSession, feed_path: str, sink: str, checkpoint: str,
                  on_error: str = "fail", trigger: Mapping | None = None,
                  **feed) -> list[StreamingQuery]:
    """Append each shipment's top speed per window once the window closes."""
    parsed = parsed_feed(spark, feed_path, on_error, **feed)
    return [append_to(top_speeds(parsed, on_error), sink, checkpoint, trigger)]


def speed_and_drops_job(spark: SparkSession, feed_path: str, speed_sink: str, alert_sink: str,
                        checkpoint_root: str, on_error: str = "fail",
                        trigger: Mapping | None = None,
                        **feed) -> list[StreamingQuery]:
    """One parsed feed, two outputs: top speeds and drop alerts.

    Each output is its own query with its own checkpoint, so neither waits
    on the other's progress.
    """
    parsed = parsed_feed(spark, feed_path, on_error, **feed)
    return [
        append_to(top_speeds(parsed, on_error), speed_sink, f"{checkpoint_root}/top-speed", trigger),
        append_to(drop_alert_stream(parsed), alert_sink, f"{checkpoint_root}/drop-alerts", trigger),
    ]


def speed_summary_job(spark: SparkSession, feed_path: str, sink: str, checkpoint: str,
                      on_error: str = "fail", trigger: Mapping | None = None,
                      **feed) -> list[StreamingQuery]:
    """Append per-shipment window summaries once each window closes."""
    parsed = parsed_feed(spark, feed_path, on_error, **feed)
    summaries = speed_summaries(parsed, on_error)
    return [append_to(summaries.select(*SUMMARY_COLUMNS), sink, checkpoint, trigger)]


SUMMARY_SCHEMA = ("shipment_number string, window_start timestamp, window_end timestamp, "
                  "last_altitude double, last_speed double, speed_sum double, n bigint, "
                  "avg_speed double")


def flight_monitor_job(spark: SparkSession, feed_path: str, summary_sink: str,
                       warning_sink: str, checkpoint_root: str, on_error: str = "fail",
                       per_shipment: bool = False,
                       trigger: Mapping | None = None,
                       **feed) -> list[StreamingQuery]:
    """Window summaries to one sink, flight warnings to another.

    Two hops: the first query appends each closed window summary once; the
    second streams those summaries from the summary sink (through its
    commit log, so it sees each summary exactly once) and appends the
    warnings.  Each window is thus aggregated once, and either hop can be
    restarted on its own.  By default the pattern pairs windows across all
    shipments, labelling pairs of two shipments as false alarms;
    ``per_shipment`` keeps only real warnings and scales with the number of
    shipments.  Starting the first hop creates the sink's commit log, so the
    second can follow at once, also on a feed that never pauses; with an
    ``availableNow`` trigger the hops run one after the other.
    """
    parsed = parsed_feed(spark, feed_path, on_error, **feed)
    summaries = speed_summaries(parsed, on_error).select(*SUMMARY_COLUMNS)
    first = append_to(summaries, summary_sink, f"{checkpoint_root}/summaries", trigger)
    if (trigger or {}).get("availableNow"):
        first.awaitTermination()
        if first.exception() is not None:
            raise first.exception()
    closed = (spark.readStream.schema(SUMMARY_SCHEMA).parquet(summary_sink)
              .withWatermark("window_end", feed.get("lateness") or ARRIVAL_LATENESS))
    pairs = patterns.flight_pattern(closed, per_shipment=per_shipment, salt=STREAM_PATTERN_SALT)
    warnings = alerts.per_shipment_warnings(pairs) if per_shipment else alerts.flight_warnings(pairs)
    second = append_to(warnings, warning_sink, f"{checkpoint_root}/warnings", trigger)
    return [first, second]


def flight_warnings_per_shipment_job(spark: SparkSession, feed_path: str, summary_sink: str,
                                     sink: str, checkpoint_root: str, on_error: str = "fail",
                                     trigger: Mapping | None = None, **feed) -> list[StreamingQuery]:
    """Append real flight warnings found within each shipment (two hops, as
    :func:`flight_monitor_job`)."""
    return flight_monitor_job(spark, feed_path, summary_sink, sink, checkpoint_root, on_error,
                              per_shipment=True, trigger=trigger, **feed)


def event_time_top_speed_job(spark: SparkSession, feed_path: str, sink: str, checkpoint: str,
                             on_error: str = "fail", lateness: str = EVENT_TIME_LATENESS,
                             trigger: Mapping | None = None, **feed) -> list[StreamingQuery]:
    """Top speeds over windows of the readings' own creation time.

    Creation time is ``timestamp_created`` as whole epoch milliseconds;
    other text leaves the reading out.  Readings later than ``lateness``
    behind the newest creation time seen may be dropped; each window is
    appended once the watermark passes it, and state older than the
    watermark is released.
    """
    parsed = parsed_feed(spark, feed_path, on_error, lateness=None, **feed)
    millis = F.col("timestamp_created")
    # Years 1 to 9999; a timestamp cannot hold every 18-digit number.
    timed = (parsed.filter(millis.rlike(r"^-?[0-9]{1,18}$"))
             .filter(millis.try_cast("long").between(-62_135_596_800_000, 253_402_300_799_999))
             .withColumn("event_ts", F.timestamp_millis(millis.cast("long")))
             .withWatermark("event_ts", lateness))
    speeds = readings.speed_or_zero(timed, on_error, time_col="event_ts")
    return [append_to(windows.sliding_max_speed(speeds, time_col="event_ts"), sink, checkpoint,
                      trigger)]


def wall_clock_top_speed_job(spark: SparkSession, feed_path: str, sink: str, checkpoint: str,
                             on_error: str = "fail",
                             trigger: Mapping | None = None, **feed) -> list[StreamingQuery]:
    """Top speeds on the processing clock, as readings are processed.

    Every reading is timed by the clock of the micro-batch that processes
    it, so results depend on when lines are processed.  Windows are
    published in update mode to a changelog sink: the newest row per
    shipment and window is its top speed so far.
    """
    parsed = parsed_feed(spark, feed_path, on_error, lateness=None, **feed)
    clocked = (parsed.withColumn("arrival_ts", F.current_timestamp())
               .withWatermark("arrival_ts", "5 seconds"))
    return [changelog_to(top_speeds(clocked, on_error), sink, checkpoint, trigger)]


def type_counts_job(spark: SparkSession, feed_path: str, sink: str, checkpoint: str,
                    on_error: str = "fail", trigger: Mapping | None = None, **feed) -> list[StreamingQuery]:
    """Running readings per event type, as a changelog of updated counts."""
    parsed = parsed_feed(spark, feed_path, on_error, lateness=None, **feed)
    return [changelog_to(counts.event_type_counts(parsed), sink, checkpoint, trigger)]


def provider_profile_job(spark: SparkSession, feed_path: str, sink: str, checkpoint: str,
                         on_error: str = "fail", trigger: Mapping | None = None, **feed) -> list[StreamingQuery]:
    """Running readings per event type and how many of them lack a provider,
    from one pass over the feed."""
    parsed = parsed_feed(spark, feed_path, on_error, lateness=None, **feed)
    return [changelog_to(counts.provider_profile(parsed), sink, checkpoint, trigger)]


def missing_provider_count_job(spark: SparkSession, feed_path: str, sink: str, checkpoint: str,
                               on_error: str = "fail",
                               trigger: Mapping | None = None, **feed) -> list[StreamingQuery]:
    """Running count of readings whose provider holds a missing marker."""
    parsed = parsed_feed(spark, feed_path, on_error, lateness=None, **feed)
    return [changelog_to(counts.missing_provider_count(parsed), sink, checkpoint, trigger)]


def location_match_stream_job(spark: SparkSession, feed_path: str, documents_path: str,
                              sink: str, checkpoint: str, on_error: str = "fail",
                              fmt: str = "json",
                              trigger: Mapping | None = None, **feed) -> list[StreamingQuery]:
    """Match the live feed against German locations by coordinate cell.

    Locations are read once with the country query, validated, and
    checkpointed to the shared folder, so every micro-batch joins against
    the same small table without re-reading the collection.
    """
    docs = query_documents(spark, documents_path, GERMANY_QUERY, fmt=fmt)
    known = locations.extract_locations(docs, on_error).checkpoint(eager=True)
    parsed = parsed_feed(spark, feed_path, on_error, lateness=None, **feed)
    pairs = locations.cell_join(known, parsed, on_error)
    return [append_to(pairs, sink, checkpoint, trigger)]
