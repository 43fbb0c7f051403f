"""Correcting published top speeds and drop alerts after lines landed late.

A late line can only touch the speed windows around its own arrival and the
drop pairs it is part of.  So nothing is computed anew: a window's top speed
becomes the larger of the published one and that of the late readings, and
drop pairs are searched only between late readings and the readings near
them.  Published tables are left as they are; corrections, missing alerts and
the late readings are added beside them, all in one step.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.operators import alerts, lines, patterns, readings, windows
from parcelscope.sources.commits import commit, read_committed

SPEEDS = "shipment_number string, window_start timestamp, window_end timestamp, max_speed double"
CORRECTIONS = f"{SPEEDS}, published_max_speed double, repair string"
ALERTS = "first_seq long, second_seq long, shipment_number string, message string"
# What windows and pairs need of a reading.
READINGS = "seq long, arrival_ts timestamp, shipment_number string, type string, speed string"
_READING = ("seq", "arrival_ts", "shipment_number", "type", "speed")
_WINDOW = ["shipment_number", "window_start"]


@dataclass(frozen=True)
class Published:
    """Where the published tables lie, and the store that repairs add to.

    ``speeds``, ``alerts`` and ``readings`` are Parquet tables, such as the
    sinks of the streaming jobs; ``readings`` holds every reading that landed
    in time.
    """
    speeds: str
    alerts: str
    readings: str
    repairs: str


def publish(spark: SparkSession, feed: DataFrame, tables: Published, on_error: str = "fail") -> None:
    """Publish top speeds and drop alerts of the feed lines landed so far."""
    lines.parse_lines(feed, on_error).select(*_READING).write.parquet(tables.readings)
    landed = spark.read.schema(READINGS).parquet(tables.readings)
    speeds = readings.speed_or_zero(landed, on_error)
    windows.sliding_max_speed(speeds).write.parquet(tables.speeds)
    alerts.drop_alerts(patterns.drop_pattern(landed)).write.parquet(tables.alerts)


def _latest_corrections(spark: SparkSession, tables: Published) -> DataFrame:
    # More readings can only raise a top speed, so the largest is the newest.
    return (read_committed(spark, tables.repairs, "speeds", CORRECTIONS)
            .groupBy(*_WINDOW, "window_end").agg(F.max("max_speed").alias("max_speed")))


def current_speeds(spark: SparkSession, tables: Published) -> DataFrame:
    """The published top speeds with all corrections, one row per window."""
    corrected = _latest_corrections(spark, tables)
    return (spark.read.schema(SPEEDS).parquet(tables.speeds).join(corrected, _WINDOW, "left_anti")
            .select(*corrected.columns).unionByName(corrected))


def current_alerts(spark: SparkSession, tables: Published) -> DataFrame:
    """The published drop alerts and those that repairs added."""
    return spark.read.schema(ALERTS).parquet(tables.alerts).unionByName(
        read_committed(spark, tables.repairs, "alerts", ALERTS))


def current_readings(spark: SparkSession, tables: Published) -> DataFrame:
    """The readings that landed in time and the late ones repaired so far."""
    return spark.read.schema(READINGS).parquet(tables.readings).unionByName(
        read_committed(spark, tables.repairs, "readings", READINGS))


def _between(column: str, first_us: int, last_us: int) -> F.Column:
    return F.col(column).between(F.timestamp_micros(F.lit(first_us)), F.timestamp_micros(F.lit(last_us)))


def repair(spark: SparkSession, late_feed: DataFrame, tables: Published,
           on_error: str = "fail") -> DataFrame:
    """Bring speeds and alerts to what they were if the late lines had landed
    in time; returns the speed windows that this added or changed.

    Lines whose arrival number has landed before are left alone, so a second
    repair with the same lines changes nothing.  Of the published tables only
    the span of time that the late lines cover is read.  Run one repair at a
    time.
    """
    parsed = lines.parse_lines(late_feed, on_error).select(*_READING).checkpoint()
    span = parsed.agg(F.unix_micros(F.min("arrival_ts")), F.unix_micros(F.max("arrival_ts"))).first()
    name = f"repair-{uuid.uuid4().hex}"
    if span[0] is not None:
        # Wide enough for a sliding window and for the drop pattern's limit.
        near = (span[0] - 10_000_000, span[1] + 10_000_000)
        landed = current_readings(spark, tables).filter(_between("arrival_ts", *near))
        late = parsed.join(landed.select("seq"), "seq", "left_anti").checkpoint()
        if not late.isEmpty():
            _repair_around(spark, late, landed, near, tables, on_error, name)
    return (read_committed(spark, tables.repairs, "speeds", CORRECTIONS)
            .filter(F.col("repair") == name)
            .select(*_WINDOW, "window_end", "published_max_speed", "max_speed"))


def _repair_around(spark: SparkSession, late: DataFrame, landed: DataFrame, near: tuple[int, int],
                   tables: Published, on_error: str, name: str) -> None:
    published = (current_speeds(spark, tables).filter(_between("window_start", *near))
                 .select(*_WINDOW, F.col("max_speed").alias("published_max_speed")))
    raised = (windows.sliding_max_speed(readings.speed_or_zero(late, on_error))
              .join(published, _WINDOW, "left")
              .withColumn("max_speed", F.greatest("max_speed", "published_max_speed"))
              .filter(~F.col("max_speed").eqNullSafe(F.col("published_max_speed")))
              .select(*_WINDOW, "window_end", "max_speed", "published_max_speed",
                      F.lit(name).alias("repair")))
    pairs = (patterns.drop_pattern(late, followers=landed.unionByName(late))
             .unionByName(patterns.drop_pattern(landed, followers=late)))
    commit(spark, tables.repairs, name, {"speeds": raised, "alerts": alerts.drop_alerts(pairs),
                                         "readings": late})
