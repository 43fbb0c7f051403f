"""Sliding time windows per shipment.

Windows are half-open ``[start, start + size)`` with starts at whole
multiples of the slide since the Unix epoch, so a reading lies in
``size / slide`` windows.  Empty windows give no row.  The same functions
run on batch tables and on watermarked streams.

Aggregation is keyed by shipment *and* window, and Spark combines
partially on the map side: a shipment that sends a third of all readings
still spreads over as many groups as it has windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sliding window used by the top-speed job: 5 s long, a new one every second.
TOP_SPEED_WINDOW = ("5 seconds", "1 second")
# Sliding window used by the speed and altitude summary: 10 s, sliding by 5 s.
SUMMARY_WINDOW = ("10 seconds", "5 seconds")
# Limits of the flight job: average speed above 30, last altitude above 400.
SPEED_LIMIT = 30.0
ALTITUDE_LIMIT = 400.0

_ORDER_SHIFT = "100000000000000000000"  # 10**20, wider than any bigint range


def order_key(ts, seq) -> Column:
    """A single sortable value for the arrival order ``(ts, seq)``.

    Packing both into one ``decimal(38,0)`` lets ``max_by`` pick the last
    reading with a fixed-width aggregation buffer.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    seq = F.col(seq) if isinstance(seq, str) else seq
    dec = "decimal(38,0)"
    return F.unix_micros(ts).cast(dec) * F.lit(_ORDER_SHIFT).cast(dec) + seq.cast(dec)


def assign_windows(df: DataFrame, time_col: str, size: str, slide: str,
                   keep=("seq", "shipment_number")) -> DataFrame:
    """One row per row of ``df`` and sliding window that contains its time."""
    w = F.window(time_col, size, slide)
    return (df.select(*keep, w.alias("window"))
            .select(*keep, F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end")))


def sliding_max_speed(speeds: DataFrame, time_col: str = "arrival_ts",
                      size: str = TOP_SPEED_WINDOW[0], slide: str = TOP_SPEED_WINDOW[1],
                      key: str = "shipment_number") -> DataFrame:
    """Top speed per shipment and sliding window; NaN ranks above numbers."""
    agg = (speeds.groupBy(key, F.window(time_col, size, slide).alias("window"))
           .agg(F.max("speed").alias("max_speed")))
    return agg.select(key, F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "max_speed")


def speed_summary_windows(readings: DataFrame, time_col: str = "arrival_ts",
                          order_col: str = "seq", size: str = SUMMARY_WINDOW[0],
                          slide: str = SUMMARY_WINDOW[1], key: str = "shipment_number") -> DataFrame:
    """The summary aggregate, keeping Spark's ``window`` struct.

    Streams chain further stateful steps on this output, which needs the
    window column itself (it carries the watermark).
    """
    last = order_key(time_col, order_col)
    return (readings.groupBy(key, F.window(time_col, size, slide).alias("window"))
            .agg(F.max_by("altitude", last).alias("last_altitude"),
                 F.max_by("speed", last).alias("last_speed"),
                 F.sum("speed").alias("speed_sum"),
                 F.count(F.lit(1)).alias("n"))
            .withColumn("avg_speed", F.col("speed_sum") / F.col("n")))


def sliding_speed_summary(readings: DataFrame, time_col: str = "arrival_ts",
                          order_col: str = "seq", size: str = SUMMARY_WINDOW[0],
                          slide: str = SUMMARY_WINDOW[1], key: str = "shipment_number") -> DataFrame:
    """Per shipment and window: last altitude and speed, sum, count, average.

    'Last' follows the arrival order ``(time, seq)``.  NaN in a speed makes
    the sum and the average NaN.
    """
    agg = speed_summary_windows(readings, time_col, order_col, size, slide, key)
    return agg.select(key, F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"),
                      "last_altitude", "last_speed", "speed_sum", "n", "avg_speed")


def above(c, limit: float) -> Column:
    """Strictly above ``limit``; NaN is never above (Spark ranks NaN highest)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce((c > F.lit(limit)) & ~F.isnan(c), F.lit(False))


def threshold_windows(summary: DataFrame, speed_limit: float = SPEED_LIMIT,
                      altitude_limit: float = ALTITUDE_LIMIT) -> DataFrame:
    """Summaries with a high average speed or a high last altitude, flagged."""
    flagged = summary.select("shipment_number", "window_start", "window_end",
                             "avg_speed", "last_altitude",
                             above("avg_speed", speed_limit).alias("speed_high"),
                             above("last_altitude", altitude_limit).alias("altitude_high"))
    return flagged.filter(F.col("speed_high") | F.col("altitude_high"))
