"""Counting orders and readings.

Counts group on exact text: case, quotes and spaces matter, and the
missing marker is an ordinary value.  Spark aggregates partially on the
map side before the shuffle, so a hot status or type costs one row per
task, not one row per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.text import is_missing_marker


def count_by(df: DataFrame, key: str, count_name: str) -> DataFrame:
    """Rows per distinct value of ``key``."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Orders per status text; repeated rows each count."""
    return count_by(orders, "status", "n_orders")


def event_type_counts(readings: DataFrame) -> DataFrame:
    """Readings per event type text; re-delivered readings each count."""
    return count_by(readings, "type", "n_events")


def missing_provider_count(readings: DataFrame) -> DataFrame:
    """One row: readings whose provider is exactly ``\\N`` or ``""``."""
    return readings.agg(F.count_if(is_missing_marker("provider")).alias("n_missing"))


def provider_profile(readings: DataFrame) -> DataFrame:
    """Per event type text: readings, and readings whose provider is exactly
    ``\\N`` or ``""``.  Summing the second column gives
    :func:`missing_provider_count`, so one pass serves both reports."""
    return readings.groupBy("type").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(is_missing_marker("provider")).alias("n_missing_provider"))


def most_frequent(counts: DataFrame, key: str, count_col: str) -> DataFrame:
    """The key or keys with the largest count; ties all appear.

    The maximum is a one-row aggregate, so the join against it is a
    broadcast of a single row -- no global sort and no single-task window.
    """
    top = counts.agg(F.max(count_col).alias("_top"))
    return (counts.join(F.broadcast(top), F.col(count_col) == F.col("_top"), "inner")
            .select(key, count_col))
