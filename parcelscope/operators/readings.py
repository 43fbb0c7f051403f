"""Cleaning sensor readings: missing markers, numbers, event kinds.

Each function takes a DataFrame of readings (the 23 text fields plus
``seq`` and ``arrival_ts``) and returns a narrower one.  All of them are
single-stage projections and filters, so Spark fuses them into the scan
and pushes the filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.cells import has_cell
from parcelscope.functions.text import (
    MISSING, contains_missing, enforce, is_missing_marker, is_number, to_number,
)

ORIENTATION_EVENT = "ORIENTATION_SENSOR_EVENT"
ACCELERATION_EVENT = "ACCELERATION_SENSOR_EVENT"


def arrival_time(readings: DataFrame, time_col: str = "arrival_ts") -> DataFrame:
    """Time and order each reading by its arrival: ``ts`` and ``seq``.

    Readings are timed by the clock at arrival, here the recorded arrival
    time; ties are broken by the arrival number.  This order decides every
    'last', 'before' and 'after' in the window and pattern jobs.
    """
    return readings.select("seq", F.col(time_col).alias("ts"), "shipment_number")


def missing_provider(readings: DataFrame) -> DataFrame:
    """Readings whose provider is exactly ``\\N`` or exactly ``""``."""
    return readings.filter(is_missing_marker("provider")).select("seq", "type", "provider")


def positioned_events(readings: DataFrame) -> DataFrame:
    """Readings that report a latitude (longitude is not tested)."""
    return (readings.filter(F.col("latitude") != F.lit(MISSING))
            .select("seq", "latitude", "longitude", "shipment_number"))


def complete_readings(readings: DataFrame) -> DataFrame:
    """Readings where neither speed nor altitude contains ``\\N``."""
    return (readings
            .filter(~contains_missing("speed") & ~contains_missing("altitude"))
            .select("seq", "arrival_ts", "shipment_number", "type", "speed", "altitude"))


def speed_or_zero(readings: DataFrame, on_error: str = "fail",
                  time_col: str = "arrival_ts") -> DataFrame:
    """Each reading's speed as a double, a missing speed counting as 0.0.

    Speed text that is neither missing nor a number is bad input.  The
    reading's time column (``time_col``) is carried along.
    """
    missing = contains_missing("speed")
    checked = enforce(readings, missing | is_number("speed"), on_error,
                      "speed", F.col("speed"))
    speed = F.when(missing, F.lit(0.0)).otherwise(to_number("speed"))
    return checked.select("seq", time_col, "shipment_number", speed.alias("speed"))


def numeric_readings(readings: DataFrame, on_error: str = "fail") -> DataFrame:
    """Complete readings with speed and altitude converted to doubles."""
    complete = complete_readings(readings)
    ok = is_number("speed") & is_number("altitude")
    checked = enforce(complete, ok, on_error, "speed or altitude",
                      F.concat_ws(" / ", "speed", "altitude"))
    return checked.select("seq", "arrival_ts", "shipment_number",
                          to_number("speed").alias("speed"),
                          to_number("altitude").alias("altitude"))


def events_of_type(readings: DataFrame, kinds=None) -> DataFrame:
    """Orientation and acceleration readings, labelled by ``kind``.

    ``kinds`` maps a label to a case-sensitive substring of the type; a
    reading matching several labels gives one row per label.
    """
    kinds = kinds or {"orientation": ORIENTATION_EVENT, "acceleration": ACCELERATION_EVENT}
    any_kind = None
    labels = []
    for label, needle in kinds.items():
        hit = F.col("type").contains(needle)
        any_kind = hit if any_kind is None else (any_kind | hit)
        labels.append(F.when(hit, F.lit(label)))
    return (readings.filter(any_kind)
            .select("seq", "arrival_ts", "shipment_number", "type",
                    F.explode(F.array_compact(F.array(*labels))).alias("kind")))


def reading_quarantine(readings: DataFrame) -> DataFrame:
    """Readings the window and match jobs cannot use, one row per problem.

    Problems: ``speed`` or ``altitude`` text that is neither missing nor a
    number; ``latitude`` or ``longitude`` too short for a coordinate cell on
    a reading that reports a latitude.
    """
    positioned = F.col("latitude") != F.lit(MISSING)
    checks = [
        ("speed", ~contains_missing("speed") & ~is_number("speed"), "speed"),
        ("altitude", ~contains_missing("altitude") & ~is_number("altitude"), "altitude"),
        ("latitude", positioned & ~has_cell("latitude"), "latitude"),
        ("longitude", positioned & ~has_cell("longitude"), "longitude"),
    ]
    problems = F.array_compact(F.array(*[
        F.when(bad, F.struct(F.lit(name).alias("problem"), F.col(field).alias("value")))
        for name, bad, field in checks
    ]))
    any_bad = None
    for _, bad, _ in checks:
        any_bad = bad if any_bad is None else (any_bad | bad)
    return (readings.filter(any_bad)
            .select("seq", F.explode(problems).alias("p"))
            .select("seq", "p.problem", "p.value"))


def _redelivery_candidates(readings_df: DataFrame):
    """Readings keyed by (id, two hashes of the 23 fields), and the keys that
    occur more than once.

    Only the narrow keys are shuffled to find repeats; a hash collision can
    only add a candidate, never hide a repeat.  The candidate keys are
    stored in the checkpoint folder, so the pass over every reading runs
    once for both the size check and the join; they are broadcast if the
    check allows it, else joined by a shuffle.
    """
    from parcelscope.operators.sizing import bounded_broadcast
    from parcelscope.schemas import READING_FIELDS

    keyed = readings_df.withColumns({"_h1": F.xxhash64(*READING_FIELDS),
                                     "_h2": F.hash(*READING_FIELDS)})
    candidates = (keyed.groupBy("id", "_h1", "_h2").agg(F.count(F.lit(1)).alias("_n"))
                  .filter(F.col("_n") > 1).select("id", "_h1", "_h2").checkpoint())
    candidates, _ = bounded_broadcast(candidates)
    return keyed, candidates


def redelivered_readings(readings_df: DataFrame) -> DataFrame:
    """Readings received more than once: same id and same 23 fields.

    One row per repeated reading with its copies, the first arrival number
    and the first and last arrival time.

    Two phases keep the shuffle narrow: readings are first counted per
    (id, two hashes of the whole record), which moves only those keys;
    then only readings whose key occurs more than once -- a small share --
    are grouped by their exact fields, so the result is exact.
    """
    from parcelscope.schemas import READING_FIELDS

    keyed, candidates = _redelivery_candidates(
        readings_df.select("seq", "arrival_ts", *READING_FIELDS))
    suspects = keyed.join(candidates, ["id", "_h1", "_h2"], "left_semi")
    return (suspects.groupBy(*READING_FIELDS)
            .agg(F.count(F.lit(1)).alias("n_copies"), F.min("seq").alias("first_seq"),
                 F.min("arrival_ts").alias("first_arrival_ts"),
                 F.max("arrival_ts").alias("last_arrival_ts"))
            .filter(F.col("n_copies") > 1)
            .select("id", "type", "shipment_number", "n_copies", "first_seq",
                    "first_arrival_ts", "last_arrival_ts"))


def later_copies(readings_df: DataFrame) -> DataFrame:
    """Arrival numbers (``seq``) of re-delivered copies.

    Of the readings that share an id and all 23 fields, every one but the
    first to arrive (ties broken by arrival number) is a later copy.  Only
    candidates of the narrow (id, hashes) pass are grouped by their exact
    fields, and the first copy is taken with a minimum, which combines per
    partition, so a reading delivered very many times still spreads over
    the tasks that read it.  The candidates -- a small share of the
    readings -- are stored once in the checkpoint folder, because both the
    grouping and the final anti-join read them.  ``seq`` must identify a
    reading.
    """
    from parcelscope.schemas import READING_FIELDS

    keyed, candidates = _redelivery_candidates(
        readings_df.select("seq", "arrival_ts", *READING_FIELDS))
    suspects = (keyed.join(candidates, ["id", "_h1", "_h2"], "left_semi")
                .select("seq", "arrival_ts", *READING_FIELDS).checkpoint())
    firsts = (suspects.groupBy(*READING_FIELDS)
              .agg(F.min(F.struct("arrival_ts", "seq")).alias("_first"))
              .select(F.col("_first.seq").alias("seq")))
    return suspects.select("seq").join(firsts, "seq", "left_anti")


def first_deliveries(readings_df: DataFrame) -> DataFrame:
    """The readings without their re-delivered copies, with the input's
    columns.  The copies are stored once in the checkpoint folder, then
    broadcast after a size check, else shuffled."""
    from parcelscope.operators.sizing import bounded_broadcast

    copies, _ = bounded_broadcast(later_copies(readings_df).checkpoint())
    return readings_df.join(copies, "seq", "left_anti").select(*readings_df.columns)
