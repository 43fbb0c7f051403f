"""Where shipments were: stops along a route, and places of drop alerts.

Positions are the readings cut to coordinate cells, without re-delivered
copies.  Places are matched by cell, as everywhere in the library.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.text import MISSING, to_number
from parcelscope.operators.locations import (
    extract_locations, truncate_coordinates, truncate_locations,
)
from parcelscope.operators.nearest import distance_km, usable_positions
from parcelscope.operators.readings import first_deliveries
from parcelscope.operators.sequences import last_known, number_rows, number_runs
from parcelscope.operators.sizing import bounded_broadcast
from parcelscope.operators.windows import order_key
from parcelscope.schemas import READING_FIELDS

_CELL = ["latitude", "longitude"]
# What a timeline shows of each sensor, beside the position.
SENSORS = ("altitude", "speed", "temperature", "pressure", "relative_humidity", "brightness",
           "battery_percentage")
# Two shipments in one cell met if their readings lie at most this far apart.
MEETING_SECONDS = 60


def positions(readings: DataFrame, on_error: str = "fail") -> DataFrame:
    """Each reported position once: seq, ts, shipment_number and its cell.

    Stored in the checkpoint folder, because the steps that follow a shipment
    through time read the positions more than once.
    """
    fields = readings.select("seq", "arrival_ts", *READING_FIELDS)
    reported = fields.filter(F.col("latitude") != F.lit(MISSING))
    cells = truncate_coordinates(first_deliveries(reported), on_error,
                                 keep=("seq", "arrival_ts", "shipment_number"))
    return cells.withColumnRenamed("arrival_ts", "ts").checkpoint()


def places_by_cell(locations: DataFrame, on_error: str = "fail") -> DataFrame:
    """The known locations of each coordinate cell, by ascending doc_id."""
    cells = truncate_locations(extract_locations(locations, on_error), on_error)
    return cells.groupBy(*_CELL).agg(F.sort_array(F.collect_list("doc_id")).alias("doc_ids"))


def shipment_stops(positions: DataFrame, known: DataFrame) -> DataFrame:
    """Each shipment's stops at known locations, in order.

    A stop is an unbroken run of positions in one cell that holds a location
    (``known``, from :func:`places_by_cell`).  Output: shipment_number,
    stop_no, latitude, longitude, arrived, last_seen, n_readings, doc_ids.
    """
    runs = (number_runs(positions, "shipment_number", F.struct(*_CELL), "run")
            .groupBy("shipment_number", "run", *_CELL)
            .agg(F.min("ts").alias("ts"), F.max("ts").alias("last_seen"),
                 F.count(F.lit(1)).alias("n_readings")))
    known, _ = bounded_broadcast(known)
    stops = runs.join(known, _CELL).withColumnRenamed("run", "seq").checkpoint()
    return number_rows(stops, "shipment_number", "stop_no").select(
        "shipment_number", "stop_no", *_CELL, F.col("ts").alias("arrived"), "last_seen",
        "n_readings", "doc_ids")


def drop_alert_locations(pairs: DataFrame, positions: DataFrame, known: DataFrame) -> DataFrame:
    """Every drop pair with its shipment's last position and the locations there.

    The position is the last one up to the pair's second reading, however
    old; its columns are null where the shipment had reported none, and
    ``doc_ids`` is empty where no location is known.
    """
    position = F.struct(F.col("seq").alias("position_seq"), F.col("ts").alias("position_ts"), *_CELL)
    # Positions sort before a pair at the same reading, so they count for it.
    places = positions.select("shipment_number", "ts", (F.col("seq") * 2).alias("seq"),
                              position.alias("position"), F.lit(None).cast("long").alias("first_seq"))
    ends = pairs.select("shipment_number", F.col("second_ts").alias("ts"),
                        (F.col("second_seq") * 2 + 1).alias("seq"),
                        F.lit(None).cast(places.schema["position"].dataType).alias("position"), "first_seq")
    known, _ = bounded_broadcast(known)
    return (last_known(places.unionByName(ends), "shipment_number", "position")
            .filter("first_seq IS NOT NULL")
            .select("first_seq", F.expr("seq div 2").alias("second_seq"),
                    "shipment_number", "position.*")
            .join(known, _CELL, "left")
            .select("first_seq", "second_seq", "shipment_number", "position_seq", "position_ts", *_CELL,
                    F.coalesce("doc_ids", F.array().cast("array<string>")).alias("doc_ids")))


def _finite(column: str) -> Column:
    number = to_number(column)
    # NaN compares as larger than infinity.
    return F.when(F.abs(number) < float("inf"), number)


def shipment_timeline(readings: DataFrame) -> DataFrame:
    """Each shipment's last known sensor values for every minute with a reading.

    ``readings`` come without re-delivered copies.  They are first reduced to
    one row per shipment and minute, then missing values are taken from the
    minutes before.  Output: shipment_number, minute, n_readings, latitude,
    longitude and the :data:`SENSORS`; null until a value was reported.
    """
    numbers = readings.select(
        "shipment_number", F.date_trunc("minute", "arrival_ts").alias("ts"),
        order_key("arrival_ts", "seq").alias("_order"),
        *[_finite(c).alias(c) for c in (*_CELL, *SENSORS)])
    placed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()

    def last(column: str, known: Column) -> Column:
        return F.max_by(column, F.when(known, F.col("_order"))).alias(column)

    minutes = (numbers.groupBy("shipment_number", "ts")
               .agg(F.count(F.lit(1)).alias("n_readings"), *[last(c, placed) for c in _CELL],
                    *[last(c, F.col(c).isNotNull()) for c in SENSORS])
               .withColumn("seq", F.lit(0)).checkpoint())
    return last_known(minutes, "shipment_number", *_CELL, *SENSORS, width="1 day").select(
        "shipment_number", F.col("ts").alias("minute"), "n_readings", *_CELL, *SENSORS)


def travelled_km(readings: DataFrame) -> DataFrame:
    """Per shipment: its usable positions and the distance between successive
    ones.  ``readings`` come without re-delivered copies."""
    here = usable_positions(readings).select(
        "shipment_number", F.col("arrival_ts").alias("ts"), "seq", "lat", "lon",
        F.struct("lat", "lon").alias("before")).checkpoint()
    step = distance_km(F.col("before.lat"), F.col("before.lon"), F.col("lat"), F.col("lon"))
    return (last_known(here, "shipment_number", "before", earlier=True)
            .groupBy("shipment_number")
            .agg(F.count(F.lit(1)).alias("n_positions"), F.coalesce(F.sum(step), F.lit(0.0)).alias("km")))


def shipment_encounters(positions: DataFrame, seconds: int = MEETING_SECONDS) -> DataFrame:
    """Pairs of shipments that were in one cell at most ``seconds`` apart, with
    the number of such cells and when they first met.

    Readings are first reduced to the first and last of each shipment in each
    cell and span of ``seconds``.  Within a span any two shipments met; across
    two neighbouring spans the last reading of the earlier one and the first
    of the later one decide.
    """
    us = F.unix_micros("ts")
    spans = (positions.groupBy(*_CELL, F.floor(us / (seconds * 1_000_000)).alias("span"), "shipment_number")
             .agg(F.min(us).alias("first"), F.max(us).alias("last")).checkpoint())
    a = spans.select(*_CELL, "span", F.col("shipment_number").alias("a"), F.col("first").alias("a_first"),
                     F.col("last").alias("a_last"))
    b = spans.select(*_CELL, F.explode(F.array("span", F.col("span") - 1)).alias("span"),
                     F.col("span").alias("own_span"), F.col("shipment_number").alias("b"),
                     F.col("first").alias("b_first"))
    together = F.col("span") == F.col("own_span")
    met = (a.join(b, [*_CELL, "span"])
           .filter(F.when(together, F.col("a") < F.col("b")).otherwise(
               (F.col("a") != F.col("b")) & (F.col("b_first") - F.col("a_last") <= seconds * 1_000_000)))
           .select(*_CELL, F.least("a", "b").alias("shipment_a"), F.greatest("a", "b").alias("shipment_b"),
                   F.greatest("a_first", "b_first").alias("met")))
    return (met.groupBy("shipment_a", "shipment_b", *_CELL).agg(F.min("met").alias("met"))
            .groupBy("shipment_a", "shipment_b")
            .agg(F.count(F.lit(1)).alias("n_cells"), F.timestamp_micros(F.min("met")).alias("first_met")))
