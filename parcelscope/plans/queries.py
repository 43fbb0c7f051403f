"""Named queries over a folder of Parquet tables.

Every function takes ``(spark, folder)``, where ``folder`` holds the
tables ``telemetry``, ``telemetry_lines``, ``shipment_orders`` and
``places``, and returns a DataFrame.  Queries that drop bad input use the
``drop`` option; the operators fail on bad input by default.  Queries
whose job writes a side table (quarantines, text exports) write it to a
fresh folder under the cluster's shared checkpoint folder and return the
table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.operators import (
    counts, lines, locations, nearest, orders, readings, routes, windows,
)
from parcelscope.session import new_work_folder
from parcelscope.sources.feed import read_table
from parcelscope.sources.textlines import read_text_lines, write_text_lines

DROP = "drop"


def _telemetry(spark, folder):
    return read_table(spark, folder, "telemetry")


def _places(spark, folder):
    return read_table(spark, folder, "places")


def _german_places(spark, folder):
    return _places(spark, folder).filter(F.col("country") == F.lit("GERMANY"))


def _write_table(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    path = new_work_folder(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# --- readings -----------------------------------------------------------

def arrival_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with its arrival time ``ts`` and arrival number."""
    return readings.arrival_time(_telemetry(spark, folder))


def missing_provider(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose provider holds a missing-value marker."""
    return readings.missing_provider(_telemetry(spark, folder))


def positioned_events(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that report a latitude."""
    return readings.positioned_events(_telemetry(spark, folder))


def complete_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with both speed and altitude present."""
    return readings.complete_readings(_telemetry(spark, folder))


def speed_or_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric speed per reading, missing speed as 0.0, bad text dropped."""
    return readings.speed_or_zero(_telemetry(spark, folder), DROP)


def numeric_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Complete readings with numeric speed and altitude, bad text dropped."""
    return readings.numeric_readings(_telemetry(spark, folder), DROP)


def events_of_type(spark: SparkSession, folder: str) -> DataFrame:
    """Orientation and acceleration readings labelled by kind."""
    return readings.events_of_type(_telemetry(spark, folder))


def truncate_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Positioned readings with coordinates cut to their five-character cell."""
    return locations.truncate_coordinates(_telemetry(spark, folder), DROP)


def reading_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with unusable speed, altitude or coordinates, written to
    their own table and read back."""
    return _write_table(spark, readings.reading_quarantine(_telemetry(spark, folder)),
                        "reading-quarantine")


def altitude_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``<shipment>: <altitude>`` per reading; the lines go to a text export."""
    rows = _telemetry(spark, folder).select(
        "seq", F.concat_ws(": ", "shipment_number", "altitude").alias("line"))
    write_text_lines(rows, new_work_folder(spark, "altitude-lines"), ["line"])
    return rows


def redelivered_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings received more than once, with copies and arrival span."""
    return readings.redelivered_readings(_telemetry(spark, folder))


def shipment_route_status(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and total weight in kilograms per route and status."""
    return orders.route_status(read_table(spark, folder, "shipment_orders"))


def current_order_status(spark: SparkSession, folder: str) -> DataFrame:
    """The newest status of every order id in the order export."""
    return orders.current_order_status(read_table(spark, folder, "shipment_orders"))


# --- counts --------------------------------------------------------------

def orders_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per exact status text, over the order table."""
    return counts.order_status_counts(read_table(spark, folder, "shipment_orders"))


def missing_provider_count(spark: SparkSession, folder: str) -> DataFrame:
    """One row: readings whose provider holds a missing-value marker."""
    return counts.missing_provider_count(_telemetry(spark, folder))


def event_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per exact event type text."""
    return counts.event_type_counts(_telemetry(spark, folder))


def missing_provider_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and readings lacking a provider, per event type."""
    return counts.provider_profile(_telemetry(spark, folder))


def most_frequent_event_type(spark: SparkSession, folder: str) -> DataFrame:
    """The event type (or tied types) occurring most often."""
    return counts.most_frequent(event_type_counts(spark, folder), "type", "n_events")


# --- feed lines ----------------------------------------------------------

def parse_events(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines split into the 23 reading fields, malformed lines dropped."""
    return lines.parse_lines(read_table(spark, folder, "telemetry_lines"), DROP)


def event_line_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines too short to be a reading, written to their own table."""
    return _write_table(spark, lines.short_lines(read_table(spark, folder, "telemetry_lines")),
                        "short-lines")


# --- locations -----------------------------------------------------------

def extract_locations(spark: SparkSession, folder: str) -> DataFrame:
    """The nine address fields of every complete location document."""
    return locations.extract_locations(_places(spark, folder), DROP)


def location_document_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Location documents lacking fields, written to their own table."""
    return _write_table(spark, locations.missing_location_fields(_places(spark, folder)),
                        "location-quarantine")


def location_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One printable line per complete location document."""
    return locations.location_lines(_places(spark, folder), DROP)


def text_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Complete German locations exported as text lines and read back."""
    rows = locations.location_lines(_german_places(spark, folder), DROP)
    path = new_work_folder(spark, "location-lines")
    write_text_lines(rows, path, ["line"])
    return read_text_lines(spark, path)


def location_cell_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every positioned reading paired with every location in its cell."""
    return locations.cell_join(_places(spark, folder), _telemetry(spark, folder), DROP)


def _german_pairs(spark, folder, event_extra=()):
    return locations.cell_join(_german_places(spark, folder), _telemetry(spark, folder), DROP,
                               event_extra=event_extra)


def location_match_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Positioned readings paired with German locations in their cell."""
    return _german_pairs(spark, folder)


def location_join_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """German location matches reduced to their four coordinates."""
    return locations.join_coordinates(_german_pairs(spark, folder))


def location_match_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first eleven positioned readings by arrival number, cut to cells."""
    return locations.first_readings(locations.truncate_coordinates(
        _telemetry(spark, folder), DROP), 11)


def location_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per German location: matching readings and distinct shipments."""
    return locations.match_counts(_german_pairs(spark, folder))


def location_shipments_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per location of any country: estimated distinct shipments seen."""
    pairs = locations.cell_join(_places(spark, folder), _telemetry(spark, folder), DROP)
    return locations.approx_shipments(pairs)


def shipments_at_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Per German location and shipment: readings, first and last arrival."""
    return locations.shipments_at_locations(
        _german_pairs(spark, folder, event_extra=("arrival_ts",)))


# --- windows -------------------------------------------------------------

def sliding_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading assigned to its 10 s windows sliding by 5 s."""
    return windows.assign_windows(_telemetry(spark, folder), "arrival_ts", *windows.SUMMARY_WINDOW)


def sliding_max_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Top speed per shipment over 5 s windows sliding by 1 s."""
    return windows.sliding_max_speed(readings.speed_or_zero(_telemetry(spark, folder), DROP))


def _summary(spark, folder):
    return windows.sliding_speed_summary(readings.numeric_readings(_telemetry(spark, folder), DROP))


def sliding_speed_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per shipment and 10 s window sliding by 5 s: last values, sum, count, mean."""
    return _summary(spark, folder)


def threshold_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Window summaries with high average speed or high last altitude."""
    return windows.threshold_windows(_summary(spark, folder))


# --- patterns and alerts ---------------------------------------------------


def _stored_summary(spark, folder):
    # Both sides of the pattern join read the summaries; storing them once in
    # the shared checkpoint folder spares a second scan of the readings.  Only
    # the windows either side can use, and the four columns it reads, are
    # stored.
    high = (windows.above("avg_speed", windows.SPEED_LIMIT)
            | windows.above("last_altitude", windows.ALTITUDE_LIMIT))
    return (_summary(spark, folder).filter(high)
            .select("shipment_number", "window_end", "avg_speed", "last_altitude")
            .checkpoint(eager=True))


# --- routes and places -------------------------------------------------------

def nearest_location(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest known location of every usable position."""
    return nearest.nearest_location(_telemetry(spark, folder), _places(spark, folder))


def shipment_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Each shipment's stops at German locations, in order."""
    return routes.shipment_stops(routes.positions(_telemetry(spark, folder), DROP),
                                 routes.places_by_cell(_german_places(spark, folder), DROP))


def order_tracking(spark: SparkSession, folder: str) -> DataFrame:
    """Where every order stands: status, last contact and last position."""
    return orders.order_tracking(read_table(spark, folder, "shipment_orders"),
                                 readings.first_deliveries(_telemetry(spark, folder)))


def shipment_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Each shipment's last known sensor values, minute by minute."""
    return routes.shipment_timeline(readings.first_deliveries(_telemetry(spark, folder)))


def shipment_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of shipments that were in one place at one time."""
    return routes.shipment_encounters(routes.positions(_telemetry(spark, folder), DROP))


def route_freight_work(spark: SparkSession, folder: str) -> DataFrame:
    """Tonne-kilometres per route, from order weights and distances travelled."""
    return orders.route_freight_work(
        read_table(spark, folder, "shipment_orders"),
        routes.travelled_km(readings.first_deliveries(_telemetry(spark, folder))))
