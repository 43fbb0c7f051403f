"""Order exports: the current state of each order.

Exports repeat an order id when its status changes, with a later
``timestamp_created``; some rows are exact repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.text import MISSING, to_number
from parcelscope.operators.windows import order_key

# Kilograms per unit of the order export's weight units (unit text as written).
KG_PER_UNIT = {"kg": 1.0, "KG": 1.0, "g": 0.001, "lb": 0.45359237}


def current_order_status(orders: DataFrame) -> DataFrame:
    """The newest row per order id, with how many rows the id has.

    Newest means the largest ``timestamp_created`` text (``YYYY-MM-DD
    HH:MM:SS`` sorts in time order); a missing or empty time counts as
    oldest; ties go to the larger status, then the larger shipment text.
    One group per order id, partially aggregated before the shuffle.
    """
    created = F.col("timestamp_created")
    known = (created != F.lit(MISSING)) & (created != F.lit(""))
    newest = F.struct(known.alias("known"), F.when(known, created).alias("created"),
                      F.col("status").alias("status"), F.col("shipment_number").alias("ship"))
    row = F.struct("shipment_number", "status", "timestamp_created")
    return (orders.groupBy("id")
            .agg(F.max_by(row, newest).alias("_row"), F.count(F.lit(1)).alias("n_rows"))
            .select("id", "_row.shipment_number", "_row.status", "_row.timestamp_created",
                    "n_rows"))


def order_tracking(orders: DataFrame, readings: DataFrame) -> DataFrame:
    """Every order's newest status with its shipment's last contact and last
    reported position.

    ``readings`` come without re-delivered copies.  Orders whose shipment
    never reported keep nulls.  Readings are reduced to one row per shipment,
    partially before the shuffle, so a busy shipment stays cheap.
    """
    positioned = (F.col("latitude") != F.lit(MISSING)) & (F.col("longitude") != F.lit(MISSING))
    arrival = order_key("arrival_ts", "seq")
    place = F.struct(F.col("arrival_ts").alias("position_ts"), "latitude", "longitude")
    seen = readings.groupBy("shipment_number").agg(
        F.max("arrival_ts").alias("last_contact"),
        F.max_by(place, F.when(positioned, arrival)).alias("_place"))
    return (current_order_status(orders).join(seen, "shipment_number", "left")
            .select("id", "shipment_number", "status", "last_contact", "_place.*"))


def route_freight_work(orders: DataFrame, travelled: DataFrame) -> DataFrame:
    """Tonne-kilometres per route, from the newest row of every order.

    ``travelled`` has shipment_number, n_positions and km.  An order counts as
    measured if its weight is known and its shipment reported at least two
    positions.  Orders that share a shipment each count its full distance.
    """
    created = F.when(F.col("timestamp_created") == MISSING, "").otherwise(F.col("timestamp_created"))
    newest = F.max(F.struct(created.alias("created"), "status", "shipment_number", "route_id",
                            "weight_value", "weight_unit")).alias("row")
    value, unit = to_number("weight_value"), F.lower(F.trim(F.regexp_replace("weight_unit", "\\s", " ")))
    kg = F.when((value >= 0) & (value < float("inf")), value) * F.element_at(
        F.create_map(*[F.lit(x) for pair in KG_PER_UNIT.items() for x in pair]), unit)
    work = F.when(F.col("n_positions") >= 2, kg / 1000 * F.col("km"))
    return (orders.groupBy("id").agg(newest).select("row.*").join(travelled, "shipment_number", "left")
            .groupBy("route_id")
            .agg(F.count(F.lit(1)).alias("n_orders"), F.count(work).alias("n_measured"),
                 F.coalesce(F.sum(work), F.lit(0.0)).alias("tonne_km")))


def weight_kg(orders: DataFrame) -> F.Column:
    """An order's weight in kilograms, or null when value or unit is unusable."""
    factor = None
    for unit, kg in KG_PER_UNIT.items():
        hit = F.col("weight_unit") == F.lit(unit)
        factor = F.when(hit, F.lit(kg)) if factor is None else factor.when(hit, F.lit(kg))
    value = to_number("weight_value")
    # NaN compares as larger than infinity.
    return F.when(F.abs(value) < float("inf"), value) * factor


def route_status(orders: DataFrame) -> DataFrame:
    """Per route and status text: orders, total weight in kg, and orders whose
    weight could not be converted (missing or unknown unit, bad number).

    Partially aggregated before the shuffle, so a busy route costs one row
    per task.
    """
    kg = weight_kg(orders)
    return (orders.groupBy("route_id", "status")
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.coalesce(F.sum(kg), F.lit(0.0)).alias("weight_kg"),
                 F.count_if(kg.isNull()).alias("n_without_weight")))
