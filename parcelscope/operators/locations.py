"""Known locations and matching reported positions to them.

A position matches a location when both share a coordinate cell: the
first five characters of latitude and of longitude.  Locations are
reference data (tens of thousands of documents) while readings grow with
traffic, so the match broadcasts the location side when -- and only when
-- a measured size check shows it is small; otherwise it falls back to a
shuffle join whose hot cells adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.cells import CELL_WIDTH, cell, has_cell
from parcelscope.functions.text import MISSING, enforce
from parcelscope.operators.sizing import bounded_broadcast
from parcelscope.schemas import LOCATION_FIELDS

# Copies of the location side when a stream must shuffle-join: the busiest
# cell is split across this many tasks (batch joins rely on adaptive
# skew-join splitting instead).
STREAM_JOIN_SALT = 16


def _all_present(fields=LOCATION_FIELDS) -> Column:
    ok = None
    for f in fields:
        c = F.col(f).isNotNull()
        ok = c if ok is None else (ok & c)
    return ok


def location_line(fields=LOCATION_FIELDS) -> Column:
    """The nine address fields joined by single spaces, in print order."""
    return F.concat_ws(" ", *[F.col(f) for f in fields])


def extract_locations(docs: DataFrame, on_error: str = "fail") -> DataFrame:
    """``doc_id`` and the nine address fields of every complete document.

    A document lacking any field is bad input (fail by default, or drop).
    """
    checked = enforce(docs, _all_present(), on_error, "location document (missing field)",
                      F.col("doc_id"))
    return checked.select("doc_id", *LOCATION_FIELDS)


def missing_location_fields(docs: DataFrame) -> DataFrame:
    """Documents lacking required fields, with the absent field names in order.

    With :func:`extract_locations` under ``on_error="drop"`` every document
    lands in exactly one of the two outputs.
    """
    missing = F.array_compact(F.array(*[
        F.when(F.col(f).isNull(), F.lit(f)) for f in LOCATION_FIELDS
    ]))
    return docs.filter(~_all_present()).select("doc_id", missing.alias("missing"))


def location_lines(docs: DataFrame, on_error: str = "fail") -> DataFrame:
    """``doc_id`` and the printable line of each complete document."""
    return extract_locations(docs, on_error).select("doc_id", location_line().alias("line"))


def with_line(locations: DataFrame) -> DataFrame:
    """Add the printable ``line`` column to complete location rows."""
    return locations.withColumn("line", location_line())


def truncate_coordinates(readings: DataFrame, on_error: str = "fail",
                         width: int = CELL_WIDTH, keep=("seq", "shipment_number")) -> DataFrame:
    """Positioned readings with latitude and longitude cut to their cell.

    Readings with latitude ``\\N`` are skipped; a coordinate shorter than the
    cell width is bad input (fail by default, or drop).
    """
    positioned = readings.filter(F.col("latitude") != F.lit(MISSING))
    ok = has_cell("latitude", width) & has_cell("longitude", width)
    checked = enforce(positioned, ok, on_error, "coordinates",
                      F.concat_ws(",", "latitude", "longitude"))
    cols = [F.col(c) for c in keep if c not in ("latitude", "longitude")]
    out = checked.select(*cols, cell("latitude", width).alias("latitude"),
                         cell("longitude", width).alias("longitude"))
    order = [c for c in keep if c != "shipment_number"] + ["latitude", "longitude"]
    order += ["shipment_number"] if "shipment_number" in keep else []
    return out.select(*order)


def truncate_locations(locations: DataFrame, on_error: str = "fail",
                       width: int = CELL_WIDTH) -> DataFrame:
    """Location rows with their coordinates cut to the cell width."""
    ok = has_cell("latitude", width) & has_cell("longitude", width)
    checked = enforce(locations, ok, on_error, "location coordinates", F.col("doc_id"))
    return checked.withColumns({"latitude": cell("latitude", width),
                                "longitude": cell("longitude", width)})


def cell_join(locations: DataFrame, readings: DataFrame, on_error: str = "fail",
              width: int = CELL_WIDTH, event_extra=(), broadcast_check: bool = True,
              salt: int | None = None) -> DataFrame:
    """Pair every location with every positioned reading in its cell.

    ``locations`` carries ``doc_id`` and the nine address fields;
    ``readings`` carries ``seq``, ``latitude``, ``longitude`` and
    ``shipment_number``, plus any ``event_extra`` columns to carry along.
    All pairs are returned, repeats kept.  Output: the location fields with
    cut coordinates, then ``event_seq``, ``event_latitude``,
    ``event_longitude``, ``event_shipment_number`` and the extras, each
    prefixed with ``event_``.

    When the location side is not broadcast, ``salt`` copies it that many
    times and sends each reading to one copy (by its arrival number), so
    one busy cell spreads over ``salt`` tasks; streams default to
    :data:`STREAM_JOIN_SALT`.
    """
    locs = truncate_locations(extract_locations(locations, on_error), on_error, width)
    keep = ("seq", "shipment_number") + tuple(event_extra)
    events = truncate_coordinates(readings, on_error, width, keep=keep)
    events = events.select(*[F.col(c).alias(f"event_{c}") for c in events.columns])
    broadcast = False
    if broadcast_check:
        locs, broadcast = bounded_broadcast(locs)
    if salt is None:
        salt = STREAM_JOIN_SALT if (events.isStreaming and not broadcast) else 1
    cond = [locs["latitude"] == events["event_latitude"],
            locs["longitude"] == events["event_longitude"]]
    if salt > 1 and not broadcast:
        locs = locs.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt - 1))))
        events = events.withColumn("_event_salt", F.pmod(F.xxhash64("event_seq"), F.lit(salt)))
        cond.append(locs["_salt"] == events["_event_salt"])
    joined = locs.join(events, cond, "inner")
    cols = ["doc_id", *LOCATION_FIELDS, "event_seq", "event_latitude", "event_longitude",
            "event_shipment_number"] + [f"event_{c}" for c in event_extra]
    return joined.select(*cols)


def join_coordinates(pairs: DataFrame) -> DataFrame:
    """Each match reduced to its four coordinates, in the order
    location latitude, event latitude, event longitude, location longitude."""
    return pairs.select("doc_id", "event_seq",
                        F.col("latitude").alias("location_latitude"),
                        "event_latitude", "event_longitude",
                        F.col("longitude").alias("location_longitude"))


def first_readings(df: DataFrame, n: int = 11, order_col: str = "seq") -> DataFrame:
    """The ``n`` rows with the smallest ``order_col``, a repeatable preview.

    Spark plans this as a per-partition top-n followed by a merge of at
    most ``n`` rows per partition.
    """
    return df.orderBy(order_col).limit(n)


def match_counts(pairs: DataFrame) -> DataFrame:
    """Per location: matching readings and distinct shipments in its cell."""
    return pairs.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.countDistinct("event_shipment_number").alias("n_shipments"))


def approx_shipments(pairs: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per location: an estimate of distinct shipments with bounded memory.

    A HyperLogLog sketch per location with ``2**lg_config_k`` buckets; at
    14 the relative standard error is about 0.8 %, so the 5 % bound is about
    six standard errors.  Sketches are built per partition on the map side
    and merged per location, so only sketches are shuffled -- never the
    readings or their distinct shipments -- and the busiest cell costs one
    sketch per task.  A sketch stays a short list of hashes while it has
    seen few shipments, and never outgrows 2**lg_config_k bytes.
    """
    sketch = F.hll_sketch_agg("event_shipment_number", lg_config_k)
    return pairs.groupBy("doc_id").agg(
        F.hll_sketch_estimate(sketch).alias("approx_shipments"))


def shipments_at_locations(pairs: DataFrame, time_col: str = "event_arrival_ts") -> DataFrame:
    """Per location and shipment: readings seen, first and last arrival."""
    return (pairs.groupBy("doc_id", F.col("event_shipment_number").alias("shipment_number"))
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.min(time_col).alias("first_seen"),
                 F.max(time_col).alias("last_seen")))
