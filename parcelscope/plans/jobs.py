"""End-to-end batch jobs: read raw exports, compute, write text results.

Each job takes its input and output locations as arguments, so it can be
scheduled as is; the ``parcelscope`` command line exposes them.  Each
returns the result DataFrame it wrote, for callers that want to inspect it.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.operators import locations
from parcelscope.operators.counts import provider_profile
from parcelscope.operators.locations import LOCATION_FIELDS
from parcelscope.schemas import ORDER_SCHEMA, READING_FIELDS, text_schema
from parcelscope.sources.delimited import read_delimited, read_masked, split_by_width
from parcelscope.sources.documents import query_documents
from parcelscope.sources.textlines import write_text_lines

log = logging.getLogger(__name__)

# A readings export: arrival number and time, then the 23 reading fields.
READING_EXPORT_SCHEMA = text_schema(("seq", "arrival_ts") + READING_FIELDS)

# Mask of the order export columns the status job reads: shipment_number,
# route_id, weight_value, weight_unit and status.
ORDER_STATUS_MASK = "0100111100000000"

GERMANY_QUERY = {"country": "GERMANY"}


def order_status_job(spark: SparkSession, orders_path: str, output_path: str,
                     mask: str = ORDER_STATUS_MASK) -> DataFrame:
    """Count orders per status from a delimited order export.

    Reads only the masked columns, counts rows per exact status text
    (repeats included) and writes ``status,n_orders`` lines.
    """
    orders = read_masked(spark, orders_path, ORDER_SCHEMA, mask)
    result = orders.groupBy("status").agg(F.count(F.lit(1)).alias("n_orders"))
    write_text_lines(result, output_path, sep=",")
    return result


class EventProfile(NamedTuple):
    counts: DataFrame
    missing_provider: DataFrame


def event_profile_job(spark: SparkSession, readings_path: str, output_path: str) -> EventProfile:
    """Count readings per event type and readings lacking a provider.

    One pass over the ``type`` and ``provider`` columns of a delimited
    readings export: per-type counts carry their missing-provider count,
    and the overall missing count is summed from that small result.
    Writes ``type,n_events`` lines to ``<output>/event_types`` and the
    count to ``<output>/missing_provider``.
    """
    readings = read_delimited(spark, readings_path, READING_EXPORT_SCHEMA).select("type", "provider")
    # One row per distinct type: small enough to keep for the two outputs.
    per_type = provider_profile(readings).cache()
    counts = per_type.select("type", "n_events")
    missing = per_type.agg(F.coalesce(F.sum("n_missing_provider"), F.lit(0)).cast("long")
                           .alias("n_missing"))
    write_text_lines(counts, f"{output_path}/event_types", sep=",")
    write_text_lines(missing, f"{output_path}/missing_provider")
    per_type.unpersist()
    return EventProfile(counts, missing)


def german_locations_job(spark: SparkSession, documents_path: str, output_path: str,
                         on_error: str = "fail", fmt: str = "json") -> DataFrame:
    """List known German locations with a printable line.

    The country query is applied at the document source; documents lacking
    a field fail the job unless ``on_error="drop"``.  Writes the lines as
    text to ``output_path``.
    """
    docs = query_documents(spark, documents_path, GERMANY_QUERY, fmt=fmt)
    rows = locations.with_line(locations.extract_locations(docs, on_error))
    write_text_lines(rows, output_path, ["line"])
    return rows


def location_match_job(spark: SparkSession, documents_path: str, readings_path: str,
                       output_path: str, on_error: str = "fail", preview_rows: int = 11,
                       fmt: str = "json") -> DataFrame:
    """Match positioned readings to German locations by coordinate cell.

    Reads German location documents (query at the source) and only
    ``seq``, latitude, longitude and shipment of a delimited readings
    export; logs a preview of the first ``preview_rows`` cut readings;
    writes every match as a comma-separated text line.

    With a preview, the export is parsed once: the positioned readings with
    cut coordinates (four narrow columns) are stored in the checkpoint
    folder, and both the preview and the match read them.  Cutting is
    idempotent, so the match cuts the stored cells to themselves.
    """
    docs = query_documents(spark, documents_path, GERMANY_QUERY, fmt=fmt)
    readings = (read_delimited(spark, readings_path, READING_EXPORT_SCHEMA)
                .select(F.col("seq").cast("long").alias("seq"), "latitude", "longitude",
                        "shipment_number"))
    if preview_rows:
        readings = locations.truncate_coordinates(readings, on_error).checkpoint()
        preview = locations.first_readings(readings, preview_rows)
        for row in preview.collect():
            log.info("preview: %s", ",".join(str(v) for v in row))
    pairs = locations.cell_join(docs, readings, on_error)
    write_text_lines(pairs, output_path, sep=",")
    return pairs


__all__ = ["order_status_job", "event_profile_job", "german_locations_job",
           "location_match_job", "READING_EXPORT_SCHEMA", "ORDER_STATUS_MASK", "LOCATION_FIELDS"]


def order_export_job(spark: SparkSession, orders_path: str, orders_table: str, aside_table: str,
                     on_error: str = "fail") -> DataFrame:
    """Load an order export into a table, checking every row's width.

    A row with too few or too many fields fails the job by default; with
    ``on_error="drop"`` it goes to ``aside_table`` as written, with its number
    of fields.  Returns the rows set aside.
    """
    if on_error == "fail":
        accepted, aside = read_delimited(spark, orders_path, ORDER_SCHEMA), None
    else:
        accepted, aside = split_by_width(spark, orders_path, ORDER_SCHEMA)
    accepted.write.parquet(orders_table)
    (spark.createDataFrame([], "line string, n_fields int") if aside is None else aside).write.parquet(aside_table)
    return spark.read.parquet(aside_table)
