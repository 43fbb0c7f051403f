"""A lasting history of orders, merged from one export at a time.

Exports show only the present state of an order.  Each merge adds the versions
that the history does not hold yet; a version is an order id with a creation
time.  Exports may come in any order and more than once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelscope.functions.text import MISSING
from parcelscope.sources.commits import commit, read_committed

VERSIONS = "id string, valid_from string, status string, shipment_number string"


def _best(versions: DataFrame) -> DataFrame:
    """One row per version: the largest status, then the largest shipment."""
    return (versions.groupBy("id", "valid_from")
            .agg(F.max(F.struct("status", "shipment_number")).alias("row"))
            .select("id", "valid_from", "row.*"))


def merge_orders(spark: SparkSession, orders: DataFrame, store: str) -> int:
    """Add an export's new versions to the history; returns how many rows
    that were.  Run one merge at a time."""
    created = F.col("timestamp_created")
    export = _best(orders.select("id", F.when(created == MISSING, "").otherwise(created).alias("valid_from"),
                                 "status", "shipment_number"))
    known = read_committed(spark, store, "versions", VERSIONS)
    new = export.join(known, export.columns, "left_anti").checkpoint()
    count = new.count()
    if count:
        commit(spark, store, f"export-{uuid.uuid4().hex}", {"versions": new})
    return count


def order_history(spark: SparkSession, store: str) -> DataFrame:
    """Every version of every order, with the time until which it was valid:
    null for the newest."""
    versions = _best(read_committed(spark, store, "versions", VERSIONS))
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    return versions.select("id", "shipment_number", "status", "valid_from", following.alias("valid_to"))
