"""Approximate distinct shipments per location stay within 5 % (or 1)."""

from pyspark.sql import functions as F

from parcelscope.operators import locations
from parcelscope.plans import queries as Q
from parcelscope.sources.feed import read_table


def test_approx_shipments_within_bound(spark, sf001):
    got = Q.location_shipments_approx(spark, sf001)
    pairs = locations.cell_join(read_table(spark, sf001, "places"),
                                read_table(spark, sf001, "telemetry"), "drop")
    exact = pairs.groupBy("doc_id").agg(F.countDistinct("event_shipment_number").alias("exact"))
    both = exact.join(got, "doc_id", "full_outer").collect()
    assert len(both) > 0
    for r in both:
        assert r.exact is not None and r.approx_shipments is not None, r
        assert r.approx_shipments >= 1
        assert abs(r.approx_shipments - r.exact) <= max(1, 0.05 * r.exact), r


def test_approx_shipments_large_and_small_places(spark):
    # Made-up pairs: a hub seeing 60,000 shipments twice each, a depot
    # seeing three shipments many times.
    hub = (spark.range(0, 120_000, numPartitions=8)
           .select(F.lit("hub").alias("doc_id"),
                   F.concat(F.lit("S"), F.pmod(F.col("id"), F.lit(60_000)).cast("string"))
                   .alias("event_shipment_number")))
    depot = (spark.range(0, 3_000, numPartitions=4)
             .select(F.lit("depot").alias("doc_id"),
                     F.concat(F.lit("S"), F.pmod(F.col("id"), F.lit(3)).cast("string"))
                     .alias("event_shipment_number")))
    got = {r.doc_id: r.approx_shipments
           for r in locations.approx_shipments(hub.unionByName(depot)).collect()}
    assert got["depot"] == 3
    assert abs(got["hub"] - 60_000) <= 0.05 * 60_000
