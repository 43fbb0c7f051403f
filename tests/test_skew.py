"""A shipment holding a third of all readings is spread over many tasks."""

import datetime as dt
import random

from pyspark.sql import functions as F

from parcelscope.operators import windows
from parcelscope.schemas import READING_FIELDS

BASE = dt.datetime(2026, 3, 2, 6, 0, 0)
TYPES = ["ORIENTATION_SENSOR_EVENT", "ACCELERATION_SENSOR_EVENT", "GPS_EVENT"]


def skewed_readings(spark, n=6000, seed=7):
    # Made-up readings: "HOT" sends a third of them, over ten minutes.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        ship = "HOT" if i % 3 == 0 else f"S{rnd.randrange(200)}"
        rec = {f: "\\N" for f in READING_FIELDS}
        rec.update(id=str(i), type=TYPES[i % 3 if ship != "HOT" else rnd.randrange(3)],
                   shipment_number=ship, speed=str(rnd.randrange(100)))
        ts = BASE + dt.timedelta(milliseconds=rnd.randrange(600_000))
        rows.append((i, ts, *[rec[f] for f in READING_FIELDS]))
    schema = "seq bigint, arrival_ts timestamp, " + ", ".join(f"{f} string" for f in READING_FIELDS)
    return spark.createDataFrame(rows, schema)


def _spread(df, partitions):
    per = {r.p: r.n for r in df.groupBy(F.spark_partition_id().alias("p")).count()
           .withColumnRenamed("count", "n").collect()}
    total = sum(per.values())
    return len(per), max(per.values()) / total


def test_hot_shipment_windows_spread_over_aggregation_tasks(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        speeds = skewed_readings(spark).select("seq", "arrival_ts", "shipment_number",
                                               F.col("speed").cast("double").alias("speed"))
        top = windows.sliding_max_speed(speeds).filter(F.col("shipment_number") == "HOT")
        n_parts, top_share = _spread(top, 16)
        assert n_parts >= 12 and top_share < 0.2
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_hot_cell_spreads_when_places_are_not_broadcast(spark):
    from parcelscope.operators import locations
    from parcelscope.schemas import DOCUMENT_SCHEMA
    # Made-up places: one hub and a few others.
    places = spark.createDataFrame(
        [("hub", "Hub", "Weg", "1", "1", "C", "S", "GERMANY", "50.917334", "10.568112")]
        + [(f"p{i}", "P", "W", "1", "1", "C", "S", "GERMANY", f"5{i}.1234", f"1{i}.1234")
           for i in range(5)], DOCUMENT_SCHEMA)
    rnd = random.Random(3)
    rows = []
    for i in range(3000):
        lat, lon = (("50.91745", "10.56820") if i % 3 == 0
                    else (f"5{rnd.randrange(5)}.1234", f"1{rnd.randrange(5)}.1234"))
        rows.append((i, lat, lon, f"S{i % 50}"))
    readings = spark.createDataFrame(rows, "seq bigint, latitude string, longitude string, "
                                           "shipment_number string")
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "16"}
    old = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        pairs = locations.cell_join(places, readings, broadcast_check=False, salt=8)
        hub = pairs.filter(F.col("doc_id") == "hub")
        assert hub.count() == 1000
        n_parts, top_share = _spread(hub, 16)
        assert n_parts >= 6 and top_share < 0.3
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_hot_copy_group_is_combined_before_the_shuffle(spark):
    from parcelscope.operators import readings
    # Made-up readings: one reading delivered 1,000 times (a third of all
    # rows), a few delivered twice, the rest once.
    rnd = random.Random(11)
    rows, expected = [], set()
    hot = {f: "\\N" for f in READING_FIELDS}
    hot.update(id="H", type="GPS_EVENT", shipment_number="S1", speed="12")
    first_hot = None
    for i in range(3000):
        ts = BASE + dt.timedelta(milliseconds=rnd.randrange(600_000))
        if i % 3 == 0:
            rec = hot
        else:
            rec = {f: "\\N" for f in READING_FIELDS}
            rid = i // 2 if i < 40 else i
            rec.update(id=str(rid), type="GPS_EVENT", shipment_number=f"S{rid % 7}", speed="5")
        rows.append((i, ts, *[rec[f] for f in READING_FIELDS]))
        if rec is hot and (first_hot is None or (ts, i) < first_hot):
            first_hot = (ts, i)
    schema = "seq bigint, arrival_ts timestamp, " + ", ".join(f"{f} string" for f in READING_FIELDS)
    df = spark.createDataFrame(rows, schema)
    # Brute force: every reading after the first of its exact record.
    firsts = {}
    for seq, ts, *fields in rows:
        key = tuple(fields)
        if key in firsts:
            prev = firsts[key]
            expected.add(max(prev, (ts, seq))[1])
            firsts[key] = min(prev, (ts, seq))
        else:
            firsts[key] = (ts, seq)
    later = readings.later_copies(df)
    got = {r.seq for r in later.collect()}
    assert got == expected
    assert len(got) > 999 and first_hot[1] not in got
    plan = later._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan
    assert "Window" not in plan
