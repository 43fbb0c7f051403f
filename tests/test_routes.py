"""Nearest places, stops and places of drop alerts against plain loops."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from parcelscope.operators import nearest, sequences
from parcelscope.schemas import DOCUMENT_SCHEMA, READING_FIELDS

BASE = dt.datetime(2026, 3, 2, 6, 0, 0)
READING = "seq long, arrival_ts timestamp, " + ", ".join(f"{f} string" for f in READING_FIELDS)
POSITION = "seq long, shipment_number string, latitude string, longitude string"


def km(a, b):
    (la, lo), (lb, lp) = [[math.radians(v) for v in p] for p in (a, b)]
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def test_nearest_location_equals_brute_force(spark):
    # Invented places all over the globe, at the poles and beside the 180th meridian.
    rnd = random.Random(5)
    spots = [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(150)]
    spots += [(90, 0), (-90, 12), (0, 179.9999), (0, -179.9999), (10, 20), (10, 20)]
    spots += [(10 + 0.9 / 111_195, 20)]  # 0.9 m to the north: a tie
    places = [(f"{999 - i:04d}", *(["x"] * 7), repr(float(a)), repr(float(b)))
              for i, (a, b) in enumerate(spots)]
    bad = [("none", *(["x"] * 7), None, "5"), ("far", *(["x"] * 7), "91", "5"), ("nan", *(["x"] * 7), "NaN", "5")]
    here = [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(300)]
    here += [(0, 180), (0, -180), (89.9, 77), (-90, -180), (90, 180), (10, 20), (51.3, 9)]
    rows = [(i, "S", repr(float(a)), repr(float(b))) for i, (a, b) in enumerate(here)]
    odd = [(-1, "S", "\\N", "5"), (-2, None, "5", "181"), (-3, "S", None, None)]
    readings = spark.createDataFrame(rows + odd, POSITION)
    got = {r.seq: r for r in nearest.nearest_location(
        readings, spark.createDataFrame(places + bad, DOCUMENT_SCHEMA)).collect()}
    assert set(got) == set(range(len(here)))
    for i, position in enumerate(here):
        all_km = {row[0]: km(position, spot) for row, spot in zip(places, spots)}
        want = min(d for d, far in all_km.items() if far <= min(all_km.values()) + 0.001)
        assert got[i].doc_id == want
        assert got[i].distance_km == pytest.approx(all_km[want], abs=1e-6)
    assert nearest.nearest_location(readings, spark.createDataFrame(bad, DOCUMENT_SCHEMA)).count() == 0
    assert nearest.nearest_location(readings.filter("seq < 0"),
                                    spark.createDataFrame(places, DOCUMENT_SCHEMA)).count() == 0


def trip(n=900, seed=2):
    """Invented readings over fifty minutes: one busy truck and three others that
    move between a few cells, some readings without a position."""
    rnd = random.Random(seed)
    rows, cell = [], {}
    for seq in range(n):
        ship = "BUSY" if seq % 2 else f"S{seq % 3}"
        if rnd.random() < 0.1 or ship not in cell:
            cell[ship] = rnd.choice(["51.331", "51.441", "52.001", "5.1"])
        fields = dict.fromkeys(READING_FIELDS, "\\N")
        fields.update(id=str(seq if seq % 11 else 0), shipment_number=ship, longitude="10.5551",
                      latitude=cell[ship] if rnd.random() < 0.8 else "\\N",
                      type=rnd.choice(["ORIENTATION_SENSOR_EVENT", "ACCELERATION_SENSOR_EVENT"]))
        rows.append((seq, BASE + dt.timedelta(seconds=rnd.randrange(3000)), *fields.values()))
    return rows


PLACES = [("b", *(["x"] * 6), "GERMANY", "51.339", "10.555"), ("a", *(["x"] * 6), "GERMANY", "51.33", "10.55"),
          ("c", *(["x"] * 6), "GERMANY", "52.00", "10.55")]


def known_positions(rows):
    """(shipment, ts, seq, cell) of each first delivery with a full cell, in order."""
    seen, kept = set(), []
    for row in sorted(rows, key=lambda r: (r[1], r[0])):
        record = dict(zip(READING_FIELDS, row[2:]))
        if row[2:] not in seen and len(record["latitude"]) >= 5:
            kept.append((record["shipment_number"], row[1], row[0],
                         (record["latitude"][:5], record["longitude"][:5])))
        seen.add(row[2:])
    return kept


def test_a_busy_shipment_spreads_over_tasks(spark):
    rows = [(i, BASE + dt.timedelta(seconds=i), "BUSY", "v" if i % 9 == 0 else None) for i in range(20_000)]
    df = spark.createDataFrame(rows, "seq long, ts timestamp, shipment_number string, v string")
    old = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        for result in (sequences.last_known(df, "shipment_number", "v"),
                       sequences.number_rows(df, "shipment_number", "nth"),
                       sequences.number_runs(df, "shipment_number", F.col("v"), "run")):
            sizes = [r[0] for r in result.groupBy(F.spark_partition_id()).agg(F.count("*")).select(F.col("count(1)")).collect()]
            assert sum(sizes) == 20_000 and len(sizes) >= 8 and max(sizes) < 5000
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
