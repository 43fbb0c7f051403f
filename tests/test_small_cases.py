"""Boundary cases on small tables built here: exact limits, ties, markers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from parcelscope.operators import lines, locations, readings, windows
from parcelscope.schemas import READING_FIELDS

BASE = dt.datetime(2026, 3, 2, 6, 0, 0)


def reading_rows(spark, rows):
    """rows: (seq, seconds, shipment, type, speed, altitude[, provider, lat, lon]).

    Every reading built here is made up for the test.
    """
    out = []
    for r in rows:
        seq, sec, ship, typ, speed, alt = r[:6]
        defaults = ["gps", "\\N", "\\N"]
        provider, lat, lon = list(r[6:]) + defaults[len(r) - 6:]
        rec = {f: "\\N" for f in READING_FIELDS}
        rec.update(id=str(seq), type=typ, speed=speed, altitude=alt, shipment_number=ship,
                   provider=provider, latitude=lat, longitude=lon)
        out.append((seq, BASE + dt.timedelta(seconds=sec), *[rec[f] for f in READING_FIELDS]))
    schema = "seq bigint, arrival_ts timestamp, " + ", ".join(f"{f} string" for f in READING_FIELDS)
    return spark.createDataFrame(out, schema)


O, A, G = "ORIENTATION_SENSOR_EVENT", "ACCELERATION_SENSOR_EVENT", "GPS_EVENT"


def test_type_substrings_are_case_sensitive(spark):
    df = reading_rows(spark, [
        (1, 0, "S1", '"ORIENTATION_SENSOR_EVENT"', "1", "1"),
        (2, 0, "S1", "orientation_sensor_event", "1", "1"),
        (3, 0, "S1", "ACCELERATION_SENSOR_EVENT ", "1", "1"),
    ])
    got = sorted((r.seq, r.kind) for r in readings.events_of_type(df).collect())
    assert got == [(1, "orientation"), (3, "acceleration")]


WINDOW_ROWS = [
    (1, 1, "S1", G, "20", "500"), (2, 2, "S1", G, "60", "100"),
    (3, 3, "S1", G, "\\N", "900"), (4, 11, "S1", G, "10", "450"),
    (5, 12, "S2", G, "5", "401"), (6, 13, "S3", G, "30", "400"),
]


def _end(r):
    return int((r - BASE).total_seconds())


def test_sliding_max_speed_small(spark):
    df = reading_rows(spark, WINDOW_ROWS[:3])
    got = {_end(r.window_end): r.max_speed
           for r in windows.sliding_max_speed(readings.speed_or_zero(df)).collect()}
    assert got == {2: 20.0, 3: 60.0, 4: 60.0, 5: 60.0, 6: 60.0, 7: 60.0, 8: 0.0}


def test_threshold_windows_nan_and_limits(spark):
    rows = [("S1", BASE, BASE, 30.0, 400.0), ("S2", BASE, BASE, float("nan"), float("nan")),
            ("S3", BASE, BASE, 30.5, 0.0), ("S4", BASE, BASE, 0.0, 400.1)]
    df = spark.createDataFrame(rows, "shipment_number string, window_start timestamp, "
                                     "window_end timestamp, avg_speed double, last_altitude double")
    got = sorted((r.shipment_number, r.speed_high, r.altitude_high)
                 for r in windows.threshold_windows(df).collect())
    assert got == [("S3", True, False), ("S4", False, True)]


def feed(spark, texts):
    rows = [(i + 1, BASE + dt.timedelta(seconds=i), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "seq bigint, arrival_ts timestamp, line string")


def test_parse_lines_field_counts(spark):
    f23 = ",".join(str(i) for i in range(23))
    texts = [f23 + ",x", ",".join(str(i) for i in range(22)), f23[:-2] + ",", "", f23 + "\r",
             ",,,", 'a,"b,c",' + ",".join(["z"] * 21)]
    df = feed(spark, texts)
    parsed = {r.seq: r for r in lines.parse_lines(df, "drop").collect()}
    assert sorted(parsed) == [1, 5, 7]
    assert parsed[1].relative_humidity == "22"
    assert parsed[5].relative_humidity == "22\r"
    assert parsed[7].type == '"b'
    short = {r.seq: r.n_fields for r in lines.short_lines(df).collect()}
    assert short == {2: 22, 3: 22, 4: 0, 6: 0}
    with pytest.raises(Exception, match="fewer than 23 fields"):
        lines.parse_lines(df, "fail").collect()


def test_missing_markers_and_speed_text(spark):
    df = reading_rows(spark, [
        (1, 0, "S1", G, "\\N", "1", "\\N"), (2, 0, "S1", G, '"\\N"', "1", '""'),
        (3, 0, "S1", G, " 12.5 ", "1", ""), (4, 0, "S1", G, "NaN", "1", "gps"),
        (5, 0, "S1", G, "n/a", "1", " \\N"), (6, 0, "S1", G, "", "1", "gps"),
    ])
    assert sorted(r.seq for r in readings.missing_provider(df).collect()) == [1, 2]
    speeds = {r.seq: r.speed for r in readings.speed_or_zero(df, "drop").collect()}
    assert speeds[1] == 0.0 and speeds[2] == 0.0 and speeds[3] == 12.5
    assert speeds[4] != speeds[4] and set(speeds) == {1, 2, 3, 4}
    with pytest.raises(Exception, match="invalid speed"):
        readings.speed_or_zero(df).collect()
    q = sorted((r.seq, r.problem) for r in readings.reading_quarantine(df).collect())
    assert q == [(5, "speed"), (6, "speed")]


def test_truncate_coordinates(spark):
    df = reading_rows(spark, [
        (1, 0, "S1", G, "1", "1", "gps", "51.3397", "9.9937"),
        (2, 0, "S1", G, "1", "1", "gps", "-73.985", "40.7128"),
        (3, 0, "S1", G, "1", "1", "gps", "51.3", "9.9937"),
        (4, 0, "S1", G, "1", "1", "gps", "51.3397", "\\N"),
        (5, 0, "S1", G, "1", "1", "gps", "\\N", "9.9937"),
    ])
    got = {r.seq: (r.latitude, r.longitude)
           for r in locations.truncate_coordinates(df, "drop").collect()}
    assert got == {1: ("51.33", "9.993"), 2: ("-73.9", "40.71")}
    with pytest.raises(Exception, match="invalid coordinates"):
        locations.truncate_coordinates(df).collect()


def test_location_documents(spark):
    cols = ["doc_id", "name", "street", "house_number", "zip", "city", "state", "country",
            "latitude", "longitude"]
    rows = [("a", "Hub ß", "Weg", "1", "01234", "Stadt", "S", "GERMANY", "50.917334", "10.568112"),
            ("b", "Depot", "Allee", None, "1", "C", None, "GERMANY", "50.91", "10.56"),
            ("c", "", "x", "1", "1", "C", "S", "Germany", "1.0", "2.0")]
    docs = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    assert sorted(r.doc_id for r in locations.extract_locations(docs, "drop").collect()) == ["a", "c"]
    missing = {r.doc_id: r.missing for r in locations.missing_location_fields(docs).collect()}
    assert missing == {"b": ["house_number", "state"]}
    lines_ = {r.doc_id: r.line for r in locations.location_lines(docs, "drop").collect()}
    assert lines_["a"] == "Hub ß Weg 1 01234 Stadt S GERMANY 50.917334 10.568112"
    assert lines_["c"] == " x 1 1 C S Germany 1.0 2.0"
    with pytest.raises(Exception, match="missing field"):
        locations.extract_locations(docs).collect()


def test_most_frequent_keeps_ties(spark):
    from parcelscope.operators import counts
    df = spark.createDataFrame([("a", 3), ("b", 3), ("c", 1)], "type string, n_events bigint")
    assert sorted(r.type for r in counts.most_frequent(df, "type", "n_events").collect()) == ["a", "b"]


def test_missing_provider_count_on_empty_input(spark):
    from parcelscope.operators import counts
    df = reading_rows(spark, [(1, 0, "S1", G, "1", "1", "gps")]).filter(F.lit(False))
    assert counts.missing_provider_count(df).collect()[0].n_missing == 0


def test_provider_profile_by_exact_type(spark):
    from parcelscope.operators import counts
    # Made-up (type, provider) pairs: quoted and lower-case types are their
    # own types; only exactly \N or two double quotes count as missing.
    rows = [("GPS_EVENT", "\\N"), ("GPS_EVENT", '""'), ("GPS_EVENT", "gps"),
            ('"GPS_EVENT"', ""), ("gps_event", " \\N"), ("\\N", "\\N")]
    df = spark.createDataFrame(rows, "type string, provider string")
    got = {r.type: (r.n_events, r.n_missing_provider)
           for r in counts.provider_profile(df).collect()}
    assert got == {"GPS_EVENT": (3, 2), '"GPS_EVENT"': (1, 0), "gps_event": (1, 0),
                   "\\N": (1, 1)}
