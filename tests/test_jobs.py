"""End-to-end batch jobs on small exports written by the test."""

import json
import os
import tempfile

import pytest

from parcelscope.plans import jobs
from parcelscope.schemas import ORDER_FIELDS, READING_FIELDS
from parcelscope.sources import read_text_lines


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def _reading(seq, typ, provider, lat, lon, ship):
    rec = {f: "\\N" for f in READING_FIELDS}
    rec.update(id=str(seq), type=typ, provider=provider, latitude=lat, longitude=lon,
               shipment_number=ship)
    return ",".join([str(seq), "2026-03-02 06:00:00.000000"] + [rec[f] for f in READING_FIELDS])


HEADER = ",".join(("seq", "arrival_ts") + READING_FIELDS)
# Made-up readings for the test.
READINGS = [
    _reading(1, "GPS_EVENT", "gps", "50.917334", "10.568112", "S1"),
    _reading(2, "GPS_EVENT", "\\N", "50.91705", "10.56843", "S2"),
    _reading(3, '"GPS_EVENT"', '""', "\\N", "\\N", "S1"),
    _reading(4, "gps_event", "", "50.9", "10.56", "S3"),
]
# Made-up location documents for the test.
DOCS = [
    {"doc_id": "h1", "name": "Hub Süd", "street": "Weg", "house_number": "1", "zip": "01234",
     "city": "Stadt", "state": "S", "country": "GERMANY", "latitude": "50.917", "longitude": "10.568"},
    {"doc_id": "h2", "name": "Depot", "street": "Allee", "zip": "1", "city": "C", "state": "S",
     "country": "GERMANY", "latitude": "50.91", "longitude": "10.56"},
    {"doc_id": "h3", "name": "Hub", "street": "x", "house_number": "2", "zip": "1", "city": "C",
     "state": "S", "country": "Germany", "latitude": "50.917", "longitude": "10.568"},
]


def test_order_status_job_writes_counts(spark):
    work = _folder()
    orders = [",".join(ORDER_FIELDS)]
    for i, status in enumerate(["DELIVERED", "DELIVERED", " DELIVERED", "", "\\N"]):
        row = {f: "x" for f in ORDER_FIELDS}
        row.update(id=str(i), status=status)
        orders.append(",".join(row[f] for f in ORDER_FIELDS))
    _write(f"{work}/orders/part-0.csv", orders)
    result = jobs.order_status_job(spark, f"{work}/orders", f"{work}/out")
    assert sorted(map(tuple, result.collect())) == [("", 1), (" DELIVERED", 1), ("DELIVERED", 2),
                                                    ("\\N", 1)]
    lines = sorted(r.line for r in read_text_lines(spark, f"{work}/out").collect())
    assert lines == sorted([",1", " DELIVERED,1", "DELIVERED,2", "\\N,1"])


def test_event_profile_job(spark):
    work = _folder()
    _write(f"{work}/readings/part-0.csv", [HEADER] + READINGS)
    profile = jobs.event_profile_job(spark, f"{work}/readings", f"{work}/out")
    assert sorted(map(tuple, profile.counts.collect())) == [
        ('"GPS_EVENT"', 1), ("GPS_EVENT", 2), ("gps_event", 1)]
    assert profile.missing_provider.collect()[0].n_missing == 2
    assert [r.line for r in read_text_lines(spark, f"{work}/out/missing_provider").collect()] == ["2"]


def test_location_jobs(spark):
    work = _folder()
    _write(f"{work}/docs/part-0.json", [json.dumps(d, ensure_ascii=False) for d in DOCS])
    _write(f"{work}/readings/part-0.csv", [HEADER] + READINGS)
    with pytest.raises(Exception, match="missing field"):
        jobs.german_locations_job(spark, f"{work}/docs", f"{work}/g0").collect()
    german = jobs.german_locations_job(spark, f"{work}/docs", f"{work}/g1", on_error="drop")
    assert [r.line for r in german.collect()] == [
        "Hub Süd Weg 1 01234 Stadt S GERMANY 50.917 10.568"]
    with pytest.raises(Exception, match="invalid coordinates"):
        jobs.location_match_job(spark, f"{work}/docs", f"{work}/readings", f"{work}/m0")
    pairs = jobs.location_match_job(spark, f"{work}/docs", f"{work}/readings", f"{work}/m",
                                    on_error="drop")
    got = sorted((r.doc_id, r.event_seq, r.event_latitude, r.event_longitude) for r in pairs.collect())
    assert got == [("h1", 1, "50.91", "10.56"), ("h1", 2, "50.91", "10.56")]
    assert len(read_text_lines(spark, f"{work}/m").collect()) == 2
