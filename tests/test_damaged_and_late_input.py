"""Damaged exports, unreadable changelogs, impossible values and late lines.
All rows here are made up for the tests."""

import datetime as dt
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from parcelscope.operators.orders import route_status
from parcelscope.plans.jobs import order_export_job
from parcelscope.schemas import FEED_SCHEMA, ORDER_SCHEMA, READING_FIELDS
from parcelscope.sources import read_delimited, read_masked
from parcelscope.streaming import jobs
from parcelscope.streaming.sinks import AVAILABLE_NOW, late_rows, latest_rows, run_until_done

START = dt.datetime(2026, 3, 2, 6)


def feed_line(shipment, speed="10", kind="GPS_EVENT", altitude="0", created="1772431200000"):
    values = dict.fromkeys(READING_FIELDS, "\\N") | {
        "id": "1", "type": kind, "timestamp_created": created, "speed": speed,
        "altitude": altitude, "shipment_number": shipment}
    return ",".join(values[f] for f in READING_FIELDS)


def land(spark, folder, rows):
    """Append (seconds after the start, line) to a landing folder."""
    spark.createDataFrame([(int(s * 10), START + dt.timedelta(seconds=s), line) for s, line in rows],
                          FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_rows_of_another_width_fail_or_are_dropped(spark, tmp_path):
    file = tmp_path / "export.csv"
    file.write_text("a,b,c\n1,2,3\n4\n5,,\n6,7,8,9\n")
    schema = spark.createDataFrame([], "a string, b string, c string").schema
    kept = read_delimited(spark, str(file), schema, on_error="drop").collect()
    assert sorted(map(tuple, kept)) == [("1", "2", "3"), ("5", "", "")]
    assert {r.a for r in read_masked(spark, str(file), schema, "1", on_error="drop").collect()} == {"1", "5"}
    with pytest.raises(Exception, match="row width"):
        read_masked(spark, str(file), schema, "1").collect()


def test_an_order_export_is_loaded_with_its_damaged_rows_set_aside(spark, tmp_path):
    whole, cut = ",".join("abcdefghijklmnop"), "x,y,\\N"
    (tmp_path / "orders.csv").write_text("\n".join(
        [",".join(ORDER_SCHEMA.fieldNames()), whole, cut, cut, "," * 15, whole + ","]) + "\n")
    export, orders, aside = (str(tmp_path / n) for n in ("orders.csv", "orders", "aside"))
    got = order_export_job(spark, export, orders, aside, "drop").collect()
    assert sorted(map(tuple, got)) == [(whole + ",", 17), (cut, 3), (cut, 3)]
    assert sorted(map(tuple, spark.read.parquet(orders).collect())) == [("",) * 16, tuple("abcdefghijklmnop")]
    with pytest.raises(Exception, match="row width"):
        order_export_job(spark, export, str(tmp_path / "o2"), str(tmp_path / "a2"))


def test_a_damaged_changelog_is_not_an_empty_one(spark, tmp_path):
    assert latest_rows(spark, str(tmp_path / "none"), [], ["n"], "n long").collect() == []
    broken = tmp_path / "log" / "batch_id=0"
    broken.mkdir(parents=True)
    (broken / "part-0.parquet").write_bytes(b"not a Parquet file")
    with pytest.raises(Exception):
        latest_rows(spark, str(tmp_path / "log"), [], ["n"], "n long").collect()


def test_weights_that_are_not_finite_count_as_unusable(spark):
    orders = spark.createDataFrame([("R", "S", v, "kg") for v in ("2", "NaN", "Infinity", "x")],
                                   "route_id string, status string, weight_value string, weight_unit string")
    row = route_status(orders).first()
    assert (row.n_orders, row.weight_kg, row.n_without_weight) == (4, 2.0, 3)


def test_creation_times_beyond_any_timestamp_are_left_out(spark, tmp_path):
    feed, sink = f"{tmp_path}/feed", f"{tmp_path}/sink"
    land(spark, feed, [(0, feed_line("A", created="100000000000000000")), (1, feed_line("B")),
                       (2, feed_line("C", created="1872431200000"))])
    run_until_done(jobs.event_time_top_speed_job(spark, feed, sink, f"{tmp_path}/c",
                                                 trigger=AVAILABLE_NOW))
    assert {r.shipment_number for r in spark.read.parquet(sink).collect()} == {"B"}


@pytest.mark.parametrize("lateness, found", [("1 minute", {"A"}), ("5 minutes", {"A", "LATE"})])
def test_lateness_decides_whether_late_files_count(spark, tmp_path, lateness, found):
    feed, sink, checkpoint = (f"{tmp_path}/{x}" for x in ("feed", "sink", "checkpoint"))
    late = 0
    for rows in ([(200, feed_line("A"))], [(20, feed_line("LATE"))], [(9000, feed_line("END"))]):
        land(spark, feed, rows)
        queries = jobs.top_speed_job(spark, feed, sink, checkpoint, trigger=AVAILABLE_NOW,
                                     lateness=lateness, max_files_per_trigger=1)
        run_until_done(queries)
        late += sum(map(late_rows, queries))
    assert {r.shipment_number for r in spark.read.parquet(sink).collect()} == found
    assert (late > 0) == ("LATE" not in found)


def test_flight_warnings_appear_while_the_feed_goes_on(spark, tmp_path):
    feed, sink = f"{tmp_path}/feed", f"{tmp_path}/warnings"
    land(spark, feed, [(0, feed_line("F", "800", altitude="10000"))])
    queries = jobs.flight_monitor_job(spark, feed, f"{tmp_path}/summaries", sink, f"{tmp_path}/c",
                                      trigger={"processingTime": "0 seconds"}, lateness="1 second")
    try:
        for k in range(1, 60):
            land(spark, feed, [(10 * k, feed_line("F", "800", altitude="10000"))])
            assert all(q.exception() is None for q in queries)
            if any(Path(sink).glob("part-*")) and not spark.read.parquet(sink).where(
                    F.col("second_shipment") == "F").isEmpty():
                return
            time.sleep(0.5)
        pytest.fail("no warning while the feed was running")
    finally:
        for query in queries:
            query.stop()
