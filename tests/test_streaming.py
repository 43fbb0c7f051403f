"""Streams equal batch over the same readings, across a stop and restart."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from parcelscope.operators import lines, readings
from parcelscope.schemas import READING_FIELDS
from parcelscope.streaming import jobs
from parcelscope.streaming.sinks import AVAILABLE_NOW, latest_rows, run_until_done

BASE = dt.datetime(2026, 3, 2, 6, 0, 0)


def _line(seq, ship, typ, speed, alt):
    rec = {f: "\\N" for f in READING_FIELDS}
    rec.update(id=str(seq), type=typ, speed=speed, altitude=alt, shipment_number=ship,
               timestamp_created=str(1772431200000 + seq * 250))
    return ",".join(rec[f] for f in READING_FIELDS)


def _feed_rows():
    # Made-up readings for the test: two shipments, dense in time, a few bad lines.
    types = ["ORIENTATION_SENSOR_EVENT", "ACCELERATION_SENSOR_EVENT", "GPS_EVENT"]
    rows = []
    for i in range(1, 241):
        ship = "S1" if i % 4 < 3 else "S2"
        speed = "\\N" if i % 7 == 0 else str(20 + (i * 13) % 40)
        alt = str(300 + (i * 37) % 200)
        text = _line(i, ship, types[i % 3], speed, alt) if i % 50 else "short,line"
        rows.append((i, BASE + dt.timedelta(milliseconds=700 * i), text))
    # A reading a day later moves time past the last windows.
    rows.append((241, BASE + dt.timedelta(days=1), _line(241, "END", "X", "0", "0")))
    return rows


def _land(spark, rows, folder, start):
    df = spark.createDataFrame(rows, "seq bigint, arrival_ts timestamp, line string")
    df.coalesce(1).write.parquet(f"{folder}-{start}")
    src = [f for f in os.listdir(f"{folder}-{start}") if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    dst = os.path.join(folder, f"part-{start:03d}.parquet")
    with open(os.path.join(f"{folder}-{start}", src), "rb") as a, open(dst, "wb") as b:
        b.write(a.read())
    os.utime(dst, (1_700_000_000 + start, 1_700_000_000 + start))


def test_running_counts_do_not_double_count(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = _feed_rows()
    landing, sink, ckpt = f"{work}/feed", f"{work}/sink", f"{work}/ckpt"
    _land(spark, rows[:100], landing, 0)
    run_until_done(jobs.type_counts_job(spark, landing, sink, ckpt, "drop", AVAILABLE_NOW))
    _land(spark, rows[100:], landing, 1)
    run_until_done(jobs.type_counts_job(spark, landing, sink, ckpt, "drop", AVAILABLE_NOW))
    got = {r.type: r.n_events for r in latest_rows(spark, sink, ["type"], ["n_events"]).collect()}
    parsed = lines.parse_lines(spark.createDataFrame(
        rows, "seq bigint, arrival_ts timestamp, line string"), "drop")
    want = {r.type: r["count"] for r in parsed.groupBy("type").count().collect()}
    assert got == want


def test_changelog_snapshot_gives_same_latest_rows(spark):
    from parcelscope.streaming.sinks import snapshot_changelog
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sink, snaps = f"{work}/log", f"{work}/snaps"
    # Made-up changelog: counts per type over three batches.
    batches = {0: [("a", 1), ("b", 2)], 1: [("a", 3)], 2: [("c", 1), ("b", 5)]}
    for bid, rows in list(batches.items())[:2]:
        spark.createDataFrame(rows, "type string, n long").write.parquet(f"{sink}/batch_id={bid}")
    assert snapshot_changelog(spark, sink, snaps, ["type"], ["n"]) == 1
    spark.createDataFrame(batches[2], "type string, n long").write.parquet(f"{sink}/batch_id=2")
    plain = {r.type: r.n for r in latest_rows(spark, sink, ["type"], ["n"]).collect()}
    snapped = {r.type: r.n for r in latest_rows(spark, sink, ["type"], ["n"],
                                                snapshots=snaps).collect()}
    assert plain == snapped == {"a": 3, "b": 5, "c": 1}
    assert snapshot_changelog(spark, sink, snaps, ["type"], ["n"]) == 2
    again = {r.type: r.n for r in latest_rows(spark, sink, ["type"], ["n"],
                                              snapshots=snaps).collect()}
    assert again == plain


def test_event_time_windows_tolerate_lateness(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t0 = 1772431200000  # creation times in epoch milliseconds

    def line(seq, created_ms, speed, ship="S1"):
        rec = {f: "\\N" for f in READING_FIELDS}
        rec.update(id=str(seq), type="GPS_EVENT", speed=speed, shipment_number=ship,
                   timestamp_created=str(created_ms))
        return ",".join(rec[f] for f in READING_FIELDS)

    # Made-up readings: batch one runs an hour ahead; batch two brings one
    # reading 10 minutes behind it (kept), one 50 minutes behind (may go) and
    # a closing reading of its own shipment much later, which moves time on.
    first = [(1, BASE, line(1, t0, "10")), (2, BASE, line(2, t0 + 3_600_000, "20"))]
    second = [(3, BASE + dt.timedelta(seconds=1), line(3, t0 + 3_000_000, "30")),
              (4, BASE + dt.timedelta(seconds=2), line(4, t0 + 600_000, "40")),
              (5, BASE + dt.timedelta(seconds=3), line(5, t0 + 90 * 86_400_000, "0", "END"))]
    landing, sink, ckpt = f"{work}/feed", f"{work}/sink", f"{work}/ckpt"
    _land(spark, first, landing, 0)
    run_until_done(jobs.event_time_top_speed_job(spark, landing, sink, ckpt, "drop",
                                                 trigger=AVAILABLE_NOW))
    _land(spark, second, landing, 1)
    run_until_done(jobs.event_time_top_speed_job(spark, landing, sink, ckpt, "drop",
                                                 trigger=AVAILABLE_NOW))
    got = spark.read.parquet(sink).filter(F.col("shipment_number") != "END")
    speeds = sorted({r.max_speed for r in got.collect()})
    assert speeds == [10.0, 20.0, 30.0]
    assert got.count() == 15
