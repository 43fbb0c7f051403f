"""Intake without repeats, repairs after late lines, and merged files."""

import datetime as dt
import random
import uuid

import pytest

from parcelscope.operators import lines, readings
from parcelscope.plans import history, repair
from parcelscope.session import new_work_folder
from parcelscope.sources import commits
from parcelscope.streaming import intake
from parcelscope.streaming.sinks import AVAILABLE_NOW, run_until_done

BASE = dt.datetime(2026, 3, 2, 6, 0, 0)
FEED = "seq long, arrival_ts timestamp, line string"


def line(number, kind="GPS_EVENT", ship="S1", speed="10", created="1772431200000"):
    return ",".join([str(number), kind, created, *["\\N"] * 6, speed, ship, *["\\N"] * 12])


def made_up_feed(n=400, seed=3):
    """Invented lines: one reading delivered again and again, others now and
    then, some lines malformed."""
    rnd = random.Random(seed)
    kinds = ["ORIENTATION_SENSOR_EVENT", "ACCELERATION_SENSOR_EVENT", "GPS_EVENT"]
    rows = []
    for seq in range(n):
        number = 0 if seq % 3 == 0 else rnd.randrange(n // 2)
        text = line(number, kinds[number % 3], f"S{number % 4}", str(number % 90),
                    "\\N" if number % 7 == 1 else str(1772431200000 + 86_400_000 * (number % 3)))
        if seq % 17 == 5:
            text = ["", "a,b", text.rsplit(",", 1)[0]][seq % 3]
        rows.append((seq, BASE + dt.timedelta(milliseconds=rnd.randrange(60_000)), text))
    return rows


def distinct_readings(rows):
    firsts = {}
    for seq, ts, text in rows:
        fields = tuple(text.split(","))
        if len(fields) >= 23:
            firsts[fields] = min(firsts.get(fields, (ts, seq)), (ts, seq))
    return {(seq, ts) for ts, seq in firsts.values()}


@pytest.mark.parametrize("pieces", [1, 4])
def test_intake_stores_every_reading_once(spark, pieces):
    rows = made_up_feed()
    work = new_work_folder(spark, "test-intake")
    feed, store, checkpoint = f"{work}/feed", f"{work}/store", f"{work}/checkpoint"
    # The last piece lands first: later deliveries are stored before earlier ones.
    for k in reversed(range(pieces)):
        spark.createDataFrame(rows[k::pieces], FEED).write.mode("append").parquet(feed)
        run_until_done(intake.intake_job(spark, feed, store, checkpoint, AVAILABLE_NOW))
    got = intake.stored_readings(spark, store).collect()
    assert {(r.seq, r.arrival_ts) for r in got} == distinct_readings(rows)
    assert len(got) == len(distinct_readings(rows))
    malformed = {r.seq: r.line for r in intake.malformed_lines(spark, store).collect()}
    assert malformed == {seq: text for seq, _, text in rows if len(text.split(",")) < 23}
    assert intake.merge_stored_readings(spark, store) == (pieces if pieces > 1 else 0)
    assert intake.stored_readings(spark, store).count() == len(got)


def test_files_merge_while_a_stream_appends_and_readers_read(spark):
    work = new_work_folder(spark, "test-merge")
    feed, store, checkpoint = f"{work}/feed", f"{work}/store", f"{work}/checkpoint"
    landed = 0

    def land(n):
        rows = [(landed + i, BASE, line(landed + i)) for i in range(n)]
        spark.createDataFrame(rows, FEED).write.mode("append").parquet(feed)
        run_until_done(intake.append_readings_job(spark, feed, store, checkpoint, AVAILABLE_NOW, 2))
        return landed + n

    for _ in range(2):
        landed = land(20)
    old_reader = intake.appended_readings(spark, store)
    files = len(old_reader.inputFiles())
    merged = intake.merge_appended_readings(spark, store)
    assert merged >= 2
    assert len(intake.appended_readings(spark, store).inputFiles()) < files
    landed = land(20)
    # A merge that breaks off leaves files that no commit names.
    old_reader.write.parquet(f"{store}/readings/write=w-{uuid.uuid4().hex}")
    for reader, n in ((old_reader, 40), (intake.appended_readings(spark, store), 60)):
        assert sorted(r.seq for r in reader.select("seq").collect()) == list(range(n))
    assert intake.merge_appended_readings(spark, store) >= 2
    assert sorted(r.seq for r in intake.appended_readings(spark, store).collect()) == list(range(60))
    assert len(commits.replaced_writes(spark, store, "readings")) >= merged + 2


def test_a_repeated_step_counts_once(spark):
    store = new_work_folder(spark, "test-steps")
    rows = spark.createDataFrame([(1,)], "n long")
    assert commits.read_committed(spark, store, "t", "n long").count() == 0
    assert commits.commit(spark, store, "one", {"t": rows})
    assert not commits.commit(spark, store, "one", {"t": rows})
    assert commits.read_committed(spark, store, "t", "n long").count() == 1


def test_order_history_does_not_depend_on_the_exports(spark):
    # Invented orders: a later version, two rows of one version, a missing time.
    rows = [("1", "S1", "CREATED", "2026-03-01 08:00:00"), ("1", "S1", "DELIVERED", "2026-03-02 08:00:00"),
            ("1", "S2", "CREATED", "2026-03-01 08:00:00"), ("2", "S3", "LOST", "\\N"), ("2", "S3", "LOST", "")]
    orders = spark.createDataFrame(rows, "id string, shipment_number string, status string, timestamp_created string")
    want = [("1", "S1", "DELIVERED", "2026-03-02 08:00:00", None),
            ("1", "S2", "CREATED", "2026-03-01 08:00:00", "2026-03-02 08:00:00"), ("2", "S3", "LOST", "", None)]
    for exports in ([orders], [orders.filter("status <> 'CREATED'"), orders.filter("status = 'CREATED'")]):
        store = new_work_folder(spark, "test-history")
        for export in exports:
            assert history.merge_orders(spark, export, store) > 0
            assert history.merge_orders(spark, export, store) == 0
        assert sorted(map(tuple, history.order_history(spark, store).collect())) == want
