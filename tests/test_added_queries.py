"""Current order status and re-delivered readings on small tables."""

import datetime as dt
from parcelscope.operators import orders, readings
from parcelscope.schemas import ORDER_FIELDS, READING_FIELDS


def _orders(spark, rows):
    out = []
    for oid, ship, status, created in rows:
        rec = {f: "x" for f in ORDER_FIELDS}
        rec.update(id=oid, shipment_number=ship, status=status, timestamp_created=created)
        out.append(tuple(rec[f] for f in ORDER_FIELDS))
    return spark.createDataFrame(out, ", ".join(f"{f} string" for f in ORDER_FIELDS))


def test_current_order_status(spark):
    # Made-up order rows for the test.
    df = _orders(spark, [
        ("1", "S1", "CREATED", "2026-02-21 06:00:00"),
        ("1", "S1", "DELIVERED", "2026-02-22 06:00:00"),
        ("1", "S1", "DELIVERED", "2026-02-22 06:00:00"),   # exact repeat
        ("2", "S2", "IN_TRANSIT", "\\N"),
        ("2", "S2", "CREATED", "2026-02-20 00:00:00"),     # a known time beats a missing one
        ("3", "S3", "LOST", "2026-02-20 00:00:00"),
        ("3", "S3", "CANCELLED", "2026-02-20 00:00:00"),   # same time: larger status wins
        ("4", "S4", "CREATED", ""),
    ])
    got = {r.id: (r.status, r.n_rows) for r in orders.current_order_status(df).collect()}
    assert got == {"1": ("DELIVERED", 3), "2": ("CREATED", 2), "3": ("LOST", 2),
                   "4": ("CREATED", 1)}


def test_redelivered_readings(spark):
    base = dt.datetime(2026, 3, 2, 6, 0, 0)
    fields = {f: "\\N" for f in READING_FIELDS}
    same = dict(fields, id="7", type="GPS_EVENT", shipment_number="S1", speed="10")
    other = dict(same, speed="11")
    rows = [(1, base, same), (5, base + dt.timedelta(seconds=30), same),
            (9, base + dt.timedelta(minutes=4), same), (2, base, other)]
    df = spark.createDataFrame(
        [(seq, ts, *[rec[f] for f in READING_FIELDS]) for seq, ts, rec in rows],
        "seq bigint, arrival_ts timestamp, " + ", ".join(f"{f} string" for f in READING_FIELDS))
    got = readings.redelivered_readings(df).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.id, r.n_copies, r.first_seq) == ("7", 3, 1)
    assert r.last_arrival_ts - r.first_arrival_ts == dt.timedelta(minutes=4)


def test_first_deliveries_drop_later_copies(spark):
    base = dt.datetime(2026, 3, 2, 6, 0, 0)
    fields = {f: "\\N" for f in READING_FIELDS}
    # Made-up readings for the test: one reading delivered three times, a
    # near copy that differs in one field, two copies arriving together,
    # and a reading with a null field delivered twice.
    same = dict(fields, id="7", type="GPS_EVENT", shipment_number="S1", speed="10")
    near = dict(same, speed="11")
    tied = dict(same, id="8")
    holey = dict(same, id="9", altitude=None)
    rows = [(5, base + dt.timedelta(seconds=30), same), (1, base, same),
            (9, base + dt.timedelta(minutes=4), same), (2, base, near),
            (12, base, tied), (11, base, tied), (20, base, holey),
            (21, base + dt.timedelta(seconds=1), holey)]
    df = spark.createDataFrame(
        [(seq, ts, *[rec[f] for f in READING_FIELDS]) for seq, ts, rec in rows],
        "seq bigint, arrival_ts timestamp, " + ", ".join(f"{f} string" for f in READING_FIELDS))
    got = readings.first_deliveries(df)
    assert got.columns == df.columns
    assert sorted(r.seq for r in got.collect()) == [1, 2, 11, 20]


def test_route_status_converts_units(spark):
    rows = []
    # Made-up order rows for the test: every unit variant, bad numbers, blanks.
    for i, (value, unit) in enumerate([("2", "kg"), ("3", "KG"), ("500", "g"), ("10", "lb"),
                                       ("1", "\\N"), ("1", ""), ("n/a", "kg"), (" 4 ", "kg")]):
        rec = {f: "x" for f in ORDER_FIELDS}
        rec.update(id=str(i), route_id="R1", status="DELIVERED", weight_value=value,
                   weight_unit=unit)
        rows.append(tuple(rec[f] for f in ORDER_FIELDS))
    df = spark.createDataFrame(rows, ", ".join(f"{f} string" for f in ORDER_FIELDS))
    r = orders.route_status(df).collect()[0]
    assert (r.route_id, r.status, r.n_orders, r.n_without_weight) == ("R1", "DELIVERED", 8, 3)
    assert abs(r.weight_kg - (2 + 3 + 0.5 + 4.5359237 + 4)) < 1e-9
