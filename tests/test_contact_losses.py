"""Alerts for silent trackers, against a plain loop over invented lines."""

import datetime as dt
import random

import pytest

from parcelscope.session import new_work_folder
from parcelscope.streaming import contacts
from parcelscope.streaming.sinks import AVAILABLE_NOW, run_until_done
from tests.test_late_and_repeated_lines import BASE, FEED, distinct_readings, line

LIMIT = dt.timedelta(minutes=10)


def expected(rows):
    """Losses of contact of made-up lines, one shipment after the other."""
    ships = {seq: text.split(",")[10] for seq, _, text in rows if len(text.split(",")) >= 23}
    times, end, found = {}, max(ts for _, ts, _ in rows), set()
    for seq, ts in distinct_readings(rows):
        times.setdefault(ships[seq], []).append(ts)
    for ship, each in times.items():
        each.sort()
        for ts, following in zip(each, [*each[1:], None]):
            if (following or end) - ts >= LIMIT:
                found.add((ship, ts, following))
    return found


def losses(spark, store):
    rows = contacts.contact_losses(spark, store).collect()
    assert len({(r.shipment_number, r.lost_at) for r in rows}) == len(rows)
    return {tuple(r) for r in rows}


def test_losses_are_reported_at_once_and_completed_later(spark):
    work = new_work_folder(spark, "test-contacts")
    feed, store, checkpoint = f"{work}/feed", f"{work}/store", f"{work}/checkpoint"

    def receive(*rows):
        spark.createDataFrame(rows, FEED).write.mode("append").parquet(feed)
        run_until_done(contacts.contact_loss_job(spark, feed, store, checkpoint, AVAILABLE_NOW))
        return losses(spark, store)

    def at(minute):
        return BASE + dt.timedelta(minutes=minute)

    assert receive((1, at(0), line(1, ship="A")), (2, at(9), line(2, ship="B"))) == set()
    # Exactly ten minutes count; a malformed line moves the clock and is no contact.
    assert receive((3, at(10), "A,B")) == {("A", at(0), None)}
    # A reading delivered again is no contact either.
    assert receive((4, at(12), line(1, ship="A"))) == {("A", at(0), None)}
    assert receive((5, at(45), line(5, ship="A"))) == {("A", at(0), at(45)), ("B", at(9), None)}
    # A file that lands late fills part of a gap and splits it.
    assert receive((6, at(20), line(6, ship="A")), (7, at(5), line(7, ship="A"))) == {
        ("A", at(5), at(20)), ("A", at(20), at(45)), ("B", at(9), None)}
    raised = contacts.contact_alerts(spark, store).filter("shipment_number = 'B'").count()
    assert raised == 1


@pytest.mark.parametrize("order", ["as sent", "shuffled"])
def test_losses_do_not_depend_on_the_batches(spark, order):
    rnd = random.Random(5)
    rows = [(seq, BASE + dt.timedelta(seconds=rnd.randrange(6 * 3600)),
             "short,line" if seq % 11 == 3 else line(rnd.randrange(150), ship=f"S{rnd.randrange(5)}"))
            for seq in range(260)]
    rows.sort(key=lambda r: r[1] if order == "as sent" else rnd.random())
    work = new_work_folder(spark, "test-contacts")
    feed, store, checkpoint = f"{work}/feed", f"{work}/store", f"{work}/checkpoint"
    for k in range(0, len(rows), 65):
        (spark.createDataFrame(rows[k:k + 65], FEED).coalesce(1)
         .write.mode("append").parquet(feed))
        run_until_done(contacts.contact_loss_job(spark, feed, store, checkpoint, AVAILABLE_NOW))
    assert losses(spark, store) == expected(rows)
