"""Alerts for trackers that fall silent, and for their return.

A tracker makes contact when a new reading arrives; copies delivered again
and malformed lines are no contact.  The job runs the intake of the feed and,
after each batch, looks at the contacts that the batch can have changed.  A
loss is reported while the silence lasts and once more with the time of
return.  Where files land out of order and fill a gap, its loss is withdrawn.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelscope.sources.commits import commit, read_committed
from parcelscope.sources.feed import read_feed
from parcelscope.streaming.intake import batch_step, each_batch, store_batch, stored_readings

SILENCE_MINUTES = 10
ALERTS, CLOCK = "contact_alerts", "feed_clock"
ALERT_SCHEMA = ("shipment_number string, lost_at timestamp, back_at timestamp, "
                "withdrawn boolean, batch long")
CLOCK_SCHEMA = "latest long"
_LOSS = ["shipment_number", "lost_at"]


def silences(contacts: DataFrame, now: Column, minutes: int = SILENCE_MINUTES) -> DataFrame:
    """Each shipment's gaps of at least ``minutes`` between contacts, and
    between its last contact and ``now``: shipment_number, lost_at, back_at.

    Contacts within one span of ``minutes`` leave no such gap, so only the
    first and last of each span are put in order.
    """
    spans = (contacts.groupBy("shipment_number", F.window("arrival_ts", f"{minutes} minutes"))
             .agg(F.min("arrival_ts").alias("first"), F.max("arrival_ts").alias("lost_at")))
    following = F.lead("first").over(Window.partitionBy("shipment_number").orderBy("first"))
    return (spans.withColumn("back_at", following)
            .filter(F.coalesce("back_at", now) >= F.col("lost_at") + F.expr(f"INTERVAL '{minutes}' MINUTE"))
            .select(*_LOSS, "back_at"))


def contact_losses(spark: SparkSession, store: str) -> DataFrame:
    """Every loss of contact as it stands now: shipment_number, lost_at and
    back_at, which is null while the silence lasts."""
    return (contact_alerts(spark, store).groupBy(*_LOSS)
            .agg(F.max_by(F.struct("back_at", "withdrawn"), "batch").alias("_now"))
            .filter("NOT _now.withdrawn").select(*_LOSS, "_now.back_at"))


def contact_alerts(spark: SparkSession, store: str) -> DataFrame:
    """Every alert in the form in which it was raised, with its batch."""
    return read_committed(spark, store, ALERTS, ALERT_SCHEMA)


def _alert_batch(lines: DataFrame, batch_id: int, store: str, minutes: int) -> None:
    spark = lines.sparkSession
    store_batch(lines, batch_id, store)
    arrival = F.unix_micros("arrival_ts")
    first, last = lines.agg(F.min(arrival), F.max(arrival)).first()
    if first is None:
        return
    before = read_committed(spark, store, CLOCK, CLOCK_SCHEMA).agg(F.max("latest")).first()[0]
    latest = last if before is None else max(last, before)
    # Contacts before this moment are as they were.  A longer silence that
    # reaches beyond it has been reported, and its alert tells when it began.
    since = F.timestamp_micros(F.lit(min(first, before or first) - minutes * 60_000_000))
    reported = contact_losses(spark, store).filter(F.col("back_at").isNull() | (F.col("back_at") >= since))
    contacts = (stored_readings(spark, store, since).select("shipment_number", "arrival_ts")
                .unionAll(reported.filter(F.col("lost_at") < since).select(*_LOSS)))
    found = silences(contacts, F.timestamp_micros(F.lit(latest)), minutes)
    changes = (found.withColumn("_found", F.lit(True))
               .join(reported.select(*_LOSS, F.struct("back_at").alias("_reported")), _LOSS, "full")
               .filter(F.col("_found").isNull() | F.col("_reported").isNull()
                       | ~F.col("back_at").eqNullSafe(F.col("_reported.back_at")))
               .select(*_LOSS, "back_at", F.col("_found").isNull().alias("withdrawn"),
                       F.lit(batch_id).cast("long").alias("batch")))
    commit(spark, store, f"{batch_step(lines, batch_id)}-contacts", {
        ALERTS: changes, CLOCK: spark.range(1).select(F.lit(latest).cast("long").alias("latest"))})


def contact_loss_job(spark: SparkSession, feed_path: str, store: str, checkpoint: str,
                     trigger: Mapping | None = None, max_files_per_trigger: int | None = None,
                     minutes: int = SILENCE_MINUTES) -> list[StreamingQuery]:
    """Take in the feed and report shipments silent for ``minutes`` or more.

    The store is that of an intake and belongs to this job and its checkpoint
    alone.  A repeated batch raises no alert twice.
    """
    feed = read_feed(spark, feed_path, max_files_per_trigger=max_files_per_trigger)
    return [each_batch(feed, checkpoint, trigger,
                       lambda lines, batch_id: _alert_batch(lines, batch_id, store, minutes))]
