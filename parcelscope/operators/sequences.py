"""Ordered sequences per key that no single task has to hold.

A busy shipment reports a large share of all readings, so a window over its
whole history would run in one task.  These functions cut each history into
blocks of time, work inside the blocks, and carry what the blocks before left
over through one short row per block.

Rows are ordered by ``ts`` and then ``seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.operators.windows import order_key

BLOCK = "10 minutes"
_ORDER = ("ts", "seq")


def _blocked(rows: DataFrame, width: str) -> DataFrame:
    return rows.withColumn("_block", F.window("ts", width).start)


def _inside(key: str) -> Window:
    return Window.partitionBy(key, "_block").orderBy(*_ORDER)


def _blocks_before(key: str) -> Window:
    return (Window.partitionBy(key).orderBy("_block")
            .rowsBetween(Window.unboundedPreceding, -1))


def last_known(rows: DataFrame, key: str, *values: str, earlier: bool = False,
               width: str = BLOCK) -> DataFrame:
    """Replace each of the ``values`` by its last one that is not null, at or
    before each row of its key; null until there is one.

    With ``earlier`` a row's own value does not count, only those before it.
    """
    blocked, order = _blocked(rows, width), order_key("ts", "seq")
    lasts = [F.max_by(v, F.when(F.col(v).isNotNull(), order)).alias(f"_{v}") for v in values]
    carried = blocked.groupBy(key, "_block").agg(*lasts).select(
        key, "_block", *[F.last(f"_{v}", True).over(_blocks_before(key)).alias(f"_{v}") for v in values])
    until = _inside(key).rowsBetween(Window.unboundedPreceding, -1 if earlier else 0)
    return (blocked.withColumns({v: F.last(v, True).over(until) for v in values})
            .join(carried, [key, "_block"])
            .withColumns({v: F.coalesce(v, f"_{v}") for v in values})
            .drop("_block", *[f"_{v}" for v in values]))


def number_runs(rows: DataFrame, key: str, value: Column, name: str, width: str = BLOCK) -> DataFrame:
    """Number each key's longest unbroken runs of an equal ``value`` from 1."""
    inside = _inside(key)
    blocked = _blocked(rows, width).withColumn("_value", value)
    changed = F.coalesce(F.col("_value") != F.lag("_value").over(inside), F.lit(False))
    blocked = (blocked.withColumn("_changed", changed.cast("long"))
               .withColumn("_changes", F.sum("_changed").over(
                   inside.rowsBetween(Window.unboundedPreceding, 0))))
    order = order_key("ts", "seq")
    ends = blocked.groupBy(key, "_block").agg(
        F.min_by("_value", order).alias("_first"), F.max_by("_value", order).alias("_last"),
        F.max("_changes").alias("_inner"))
    # A block begins a run of its own unless it goes on with the last value.
    in_order = Window.partitionBy(key).orderBy("_block")
    begins = (~F.col("_first").eqNullSafe(F.lag("_last").over(in_order))).cast("long")
    before = (ends.withColumn("_begins", begins)
              .withColumn("_before", F.col("_begins") + F.coalesce(
                  F.sum(F.col("_inner") + F.col("_begins")).over(_blocks_before(key)), F.lit(0)))
              .select(key, "_block", "_before"))
    return (blocked.join(before, [key, "_block"])
            .withColumn(name, F.col("_before") + F.col("_changes"))
            .drop("_block", "_value", "_changed", "_changes", "_before"))


def number_rows(rows: DataFrame, key: str, name: str, width: str = BLOCK) -> DataFrame:
    """Number each key's rows from 1 in order."""
    blocked = _blocked(rows, width)
    before = (blocked.groupBy(key, "_block").agg(F.count(F.lit(1)).alias("_n"))
              .select(key, "_block", F.coalesce(F.sum("_n").over(_blocks_before(key)), F.lit(0))
                      .alias("_before")))
    return (blocked.withColumn("_nth", F.row_number().over(_inside(key)))
            .join(before, [key, "_block"]).withColumn(name, F.col("_before") + F.col("_nth"))
            .drop("_block", "_nth", "_before"))
