"""Physical plans: pruned scans, pushed filters, no pair explosions, no
Python in the hot path."""

import inspect

import pytest

from parcelscope.plans import queries as Q

PY_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
            "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

NAMES = sorted(n for n, f in inspect.getmembers(Q, inspect.isfunction)
               if not n.startswith("_") and f.__module__ == Q.__name__
               and n not in ("reading_quarantine", "event_line_validation", "text_sink",
                             "location_document_validation", "altitude_lines"))


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_no_python_and_no_pair_explosion(spark, sf001, name):
    plan = plan_of(getattr(Q, name)(spark, sf001))
    for node in PY_NODES + PAIR_NODES:
        assert node not in plan, f"{name} plans {node}"


def test_count_reads_one_column(spark, sf001):
    plan = plan_of(Q.missing_provider_count(spark, sf001))
    assert "ReadSchema: struct<provider:string>" in plan


def test_positioned_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(Q.positioned_events(spark, sf001))
    assert "PushedFilters: [IsNotNull(latitude), Not(EqualTo(latitude,\\N))]" in plan
    assert "ReadSchema: struct<seq:bigint,latitude:string,longitude:string,shipment_number:string>" in plan


def test_location_side_is_broadcast_after_size_check(spark, sf001):
    plan = plan_of(Q.location_match_pairs(spark, sf001))
    assert "BroadcastHashJoin" in plan


def test_large_location_side_is_not_broadcast(spark, sf001):
    from parcelscope.operators import locations
    from parcelscope.sources.feed import read_table
    places = read_table(spark, sf001, "places")
    _, small = locations.bounded_broadcast(places)
    _, capped = locations.bounded_broadcast(places, max_rows=10)
    assert small and not capped
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = locations.cell_join(places, read_table(spark, sf001, "telemetry"), "drop",
                                    broadcast_check=False)
        plan = plan_of(pairs)
        assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_salted_cell_join_keeps_every_pair(spark, sf001):
    from parcelscope.operators import locations
    from parcelscope.sources.feed import read_table
    places, readings = read_table(spark, sf001, "places"), read_table(spark, sf001, "telemetry")
    plain = locations.cell_join(places, readings, "drop")
    salted = locations.cell_join(places, readings, "drop", broadcast_check=False, salt=5)
    assert salted.columns == plain.columns
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.collect()))


def test_approx_shipments_shuffles_partial_sketches_once(spark, sf001):
    plan = plan_of(Q.location_shipments_approx(spark, sf001))
    assert "partial_hll_sketch_agg" in plan
    assert plan.count("Exchange hashpartitioning") == 1
