"""Command line for the scheduled jobs.

    spark-submit -m parcelscope order-status ORDERS_CSV OUT
    python -m parcelscope event-profile READINGS_CSV OUT
    python -m parcelscope german-locations DOCS OUT [--drop]
    python -m parcelscope location-match DOCS READINGS_CSV OUT [--drop]
    python -m parcelscope parse-feed FEED READINGS_TABLE CHECKPOINT [--drop] [--once]
    python -m parcelscope speed-and-drops FEED SPEED_SINK ALERT_SINK CHECKPOINT [--drop] [--once]
    python -m parcelscope flight-monitor FEED SUMMARY_SINK WARNING_SINK CHECKPOINT [--per-shipment]
    python -m parcelscope query NAME TABLES_FOLDER OUT     (any named query; Parquet out)
    python -m parcelscope query --list

Streaming jobs run until stopped, checkpointing every 15 seconds; with
``--once`` they process what is available and exit.  With
``--from-readings`` the window and pattern jobs read the table that
``parse-feed`` writes instead of parsing the raw feed again.  The session takes
its master and resources from ``spark-submit`` or the environment.
"""

from __future__ import annotations

import argparse
import inspect
import logging

from pyspark.sql import SparkSession

from parcelscope.plans import jobs
from parcelscope.plans import queries as named_queries
from parcelscope.session import tune
from parcelscope.streaming import jobs as streams
from parcelscope.streaming.sinks import AVAILABLE_NOW, CHECKPOINT_INTERVAL, run_until_done


def query_names() -> list[str]:
    """Names of the queries that run over a folder of Parquet tables."""
    return sorted(n for n, f in inspect.getmembers(named_queries, inspect.isfunction)
                  if not n.startswith("_") and f.__module__ == named_queries.__name__)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="parcelscope", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="job", required=True)
    s = sub.add_parser("order-status", help="orders per status from a delimited export")
    s.add_argument("orders"), s.add_argument("output")
    s = sub.add_parser("event-profile", help="readings per type and missing providers")
    s.add_argument("readings"), s.add_argument("output")
    s = sub.add_parser("german-locations", help="German locations with printable lines")
    s.add_argument("documents"), s.add_argument("output")
    s.add_argument("--drop", action="store_true", help="leave out bad documents instead of failing")
    s = sub.add_parser("location-match", help="readings in the cell of a German location")
    s.add_argument("documents"), s.add_argument("readings"), s.add_argument("output")
    s.add_argument("--drop", action="store_true")
    s = sub.add_parser("parse-feed", help="stream: parse feed lines into a readings table")
    for a in ("feed", "table", "checkpoint"):
        s.add_argument(a)
    s.add_argument("--drop", action="store_true"), s.add_argument("--once", action="store_true")
    s = sub.add_parser("speed-and-drops", help="stream: top speeds and drop alerts")
    for a in ("feed", "speed_sink", "alert_sink", "checkpoint"):
        s.add_argument(a)
    s.add_argument("--drop", action="store_true"), s.add_argument("--once", action="store_true")
    s.add_argument("--from-readings", action="store_true")
    s = sub.add_parser("flight-monitor", help="stream: window summaries and flight warnings")
    for a in ("feed", "summary_sink", "warning_sink", "checkpoint"):
        s.add_argument(a)
    s.add_argument("--drop", action="store_true"), s.add_argument("--once", action="store_true")
    s.add_argument("--per-shipment", action="store_true",
                   help="only warnings within one shipment (scales with many shipments)")
    s.add_argument("--from-readings", action="store_true")
    for name in ("parse-feed", "speed-and-drops", "flight-monitor"):
        s = sub.choices[name]
        s.add_argument("--max-files", type=int, help="feed files in one micro-batch, at most")
        if name != "parse-feed":
            s.add_argument("--lateness", default=streams.ARRIVAL_LATENESS,
                           help="how late a line may land and still count (default: %(default)s)")
    s = sub.add_parser("query", help="run a named query over a folder of Parquet tables")
    s.add_argument("name", nargs="?"), s.add_argument("tables", nargs="?")
    s.add_argument("output", nargs="?")
    s.add_argument("--list", action="store_true", help="list the query names")
    return p


def main(argv=None) -> None:
    args = _parser().parse_args(argv)
    if args.job == "query" and (args.list or not args.name):
        print("\n".join(query_names()))
        return
    logging.basicConfig(level=logging.INFO)
    spark = tune(SparkSession.builder.appName(f"parcelscope-{args.job}").getOrCreate())
    on_error = "drop" if getattr(args, "drop", False) else "fail"
    trigger = AVAILABLE_NOW if getattr(args, "once", False) else CHECKPOINT_INTERVAL
    if args.job == "order-status":
        jobs.order_status_job(spark, args.orders, args.output)
    elif args.job == "event-profile":
        jobs.event_profile_job(spark, args.readings, args.output)
    elif args.job == "german-locations":
        jobs.german_locations_job(spark, args.documents, args.output, on_error)
    elif args.job == "location-match":
        jobs.location_match_job(spark, args.documents, args.readings, args.output, on_error)
    elif args.job == "parse-feed":
        run_until_done(streams.stream_readings_job(spark, args.feed, args.table, args.checkpoint,
                                                   on_error, trigger,
                                                   max_files_per_trigger=args.max_files))
    elif args.job == "speed-and-drops":
        run_until_done(streams.speed_and_drops_job(spark, args.feed, args.speed_sink,
                                                   args.alert_sink, args.checkpoint, on_error,
                                                   trigger, from_readings=args.from_readings,
                                                   lateness=args.lateness,
                                                   max_files_per_trigger=args.max_files))
    elif args.job == "query":
        if args.name not in query_names() or not (args.tables and args.output):
            raise SystemExit(f"usage: query NAME TABLES OUT; names: {', '.join(query_names())}")
        getattr(named_queries, args.name)(spark, args.tables).write.mode("errorifexists") \
            .parquet(args.output)
    elif args.job == "flight-monitor":
        run_until_done(streams.flight_monitor_job(spark, args.feed, args.summary_sink,
                                                  args.warning_sink, args.checkpoint, on_error,
                                                  args.per_shipment, trigger,
                                                  from_readings=args.from_readings,
                                                   lateness=args.lateness,
                                                   max_files_per_trigger=args.max_files))


if __name__ == "__main__":
    main()
