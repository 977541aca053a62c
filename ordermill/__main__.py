"""Command line: run a batch report or start a stream job.

    python -m ordermill report NAME --tables DIR --out DIR
    python -m ordermill job alerts|dashboard --log DIR --out DIR
    python -m ordermill publish --log DIR --out DIR [--partitions N]
    python -m ordermill publish --log DIR --kafka HOST:PORT --topic TOPIC
    python -m ordermill publish-lines --tables DIR --out DIR [--partitions N]
    python -m ordermill stream JOB --source DIR --out DIR --checkpoint DIR
    python -m ordermill stream JOB --kafka HOST:PORT --topics PATTERN --out DIR --checkpoint DIR

``stream dashboard_lines --source DIR`` follows the output folder of
``stream window_average``.  Outputs must not exist yet; nothing is
overwritten.

``publish`` sends the log's valid keyed orders again, with equal keys in one
partition.  ``stream alerts --strict`` stops at the first bad value.

Reports whose result is text lines (``alert_lines``, ``dashboard_lines``) are
written as text; ``delivery_receipt_lines`` writes receipts to ``out/`` and
error traces to ``err/``.  Everything else is written as parquet.
"""

from __future__ import annotations

import argparse
import importlib
import os
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

PLAN_MODULES = ["alerts", "windows", "records", "consumers", "producers", "products", "tracing", "facts", "recovery", "repartition", "notifications", "upsert"]
TEXT_REPORTS = {"alert_lines", "dashboard_lines"}
STREAM_JOBS = [
    "alerts", "window_average", "dashboard_lines", "ingest", "commit_positions", "product_totals",
    "processing_time", "processing_time_lines", "offset_gaps",
]


def _report(name: str):
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"ordermill.plans.{module_name}")
        fn = getattr(module, f"{name}_from_tables", None)
        if fn is not None:
            return fn
    raise SystemExit(f"unknown report: {name}")


def run_report(spark: SparkSession, name: str, tables: str, out: str) -> None:
    df = _report(name)(spark, tables)
    if name in TEXT_REPORTS:
        df.select("line").write.text(out)
    elif name == "delivery_receipt_lines":
        for channel in ("out", "err"):
            df.where(F.col("channel") == channel).select("line").write.text(os.path.join(out, channel))
    else:
        df.write.parquet(out)


def start_stream(spark: SparkSession, job: str, args: argparse.Namespace):
    from ordermill.streaming import sources

    if args.kafka and job == "commit_positions":
        raise SystemExit("commit_positions reads landed commits: give --source")
    if args.kafka:
        records = sources.kafka_order_stream(spark, args.kafka, args.topics)
    elif job == "commit_positions":
        records = sources.offset_commits_stream(spark, args.source, max_files_per_trigger=args.max_files)
    else:
        records = sources.order_log_stream(spark, args.source, max_files_per_trigger=args.max_files)
    out, chk = args.out, args.checkpoint
    trigger = {"availableNow": True} if args.once else None
    if job == "dashboard_lines":
        from ordermill.streaming.windows import start_dashboard_lines

        return start_dashboard_lines(spark, args.source, out, chk, trigger=trigger)
    if job == "alerts":
        from ordermill.streaming.alerts import start_large_order_alerts

        return start_large_order_alerts(records, out, chk, strict=args.strict, trigger=trigger)
    if job == "window_average":
        from ordermill.streaming.windows import start_window_average

        return start_window_average(records, out, chk, reach=args.reach, trigger=trigger)
    if job == "ingest":
        from ordermill.streaming.ingest import start_order_ingest

        return start_order_ingest(records, out, chk, trigger=trigger)
    if job == "offset_gaps":
        from ordermill.streaming.gaps import start_offset_gaps

        return start_offset_gaps(records, out, chk, trigger=trigger)
    if job == "commit_positions":
        from ordermill.streaming.tables import start_commit_positions

        return start_commit_positions(records, out, chk, trigger=trigger)
    if job == "product_totals":
        from ordermill.streaming.tables import start_product_totals

        return start_product_totals(records, out, chk, trigger=trigger)
    from ordermill.streaming.processing_time import start_processing_time_average, start_processing_time_lines

    if job == "processing_time_lines":
        return start_processing_time_lines(records, out, chk, trigger=trigger)
    return start_processing_time_average(records, out, chk, trigger=trigger)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ordermill")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="run one batch report")
    rep.add_argument("name")
    rep.add_argument("--tables", required=True, help="folder of <table>.parquet inputs")
    rep.add_argument("--out", required=True)
    jb = sub.add_parser("job", help="run a batch job that writes all of its outputs")
    jb.add_argument("job", choices=["alerts", "dashboard"])
    jb.add_argument("--log", required=True, help="order log folder")
    jb.add_argument("--out", required=True)
    pb = sub.add_parser("publish", help="send the valid keyed orders of a log again")
    pb.add_argument("--log", required=True, help="order log folder")
    target = pb.add_mutually_exclusive_group(required=True)
    target.add_argument("--out", help="folder to publish to")
    target.add_argument("--kafka", help="bootstrap servers to publish to")
    pb.add_argument("--partitions", type=int, default=8, help="partitions of the folder")
    pb.add_argument("--topic", help="topic to publish to")
    pl = sub.add_parser("publish-lines", help="publish sold order lines as orders")
    pl.add_argument("--tables", required=True, help="folder of lineitem.parquet and part.parquet")
    pl.add_argument("--out", required=True, help="folder to publish to")
    pl.add_argument("--partitions", type=int, default=8)
    cp = sub.add_parser("compact", help="merge the small files of a table that the ingest stream lands")
    cp.add_argument("--table", required=True, help="folder of the landed table")
    cp.add_argument("--target-mb", type=int, default=128, help="size of a merged file")
    st = sub.add_parser("stream", help="start one stream job and wait for it")
    st.add_argument("job", choices=STREAM_JOBS)
    st.add_argument("--source", help="folder of landed record files")
    st.add_argument("--kafka", help="bootstrap servers of live topics")
    st.add_argument("--topics", default=".*__orders")
    st.add_argument("--max-files", type=int, default=None)
    st.add_argument("--reach", type=int, default=0,
                    help="window_average: offsets to read beyond a missing one before giving it up")
    st.add_argument("--strict", action="store_true", help="alerts: stop at a value that is not a quantity")
    st.add_argument("--once", action="store_true", help="drain what is available, then stop")
    st.add_argument("--memory-state", action="store_true",
                    help="keep state in memory instead of RocksDB (small topics only)")
    st.add_argument("--out", required=True)
    st.add_argument("--checkpoint", required=True)
    args = parser.parse_args(argv)
    if args.command == "publish" and args.kafka and not args.topic:
        parser.error("publish --kafka needs --topic")

    spark = SparkSession.builder.appName(f"ordermill-{args.command}").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if args.command == "report":
        run_report(spark, args.name, args.tables, args.out)
    elif args.command == "compact":
        from ordermill.streaming.landed import compact_landed_orders

        compact_landed_orders(spark, args.table, args.target_mb << 20).show(1000, truncate=False)
    elif args.command == "publish-lines":
        from ordermill.plans.recovery import publish_order_lines
        from ordermill.sources.tables import table_path

        lines, parts = (spark.read.parquet(table_path(args.tables, name)) for name in ("lineitem", "part"))
        publish_order_lines(lines, parts, args.out, args.partitions)
    elif args.command == "publish":
        from ordermill.plans.records import republish_clean_orders
        from ordermill.sources.publish import publish_to_folder, publish_to_kafka
        from ordermill.sources.tables import read_order_log

        orders = republish_clean_orders(read_order_log(spark, args.log))
        if args.kafka:
            publish_to_kafka(orders, args.kafka, args.topic)
        else:
            publish_to_folder(orders, args.out, args.partitions)
    elif args.command == "job":
        from ordermill.plans.jobs import run_alert_job, run_dashboard_job
        from ordermill.sources.tables import read_order_log

        log = read_order_log(spark, args.log)
        if args.job == "alerts":
            run_alert_job(log, os.path.join(args.out, "alerts"), os.path.join(args.out, "quarantine"))
        else:
            run_dashboard_job(log, os.path.join(args.out, "windows"), os.path.join(args.out, "quarantine"),
                              os.path.join(args.out, "lines"))
    else:
        if not args.memory_state:
            from ordermill.streaming.sources import use_rocksdb_state_store

            use_rocksdb_state_store(spark)
        start_stream(spark, args.job, args).awaitTermination()


if __name__ == "__main__":
    main(sys.argv[1:])
