"""The dashboard job as a continuous stream with the per-partition lateness rule.

Spark's watermark is global and moves between micro-batches, so it accepts
some records that the zero-grace rule drops and may drop records of a slow
partition because a fast one moved on.  This job keeps the rule exact.  Between
micro-batches it carries, per topic partition, the next offset and the stream
time, and the totals of windows that are still open.  Within a batch the rule is
the batch report's: running maxima over chunks of offsets, so a busy partition's
records are spread over many tasks.

Topics deliver a partition's records in offset order, but landed files may not.
With ``reach``, records behind a missing offset wait until it arrives, or until the
partition has been read that many offsets beyond it.  What has been decided is
final: a record that comes later still is listed as skipped.

Each batch publishes one step (``streaming.steps``): the windows it closed, once,
the late and skipped records, and what it carries on.  A second stream follows the
closed windows and writes the dashboard's text lines.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.formats import dashboard_line
from ordermill.functions.text import good_quantity_value, is_good_quantity, utf8
from ordermill.operators.lateness import PARTITION_ID, split_late
from ordermill.operators.ordered import neighbor, offset_chunk
from ordermill.operators.records import RECORD_ID
from ordermill.operators.windows import WINDOW_KEY
from ordermill.plans.consumers import DEFAULT_GROUP, latest_committed_offsets
from ordermill.plans.tracing import rebuild_window_state
from ordermill.plans.windows import FIVE_SECONDS_MS, WINDOW_COLUMNS
from ordermill.sources.tables import read_offset_commits, read_order_log, table_path
from ordermill.streaming.scratch import run_folder
from ordermill.streaming.sinks import read_sink, read_text
from ordermill.streaming.sources import order_log_stream, table_glob
from ordermill.streaming.steps import Steps

LATE_COLUMNS = [
    "topic", "partition", "offset", "timestamp", "product", "quantity",
    "window_end", "stream_time", "lateness_ms",
]

#: Results (``kind`` is window, late or skipped) and what the next batch needs (open, waiting or progress).
OUTPUT_SCHEMA = (
    "topic string, partition int, product string, window_start timestamp, window_end timestamp, "
    "order_count bigint, quantity_sum double, avg_quantity double, offset bigint, "
    "timestamp timestamp, quantity double, stream_time timestamp, lateness_ms bigint, kind string"
)
CARRIED = ("open", "waiting", "progress")
KINDS = ("window", "late", "skipped", *CARRIED)
ORDER = ["timestamp", "product", "quantity"]


def _rows(kind: str, rows: DataFrame) -> DataFrame:
    """The rows in the common shape, with nulls for columns they lack."""
    fields = T.StructType.fromDDL(OUTPUT_SCHEMA).fields[:-1]
    own = [F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in fields]
    return rows.select(*own, F.lit(kind).alias("kind"))


def order_candidates(records: DataFrame) -> DataFrame:
    """Every record's identity, with its order where it has a key and a good quantity."""
    value = utf8("value")
    usable = F.col("key").isNotNull() & is_good_quantity(value)
    columns = {"timestamp": F.col("timestamp"), "product": utf8("key"), "quantity": good_quantity_value(value)}
    return records.select(*RECORD_ID, *[F.when(usable, column).alias(name) for name, column in columns.items()])


def behind_gaps(rows: DataFrame, reach: int | None) -> DataFrame:
    """Per partition with a missing offset worth waiting for, ``held_from``, the first offset behind it."""
    edges = neighbor(
        rows.select(*PARTITION_ID, "offset", "next_offset").distinct(),
        part=PARTITION_ID, order=["offset"], value="offset", chunk=offset_chunk(), out="previous",
    )
    expected = F.coalesce(F.col("previous") + 1, F.col("next_offset"), F.lit(0))
    gaps = edges.where(F.col("offset") > expected).select(*PARTITION_ID, "offset")
    if reach is not None:
        last = rows.groupBy(*PARTITION_ID).agg(F.max("offset").alias("last"))
        gaps = gaps.join(F.broadcast(last), PARTITION_ID).where(F.col("offset") > F.col("last") - reach)
    return gaps.groupBy(*PARTITION_ID).agg(F.min("offset").alias("held_from"))


def next_step(carried: DataFrame, candidates: DataFrame, window_ms: int, reach: int | None) -> DataFrame:
    """Results and new state after some more ``candidates``, given the state of the step before."""
    of = lambda kind: carried.where(F.col("kind") == kind)
    progress = of("progress").select(*PARTITION_ID, F.col("offset").alias("next_offset"), F.col("stream_time").alias("reached"))
    rows = candidates.unionByName(of("waiting").select(*RECORD_ID, *ORDER))
    # Progress has a row for each topic partition.  A shuffle for this join would bring a busy partition into one task.
    rows = rows.join(F.broadcast(progress), PARTITION_ID, "left")
    passed = F.coalesce(F.col("offset") < F.col("next_offset"), F.lit(False))
    skipped = rows.where(passed & F.col("quantity").isNotNull()).select(*RECORD_ID, *ORDER).distinct()
    rows, out = rows.where(~passed), [_rows("skipped", skipped)]
    if reach != 0:
        held = behind_gaps(rows, reach)
        held = rows.sparkSession.createDataFrame(held.collect(), held.schema)  # a row for each topic partition at most
        rows = rows.join(F.broadcast(held), PARTITION_ID, "left")
        waits = F.coalesce(F.col("offset") >= F.col("held_from"), F.lit(False))
        out.append(_rows("waiting", rows.where(waits).select(*RECORD_ID, *ORDER).distinct()))
        rows = rows.where(~waits)

    done = rows.groupBy(*PARTITION_ID).agg((F.max("offset") + 1).alias("next_offset"), F.max("timestamp").alias("reached"))
    progress = progress.unionByName(done).groupBy(*PARTITION_ID).agg(
        F.max("next_offset").alias("offset"), F.max("reached").alias("stream_time")
    )
    orders = rows.where(F.col("quantity").isNotNull()).select(*RECORD_ID, *ORDER, "reached")
    orders = split_late(orders, window_ms).records.withColumn("stream_time", F.greatest("stream_time", "reached"))
    late = F.coalesce(F.col("window_end") <= F.col("stream_time"), F.lit(False))
    behind = F.unix_millis("stream_time") - F.unix_millis("timestamp")
    out.append(_rows("late", orders.where(late).withColumn("lateness_ms", behind).drop("window_start")))

    # Sums of sums: a window's records may come in several batches.
    fresh = orders.where(~late).groupBy(*WINDOW_KEY).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("quantity").alias("quantity_sum")
    )
    held = of("open").select(*WINDOW_KEY, "order_count", "quantity_sum")
    totals = fresh.unionByName(held).groupBy(*WINDOW_KEY).agg(
        F.sum("order_count").alias("order_count"), F.sum("quantity_sum").alias("quantity_sum")
    )
    totals = totals.withColumn("avg_quantity", F.col("quantity_sum") / F.col("order_count"))
    now = progress.select(*PARTITION_ID, F.col("stream_time").alias("now"))
    totals = totals.join(F.broadcast(now), PARTITION_ID)
    closed = F.col("window_end") <= F.col("now")
    out += [_rows("window", totals.where(closed)), _rows("open", totals.where(~closed)), _rows("progress", progress)]
    return reduce(DataFrame.unionByName, out)


def start_window_average(
    records: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    *,
    window_ms: int = FIVE_SECONDS_MS,
    reach: int | None = 0,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the dashboard job: closed windows and late records go to ``output_dir``.

    ``reach`` is how many offsets a partition is read beyond a missing one before the
    job gives it up: 0 for topics, which deliver in order, and None for never.  Read the
    output with ``read_windows`` and ``read_late``, or follow it with
    ``start_dashboard_lines``.
    """

    def advance(batch: DataFrame, batch_id: int) -> None:
        # With a file open for each kind, tasks needn't sort their rows by kind.  The session is the stream's own.
        batch.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", str(len(KINDS)))
        steps = Steps(batch.sparkSession, output_dir, OUTPUT_SCHEMA)
        before, number = steps.last(), 2 * batch_id + 1
        if before < number:
            candidates = order_candidates(batch)
            if reach == 0:  # gaps don't matter, so other records don't either
                candidates = candidates.where("quantity is not null")
            steps.publish(number, next_step(steps.read(before, *CARRIED), candidates, window_ms, reach), "kind")

    writer = records.writeStream.foreachBatch(advance).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"processingTime": "1 second"})).start()


def settle_windows(spark: SparkSession, output_dir: str, *, window_ms: int = FIVE_SECONDS_MS) -> None:
    """Give up all missing offsets, so that the records waiting behind them count.

    For a stopped job whose source has ended.  Doing so twice changes nothing.
    """
    steps = Steps(spark, output_dir, OUTPUT_SCHEMA)
    last = steps.last()
    if last % 2 and last > 0:  # batches have odd numbers
        nothing = spark.createDataFrame([], steps.schema).select(*RECORD_ID, *ORDER)
        steps.publish(last + 1, next_step(steps.read(last, *CARRIED), nothing, window_ms, 0), "kind")


def restore_windows(
    state: DataFrame, positions: DataFrame, output_dir: str, *, window_ms: int = FIVE_SECONDS_MS
) -> None:
    """Begin a new job's output with the windows that an earlier job had open.

    ``state`` is what ``rebuild_window_state`` gives, and ``positions`` has the
    ``committed_offset`` of each topic partition.  A job started on ``output_dir`` with a
    new checkpoint then goes on from these positions: older records count as skipped.
    """
    end = F.timestamp_millis(F.unix_millis("window_start") + F.lit(window_ms))
    times = state.select(*PARTITION_ID, "stream_time").distinct()
    progress = positions.select(*PARTITION_ID, F.col("committed_offset").alias("offset")).join(times, PARTITION_ID, "left")
    rows = _rows("open", state.drop("stream_time").withColumn("window_end", end)).unionByName(_rows("progress", progress))
    Steps(state.sparkSession, output_dir, OUTPUT_SCHEMA).publish(0, rows, "kind")


def read_open_windows(spark: SparkSession, output_dir: str) -> DataFrame:
    """The windows that the latest step carries on, with their partition's stream time."""
    steps = Steps(spark, output_dir, OUTPUT_SCHEMA)
    state = steps.read(steps.last(), "open", "progress")
    times = state.where("kind = 'progress'").select(*PARTITION_ID, F.col("stream_time").alias("now"))
    columns = [*PARTITION_ID, "product", "window_start", "order_count", "quantity_sum"]
    return state.where("kind = 'open'").join(times, PARTITION_ID).select(*columns, F.col("now").alias("stream_time"))


def start_dashboard_lines(
    spark: SparkSession,
    windows_dir: str,
    lines_dir: str,
    checkpoint_dir: str,
    *,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Follow the dashboard job's committed output and write each closed window's line as text."""
    closed = (
        spark.readStream.schema(OUTPUT_SCHEMA)
        .parquet(windows_dir)
        .where(F.col("kind") == "window")
    )
    lines = closed.select(
        dashboard_line("window_start", "window_end", "product", "avg_quantity").alias("value")
    )
    writer = lines.writeStream.format("text").option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"processingTime": "1 second"})).start(lines_dir)


def read_windows(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_sink(spark, output_dir, OUTPUT_SCHEMA, "window").select(*WINDOW_COLUMNS)


def read_late(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_sink(spark, output_dir, OUTPUT_SCHEMA, "late").select(*LATE_COLUMNS)


def read_skipped(spark: SparkSession, output_dir: str) -> DataFrame:
    """Records that arrived after higher offsets of their partition had been processed.

    Most are copies replayed by a restarted consumer.  Others came more than the job's
    ``reach`` out of offset order, and the windows lack these orders.
    """
    skipped = read_sink(spark, output_dir, OUTPUT_SCHEMA, "skipped")
    return skipped.select("topic", "partition", "offset", "product", "quantity")


def _drain(spark: SparkSession, tables_dir: str, *, lines: bool = False) -> str:
    run = run_folder(spark, "window-average")
    stream = order_log_stream(spark, table_glob(tables_dir, "order_log"))
    once = {"availableNow": True}
    out = os.path.join(run, "out")
    start_window_average(stream, out, os.path.join(run, "checkpoint"), trigger=once).awaitTermination()
    if lines:
        start_dashboard_lines(
            spark, out, os.path.join(run, "lines"), os.path.join(run, "lines-checkpoint"), trigger=once
        ).awaitTermination()
    return run


def rebuild_window_state_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restore the dashboard job's state at its last commits into a new output, and read it back."""
    log = read_order_log(spark, table_path(tables_dir, "order_log"))
    commits = read_offset_commits(spark, table_path(tables_dir, "offset_commits"))
    positions = latest_committed_offsets(commits.where(F.col("group_id") == DEFAULT_GROUP))
    out = os.path.join(run_folder(spark, "restored-windows"), "out")
    restore_windows(rebuild_window_state(log, commits), positions, out)
    return read_open_windows(spark, out)


def stream_window_average_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the landed order log through the dashboard job and read its windows back."""
    return read_windows(spark, os.path.join(_drain(spark, tables_dir), "out"))


def stream_late_orders_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the landed order log through the dashboard job and read its late side output."""
    return read_late(spark, os.path.join(_drain(spark, tables_dir), "out"))


def stream_dashboard_lines_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the landed order log through the dashboard and line jobs and read the lines back."""
    return read_text(spark, os.path.join(_drain(spark, tables_dir, lines=True), "lines"))
