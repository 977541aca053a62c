"""The dashboard average on the processing clock, as the live job runs it.

Each record is stamped with the time the job reads it, and the average is
taken per topic, product and 5-second window of that stamp.  Spark stamps a
whole micro-batch with one instant, so live use needs a trigger interval well
below the window size.  Windows keep changing while records arrive, so each
batch appends the windows it updated to a changelog, and the current value of
a window is its row from the latest batch.  The watermark on the processing
stamp lets Spark drop the state of windows that can no longer change.

``start_processing_time_lines`` instead reports every window once, after it has
closed, as the dashboard's text line.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.formats import dashboard_line
from ordermill.functions.text import good_quantity_value, is_good_quantity, utf8
from ordermill.operators.records import RECORD_ID
from ordermill.streaming.scratch import run_folder
from ordermill.streaming.sinks import append_changelog, read_changelog
from ordermill.streaming.sources import order_log_stream, table_glob

WINDOW_ID = ["topic", "product", "window_start"]
PROCESSING_COLUMNS = [
    "topic", "product", "window_start", "window_end", "order_count", "quantity_sum", "avg_quantity",
]


def _windows(records: DataFrame, window: str, replay_horizon: str) -> DataFrame:
    value = utf8("value")
    stamped = (
        records.where(F.col("key").isNotNull() & is_good_quantity(value))
        .select(*RECORD_ID, utf8("key").alias("product"), good_quantity_value(value).alias("quantity"))
        .withColumn("processed_at", F.current_timestamp())
        .withWatermark("processed_at", replay_horizon)
        .dropDuplicatesWithinWatermark(RECORD_ID)
    )
    return (
        stamped.groupBy("topic", "product", F.window("processed_at", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("quantity").alias("quantity_sum"))
        .select(
            "topic",
            "product",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "order_count",
            "quantity_sum",
            (F.col("quantity_sum") / F.col("order_count")).alias("avg_quantity"),
        )
    )


def _line() -> Column:
    return dashboard_line("window_start", "window_end", "product", "avg_quantity")


def start_processing_time_average(
    records: DataFrame,
    changelog_dir: str,
    checkpoint_dir: str,
    *,
    window: str = "5 seconds",
    replay_horizon: str = "10 minutes",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the processing-time dashboard; window updates go to ``changelog_dir``.

    A record replayed within ``replay_horizon`` of its first reading is
    counted once; the horizon bounds the de-duplication state.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        append_changelog(batch, changelog_dir, batch_id, WINDOW_ID)

    writer = (
        _windows(records, window, replay_horizon).writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
    )
    return writer.trigger(**(trigger or {"processingTime": "1 second"})).start()


def start_processing_time_lines(
    records: DataFrame,
    lines_dir: str,
    checkpoint_dir: str,
    *,
    window: str = "5 seconds",
    replay_horizon: str = "0 seconds",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the dashboard that writes one text line for each closed processing-time window.

    A window closes when a later record is read after its end.  Live topics
    deliver a record once; for sources that repeat records, a longer
    ``replay_horizon`` recognises the copies and delays every line by as much.
    """
    lines = _windows(records, window, replay_horizon).select(_line().alias("value"))
    writer = lines.writeStream.outputMode("append").format("text").option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"processingTime": "1 second"})).start(lines_dir)


def processing_time_final_average_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the order log on the processing clock; one line for each window.

    The replay's end closes all windows, so each is reported once, with its last value.
    """
    windows = processing_time_window_average_from_tables(spark, tables_dir)
    return windows.select("topic", "product", "window_start", _line().alias("line"))


def processing_time_window_average_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the order log through the processing-time dashboard and read its windows."""
    run = run_folder(spark, "processing-time-average")
    query = start_processing_time_average(
        order_log_stream(spark, table_glob(tables_dir, "order_log")),
        os.path.join(run, "changelog"),
        os.path.join(run, "checkpoint"),
        trigger={"availableNow": True},
    )
    query.awaitTermination()
    return read_processing_time_windows(spark, os.path.join(run, "changelog"))


def read_processing_time_windows(spark: SparkSession, changelog_dir: str) -> DataFrame:
    """The current value of every processing-time window in the changelog."""
    schema = (
        "topic string, product string, window_start timestamp, window_end timestamp, "
        "order_count bigint, quantity_sum double, avg_quantity double"
    )
    return read_changelog(spark, changelog_dir, schema, WINDOW_ID).select(
        *PROCESSING_COLUMNS
    )
