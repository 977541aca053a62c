"""Merge each run's final product windows into a durable results table.

A final window can no longer change: any later record for it is late and
dropped.  So a run over a longer stretch of the same partitions produces the
same rows for every window an earlier run already reported, and the merge
only needs to insert windows whose key is not in the table yet.  Re-running
a run, or running over overlapping input, adds nothing and changes nothing.
The table is partitioned by topic and window date, and a run reads back
only the dates its new windows fall on, so the check does not grow with the
table's history.  The insert is one append job, committed atomically by
Spark's file commit protocol.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.text import utc_date
from ordermill.plans.windows import WINDOW_COLUMNS, window_average_final
from ordermill.sources.tables import read_order_log, table_path
from ordermill.streaming.scratch import run_folder, scratch_root

RESULT_KEY = ["topic", "partition", "product", "window_start"]
RESULT_SCHEMA = (
    "partition int, product string, window_start timestamp, window_end timestamp, "
    "order_count bigint, quantity_sum double, avg_quantity double, topic string, window_date date"
)


def read_results(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The results table, or None when it does not exist yet."""
    try:
        return spark.read.schema(RESULT_SCHEMA).parquet(table_dir).select(*WINDOW_COLUMNS)
    except AnalysisException:
        return None


def _dated(windows: DataFrame) -> DataFrame:
    return windows.select(*WINDOW_COLUMNS).withColumn("window_date", utc_date("window_start"))


def merge_final_windows(spark: SparkSession, windows: DataFrame, table_dir: str) -> None:
    """Insert the final windows whose key is not yet in the table at ``table_dir``."""
    dated = _dated(windows)
    try:
        stored = spark.read.schema(RESULT_SCHEMA).parquet(table_dir)
    except AnalysisException:
        stored = None
    if stored is not None:
        # Compute the run's windows once (into the session's checkpoint
        # folder); only the dates they span can hold their keys, so the
        # stored table is read through a partition filter on that range.
        scratch_root(spark)
        dated = dated.checkpoint()
        low, high = dated.agg(F.min("window_date"), F.max("window_date")).first()
        if low is not None:
            existing = stored.where(F.col("window_date").between(low, high)).select(*RESULT_KEY)
            dated = dated.join(existing, RESULT_KEY, "left_anti")
    dated.write.mode("append").partitionBy("topic", "window_date").parquet(table_dir)


def window_results_upsert_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the whole log's final windows into a new results table twice; read it back.

    The second merge must find every window already present and add nothing.
    """
    table_dir = os.path.join(run_folder(spark, "window-results"), "table")
    log = read_order_log(spark, table_path(tables_dir, "order_log"))
    for _ in range(2):
        merge_final_windows(spark, window_average_final(log), table_dir)
    return read_results(spark, table_dir)
