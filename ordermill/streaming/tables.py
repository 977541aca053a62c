"""Continuously maintained tables: consumer positions and product totals.

Both are small keyed tables (one row per group partition, one per product)
kept current by a streaming aggregate.  Inputs are de-duplicated in the
state store first, so a repeated row never counts twice.  Each batch appends
the rows it changed to a changelog (update mode); the table is the latest
row per key (``read_positions``, ``read_totals``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.text import good_quantity_value, is_good_quantity, utf8
from ordermill.operators.records import RECORD_ID
from ordermill.plans.consumers import COMMIT_ID, GROUP_PARTITION
from ordermill.streaming.scratch import run_folder
from ordermill.streaming.sinks import append_changelog, read_changelog
from ordermill.streaming.sources import offset_commits_stream, order_log_stream, table_glob

POSITION_COLUMNS = GROUP_PARTITION + ["committed_offset", "commit_time", "commits"]
TOTAL_COLUMNS = ["product", "order_count", "quantity_sum", "avg_quantity", "first_seen", "last_seen"]


POSITIONS_SCHEMA = (
    "group_id string, topic string, partition int, committed_offset bigint, "
    "commit_time timestamp, commits bigint"
)
TOTALS_SCHEMA = (
    "product string, order_count bigint, quantity_sum double, avg_quantity double, "
    "first_seen timestamp, last_seen timestamp"
)


def _append_to(table_dir: str, key: list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        append_changelog(batch, table_dir, batch_id, key)

    return write


def read_positions(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_changelog(spark, table_dir, POSITIONS_SCHEMA, GROUP_PARTITION).select(*POSITION_COLUMNS)


def read_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_changelog(spark, table_dir, TOTALS_SCHEMA, ["product"]).select(*TOTAL_COLUMNS)


def start_commit_positions(
    commits: DataFrame, table_dir: str, checkpoint_dir: str, *, trigger: dict | None = None
) -> StreamingQuery:
    """Keep ``table_dir`` equal to each group's latest position per topic partition."""
    positions = (
        commits.select(*COMMIT_ID)
        .dropDuplicates(COMMIT_ID)
        .groupBy(*GROUP_PARTITION)
        .agg(
            F.max(F.struct("commit_time", "committed_offset")).alias("latest"),
            F.count(F.lit(1)).alias("commits"),
        )
        .select(
            *GROUP_PARTITION,
            F.col("latest.committed_offset").alias("committed_offset"),
            F.col("latest.commit_time").alias("commit_time"),
            "commits",
        )
    )
    writer = (
        positions.writeStream.outputMode("update")
        .foreachBatch(_append_to(table_dir, GROUP_PARTITION))
        .option("checkpointLocation", checkpoint_dir)
    )
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def start_product_totals(
    records: DataFrame, table_dir: str, checkpoint_dir: str, *, trigger: dict | None = None
) -> StreamingQuery:
    """Keep ``table_dir`` equal to running order totals per product."""
    value = utf8("value")
    orders = (
        records.where(F.col("key").isNotNull() & is_good_quantity(value))
        .select(*RECORD_ID, "timestamp", utf8("key").alias("product"), good_quantity_value(value).alias("quantity"))
        .dropDuplicates(RECORD_ID)
    )
    totals = (
        orders.groupBy("product")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("quantity").alias("quantity_sum"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .withColumn("avg_quantity", F.col("quantity_sum") / F.col("order_count"))
        .select(*TOTAL_COLUMNS)
    )
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(_append_to(table_dir, ["product"]))
        .option("checkpointLocation", checkpoint_dir)
    )
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def stream_commit_positions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the commit log through the positions stream and read the table back."""
    run = run_folder(spark, "commit-positions")
    query = start_commit_positions(
        offset_commits_stream(spark, table_glob(tables_dir, "offset_commits")),
        os.path.join(run, "table"),
        os.path.join(run, "checkpoint"),
        trigger={"availableNow": True},
    )
    query.awaitTermination()
    return read_positions(spark, os.path.join(run, "table"))


def stream_product_totals_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the order log through the product-totals stream and read the table back."""
    run = run_folder(spark, "product-totals")
    query = start_product_totals(
        order_log_stream(spark, table_glob(tables_dir, "order_log")),
        os.path.join(run, "table"),
        os.path.join(run, "checkpoint"),
        trigger={"availableNow": True},
    )
    query.awaitTermination()
    return read_totals(spark, os.path.join(run, "table"))
