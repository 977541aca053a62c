"""Publishing jobs: orders that never landed, and real sales as orders.

Both write keyed records to a folder laid out like a topic, with equal keys in one
partition, and keep what they can't publish beside it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.formats import java_double_text, receipt_line
from ordermill.operators.records import RECORD_ID, distinct_records
from ordermill.plans.sql import java_double_sql
from ordermill.sources.tables import read_order_log, read_send_receipts, table_path
from ordermill.streaming.scratch import run_folder
from ordermill.streaming.steps import Steps

SEND = ["client_id", "topic", "key", "value", "sent_at"]
SENT_SCHEMA = "client_id string, topic string, key string, value string, sent_at timestamp, kind string"
LOST_SCHEMA = (
    "client_id string, topic string, key string, value string, sent_at timestamp, "
    "attempts bigint, acknowledged boolean, maybe_written boolean"
)
MINUTE_MS = 60_000


def _digest(*columns: Column | str) -> Column:
    return F.xxhash64(*columns)


def recover_lost_orders(receipts: DataFrame, log: DataFrame) -> DataFrame:
    """Sends that never landed, with their attempts and whether the log may hold them after all.

    A send is one order and its retries.  ``maybe_written`` tells that some record which no
    acknowledgement accounts for has its topic, key and value and fits it in time.
    """
    receipts = receipts.withColumn("_send", _digest(*SEND))
    failed, acked = receipts.where(F.col("error").isNotNull()), receipts.where(F.col("error").isNull())
    # Most sends landed at once.  Only those with a receipt that leads to no record are looked at in full.
    # Packed files make a long log look small, so the hints keep its record ids from being broadcast.
    absent = acked.select(*RECORD_ID, "_send").join(log.select(*RECORD_ID).hint("merge"), RECORD_ID, "left_anti")
    doubtful = failed.select("_send").unionByName(absent.select("_send")).distinct()
    rows = receipts.join(doubtful, "_send", "left_semi")
    missing = absent.distinct().withColumn("_missing", F.lit(True))
    same_record = [F.col(f"r.{c}").eqNullSafe(F.col(f"m.{c}")) for c in (*RECORD_ID, "_send")]
    rows = rows.alias("r").join(missing.alias("m"), same_record, "left").select("r.*", "_missing")
    sends = rows.groupBy(*SEND).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.col("error").isNull()).alias("acknowledged"),
        F.max("acked_at").alias("_until"),
        F.count_if(F.col("error").isNull() & F.col("_missing").isNull()).alias("_hits"),
    )
    lost = sends.where("_hits = 0").withColumn(
        "_same", _digest("topic", F.col("key").cast("binary"), F.col("value").cast("binary"))
    )

    unclaimed = log.join(acked.select(*RECORD_ID).hint("merge"), RECORD_ID, "left_anti")
    loose = distinct_records(unclaimed, "timestamp", "timestamp_type", "key", "value").select(
        _digest("topic", "key", "value").alias("_same"),
        F.col("topic").alias("_topic"), F.col("key").alias("_key"), F.col("value").alias("_value"),
        F.col("timestamp").alias("_time"), F.col("timestamp_type").alias("_type"),
        F.floor(F.unix_millis("timestamp") / MINUTE_MS).alias("_minute"),
    )
    # Equal orders are common, so they only meet in the minutes from a send to its last callback.
    first, last = (F.floor(F.unix_millis(c) / MINUTE_MS) for c in ("sent_at", "_until"))
    asked = lost.withColumn("_minute", F.explode(F.sequence(first, F.greatest(first, last))))
    create_time = (F.col("_type") == 0) & (F.col("_time") == F.col("sent_at"))
    append_time = (F.col("_type") == 1) & F.col("_time").between(F.col("sent_at"), F.col("_until"))
    fits = (
        (F.col("topic") == F.col("_topic"))
        & F.col("key").cast("binary").eqNullSafe(F.col("_key"))
        & F.col("value").cast("binary").eqNullSafe(F.col("_value"))
        & (create_time | append_time)
    )
    near = (F.col("a._same") == F.col("l._same")) & (F.col("a._minute") == F.col("l._minute"))
    found = asked.alias("a").join(loose.alias("l"), near & fits, "left")
    return found.groupBy(*SEND, "attempts", "acknowledged").agg(F.max(F.col("_topic").isNotNull()).alias("maybe_written"))


def publish_recovered(sends: DataFrame, folder: str) -> None:
    """Publish the sends that were surely not written; the others are kept as ``kind`` = unsure.

    A later run on the same folder only adds sends that it doesn't hold yet.
    """
    steps = Steps(sends.sparkSession, folder, SENT_SCHEMA)
    last = steps.last()
    kind = F.when(F.col("maybe_written"), "unsure").otherwise("published")
    rows = sends.select(*SEND, kind.alias("kind"))
    if last >= 0:
        known = sends.sparkSession.read.schema(SENT_SCHEMA).parquet(folder).alias("k")
        rows = rows.alias("r").join(known, [F.col(f"r.{c}").eqNullSafe(F.col(f"k.{c}")) for c in SEND], "left_anti")
    steps.publish(last + 1, rows.repartition("key").sortWithinPartitions("sent_at"), "kind")


def order_lines(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Each sold line as a record: ``order_key``, product name as ``key`` and quantity text as ``value``.

    Lines without a quantity or a product name have a null key or value.
    """
    names = parts.select(F.col("p_partkey").alias("l_partkey"), F.col("p_name").alias("key"))
    return lines.select("l_orderkey", "l_partkey", "l_quantity").join(names, "l_partkey", "left").select(
        F.col("l_orderkey").alias("order_key"), "key", java_double_text("l_quantity").alias("value")
    )


def publish_order_lines(lines: DataFrame, parts: DataFrame, folder: str, partitions: int = 8) -> None:
    """Publish sold lines below ``folder``: ``records``, a receipt line for each in ``receipts``, the rest in ``set_aside``."""
    rows = order_lines(lines, parts)
    usable = F.col("key").isNotNull() & F.col("value").isNotNull()
    target = F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int")
    records = rows.where(usable).withColumn("partition", target).repartition(partitions, "partition")
    records.write.partitionBy("partition").parquet(os.path.join(folder, "records"))
    written = read_order_lines(rows.sparkSession, folder)
    written.select(receipt_line("key", "value").alias("value")).write.text(os.path.join(folder, "receipts"))
    rows.where(~usable).write.parquet(os.path.join(folder, "set_aside"))


def read_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    schema = "order_key bigint, key string, value string, partition int"
    return spark.read.schema(schema).parquet(os.path.join(folder, "records"))


# --- entry points over a folder of tables -------------------------------------------------


def recover_lost_orders_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the lost sends, and publish those that were surely not written to a new folder.

    The list is written first, so that the tables are searched once for both.
    """
    receipts = read_send_receipts(spark, table_path(tables_dir, "send_receipts"))
    folder = run_folder(spark, "recovered-orders")
    found = os.path.join(folder, "lost")
    recover_lost_orders(receipts, read_order_log(spark, table_path(tables_dir, "order_log"))).write.parquet(found)
    sends = spark.read.schema(LOST_SCHEMA).parquet(found)
    publish_recovered(sends, os.path.join(folder, "orders"))
    return sends


def publish_order_lines_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the tables' sold lines to a new folder and read back its records."""
    folder = run_folder(spark, "order-lines")
    lines, parts = (spark.read.parquet(table_path(tables_dir, name)) for name in ("lineitem", "part"))
    publish_order_lines(lines, parts, folder, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return read_order_lines(spark, folder)


# --- The same results in DuckDB SQL ----------------------------------------------------------

RECOVER_LOST_ORDERS_SQL = """
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", timestamp_type, key, value FROM order_log),
acked AS (SELECT * FROM send_receipts WHERE error IS NULL),
hit AS (SELECT DISTINCT receipt_id FROM acked JOIN rec USING (topic, "partition", "offset")),
loose AS (SELECT * FROM rec WHERE NOT EXISTS (SELECT 1 FROM acked a WHERE a.topic = rec.topic
          AND a."partition" = rec."partition" AND a."offset" = rec."offset")),
s AS (SELECT client_id, topic, key, value, sent_at, count(*) AS attempts, bool_or(error IS NULL) AS acknowledged,
             max(acked_at) AS until
      FROM send_receipts LEFT JOIN hit USING (receipt_id)
      GROUP BY ALL HAVING count(hit.receipt_id) = 0)
SELECT client_id, topic, key, value, sent_at, attempts, acknowledged,
       EXISTS (SELECT 1 FROM loose l WHERE l.topic = s.topic AND l.key IS NOT DISTINCT FROM encode(s.key)
               AND l.value IS NOT DISTINCT FROM encode(s.value)
               AND CASE l.timestamp_type WHEN 0 THEN l."timestamp" = s.sent_at
                        ELSE l."timestamp" BETWEEN s.sent_at AND s.until END) AS maybe_written
FROM s"""

# Without the partition, which is free.
PUBLISHED_LINES_SQL = f"""
SELECT l_orderkey AS order_key, p_name AS key, {java_double_sql("l_quantity")} AS value
FROM lineitem JOIN part ON p_partkey = l_partkey WHERE l_quantity IS NOT NULL AND p_name IS NOT NULL"""
