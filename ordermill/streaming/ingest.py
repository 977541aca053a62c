"""Land raw order records into a de-duplicated table partitioned by topic and day.

The table keeps every record field unchanged (key, value and header values
stay bytes) and adds ``event_date``, the UTC date of the record timestamp.
Records are de-duplicated by identity in the state store, and each batch is published
as one step, once, so restarts neither lose nor repeat records.  A batch's records are
dealt out by topic, day and a few lots, so it leaves at most that many files for a topic
and day; ``streaming.landed`` reads the table and merges its small files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.text import utc_date
from ordermill.operators.records import RECORD_ID
from ordermill.streaming.landed import read_bronze
from ordermill.streaming.scratch import run_folder
from ordermill.streaming.sources import order_log_stream, table_glob
from ordermill.streaming.steps import Steps


def start_order_ingest(
    records: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    *,
    files_per_day: int = 4,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start landing a stream of order records into ``table_dir``.

    Each batch writes up to ``files_per_day`` files for a topic and day; raise it where a
    batch holds more of one day than as many tasks can write.
    """
    landed = records.dropDuplicates(RECORD_ID).withColumn("event_date", utc_date("timestamp"))
    lot = F.pmod(F.xxhash64("partition", "offset"), F.lit(files_per_day))
    landed = landed.repartition("topic", "event_date", lot)

    def publish(batch: DataFrame, batch_id: int) -> None:
        steps = Steps(batch.sparkSession, table_dir, "")
        if steps.last() < batch_id:
            steps.publish(batch_id, batch, "topic", "event_date")

    writer = landed.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def order_ingest_bronze_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the order log through the ingest stream and read the table back."""
    run = run_folder(spark, "order-ingest")
    query = start_order_ingest(
        order_log_stream(spark, table_glob(tables_dir, "order_log")),
        os.path.join(run, "table"),
        os.path.join(run, "checkpoint"),
        trigger={"availableNow": True},
    )
    query.awaitTermination()
    return read_bronze(spark, os.path.join(run, "table"))


# The landed table as a DuckDB statement: one row per distinct record, with its UTC date.
ORDER_INGEST_BRONZE_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp", timestamp_type, key, value, headers,
       CAST(timezone('UTC', "timestamp") AS DATE) AS event_date
FROM order_log"""
