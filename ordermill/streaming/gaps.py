"""Missing offsets, found while records land.

The job keeps the runs of consecutive offsets that have arrived, for each topic
partition and chunk of offsets.  A batch only touches the chunks that its records lie
in, and a busy partition's chunks are spread over many tasks.  What lies between the
runs is missing; records that arrive late make runs grow together, which shrinks,
splits or removes a gap.  Copies of a record change nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.operators.lateness import PARTITION_ID
from ordermill.operators.ordered import offset_chunk
from ordermill.operators.records import RECORD_ID
from ordermill.streaming.scratch import run_folder
from ordermill.streaming.sinks import append_changelog, read_changelog
from ordermill.streaming.sources import order_log_stream, table_glob

CHUNK = [*PARTITION_ID, "chunk"]
RUNS_SCHEMA = "topic string, partition int, chunk bigint, runs array<struct<first:bigint,last:bigint>>"


def read_runs(spark: SparkSession, table_dir: str) -> DataFrame:
    """The runs of offsets that have arrived, by topic partition and chunk."""
    return read_changelog(spark, table_dir, RUNS_SCHEMA, CHUNK)


def grown_runs(known: DataFrame, records: DataFrame) -> DataFrame:
    """The runs of every chunk that ``records`` lie in, with their offsets added."""
    fresh = records.select(*RECORD_ID).distinct().withColumn("chunk", offset_chunk())
    touched = known.join(fresh.select(*CHUNK).distinct(), CHUNK, "left_semi")
    pieces = touched.select(*CHUNK, F.inline("runs")).unionByName(
        fresh.select(*CHUNK, F.col("offset").alias("first"), F.col("offset").alias("last"))
    )
    in_order = Window.partitionBy(*CHUNK).orderBy("first", "last")
    so_far = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first") > so_far + 1, F.lit(True)).cast("int")
    runs = pieces.withColumn("apart", apart).withColumn("run", F.sum("apart").over(in_order))
    runs = runs.groupBy(*CHUNK, "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return runs.groupBy(*CHUNK).agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("runs"))


def start_offset_gaps(
    records: DataFrame, table_dir: str, checkpoint_dir: str, *, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the table in ``table_dir`` current with the offsets that arrive; read it with ``read_offset_gaps``."""

    def grow(batch: DataFrame, batch_id: int) -> None:
        append_changelog(grown_runs(read_runs(batch.sparkSession, table_dir), batch), table_dir, batch_id, CHUNK)

    writer = records.writeStream.foreachBatch(grow).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def read_offset_gaps(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each maximal run of offsets missing so far: ``gap_start``, ``gap_end`` and ``missing``."""
    runs = read_runs(spark, table_dir)
    before = F.lag(F.element_at("runs", -1)["last"]).over(Window.partitionBy(*PARTITION_ID).orderBy("chunk"))
    # Inside a chunk each run follows the one before it; the first follows the chunk before.
    pairs = runs.withColumn("before", before).select(
        *PARTITION_ID, F.posexplode("runs").alias("place", "run"), "before", "runs"
    )
    last = F.when(F.col("place") == 0, F.col("before")).otherwise(F.try_element_at("runs", F.col("place"))["last"])
    gaps = pairs.select(*PARTITION_ID, (last + 1).alias("gap_start"), (F.col("run.first") - 1).alias("gap_end"))
    return gaps.where("gap_start <= gap_end").withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1)


def stream_offset_gaps_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the order log as a stream and list the offsets that never arrived."""
    run = run_folder(spark, "offset-gaps")
    table = os.path.join(run, "table")
    start_offset_gaps(
        order_log_stream(spark, table_glob(tables_dir, "order_log")),
        table,
        os.path.join(run, "checkpoint"),
        trigger={"availableNow": True},
    ).awaitTermination()
    return read_offset_gaps(spark, table)
