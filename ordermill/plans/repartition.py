"""Move order topics to new ones with more partitions, and translate consumer positions.

A key's records go where producers will send that key from now on, so each product stays
in one partition.  Records of several old partitions merge in order of their stream time,
which keeps the order of every old partition.  New offsets are counted in three steps,
over minutes, over equal stream times and chunks of offsets, and inside these, so neither
a busy partition nor one clock far ahead puts all records into one task.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions.partitions import key_partition
from ordermill.operators.lateness import PARTITION_ID
from ordermill.operators.ordered import offset_chunk, running_max_before
from ordermill.operators.records import distinct_records
from ordermill.plans.consumers import latest_committed_offsets
from ordermill.sources.tables import read_offset_commits, read_order_log, table_path
from ordermill.streaming.scratch import run_folder

PARTITIONS = 12
NEW = ["topic", "new_partition"]
POSITION_COLUMNS = ["group_id", *NEW, "start_offset", "records", "unread"]
MOVED_SCHEMA = (
    "partition int, offset bigint, timestamp timestamp, timestamp_type int, key binary, value binary, "
    "headers array<struct<key:string,value:binary>>, new_offset bigint, topic string, new_partition int"
)


def moved_records(log: DataFrame, partitions: int = PARTITIONS) -> DataFrame:
    """Every distinct record unchanged, with its ``new_partition`` and ``new_offset``."""
    records = distinct_records(log, "timestamp", "timestamp_type", "key", "value", "headers")
    records = running_max_before(
        records, part=PARTITION_ID, order="offset", value="timestamp", chunk=offset_chunk(), out="_earlier"
    )
    target = F.coalesce(key_partition("key", partitions), F.col("partition") % partitions)
    records = records.withColumns({
        "new_partition": target,
        "_time": F.greatest("_earlier", "timestamp"),
        "_chunk": offset_chunk(),
    }).drop("_earlier")

    place = [*NEW, "_time", "partition", "_chunk"]
    counts = records.groupBy(*place).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_minute", F.floor(F.unix_millis("_time") / 60_000))
    before = lambda window: F.coalesce(F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    minutes = counts.groupBy(*NEW, "_minute").agg(F.sum("_n").alias("_n"))
    minutes = minutes.select(*NEW, "_minute", before(Window.partitionBy(*NEW).orderBy("_minute")).alias("_minutes"))
    inside = before(Window.partitionBy(*NEW, "_minute").orderBy("_time", "partition", "_chunk"))
    counts = counts.withColumn("_inside", inside).join(minutes, [*NEW, "_minute"])
    first = counts.select(*place, (F.col("_minutes") + F.col("_inside")).alias("_first"))
    nth = F.row_number().over(Window.partitionBy(*place).orderBy("offset"))
    numbered = records.withColumn("_nth", nth).join(first, place)
    return numbered.withColumn("new_offset", F.col("_first") + F.col("_nth") - 1).drop("_time", "_chunk", "_nth", "_first")


def translated_positions(moved: DataFrame, commits: DataFrame, partitions: int = PARTITIONS) -> DataFrame:
    """Where each group starts in the new partitions so that it skips no record it hasn't read."""
    position = latest_committed_offsets(commits).select("group_id", *PARTITION_ID, "committed_offset")
    counts = moved.groupBy(*NEW).agg(F.count(F.lit(1)).alias("records"))
    open_ = moved.select(*PARTITION_ID, "offset", "new_partition", "new_offset").join(position, PARTITION_ID)
    open_ = open_.where(F.col("offset") >= F.col("committed_offset")).groupBy("group_id", *NEW).agg(
        F.min("new_offset").alias("first"), F.count(F.lit(1)).alias("unread")
    )
    groups = position.select("group_id", "topic").distinct().join(counts.select("topic").distinct(), "topic")
    grid = groups.withColumn("new_partition", F.explode(F.sequence(F.lit(0), F.lit(partitions - 1))))
    nothing = F.lit(0).cast("bigint")
    return grid.join(counts, NEW, "left").join(open_, ["group_id", *NEW], "left").select(
        "group_id",
        *NEW,
        F.coalesce("first", "records", nothing).alias("start_offset"),
        F.coalesce("records", nothing).alias("records"),
        F.coalesce("unread", nothing).alias("unread"),
    )


def repartition_topics(log: DataFrame, commits: DataFrame, folder: str, partitions: int = PARTITIONS) -> None:
    """Write the moved ``records`` and the groups' ``positions`` below ``folder``.

    Positions are only written once every new topic holds as many records as the old one.
    """
    spark, records = log.sparkSession, os.path.join(folder, "records")
    moved_records(log, partitions).write.partitionBy(*NEW).parquet(records)
    moved = spark.read.schema(MOVED_SCHEMA).parquet(records)
    old = distinct_records(log).groupBy("topic").agg(F.count(F.lit(1)).alias("old"))
    new = moved.groupBy("topic").agg(F.count(F.lit(1)).alias("new"))
    wrong = old.join(new, "topic", "full").where(~F.col("old").eqNullSafe(F.col("new"))).first()
    if wrong:
        raise ValueError(f"topic {wrong.topic} has {wrong.old} records, its new one {wrong.new}")
    translated_positions(moved, commits, partitions).write.parquet(os.path.join(folder, "positions"))


def repartition_order_topic_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move the landed topics into a new folder and read back the translated positions."""
    folder = run_folder(spark, "repartitioned-topics")
    log = read_order_log(spark, table_path(tables_dir, "order_log"))
    repartition_topics(log, read_offset_commits(spark, table_path(tables_dir, "offset_commits")), folder)
    return spark.read.parquet(os.path.join(folder, "positions")).select(*POSITION_COLUMNS)
