"""The landed order table: reading it, and merging the small files that landing leaves.

Landing publishes each batch as a step, a folder ``step=N`` parted by topic and day.
Merging writes the records of a topic and day with too many files anew, into a step with
a negative number.  Readers don't look there until a list of the folders that now make up
the table is published, which happens at once.  They read what the latest list names and
the batches after it, so they see a record's old file or its new one, never both or neither.

Landing knows nothing of this and goes on from its checkpoint.  Files are never changed or
removed: a reader that began before the merge ends as it began.  Folders that the latest
list doesn't name may be deleted when no such reader is left.  Run one merge at a time.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.sources.tables import ORDER_LOG_SCHEMA
from ordermill.streaming.scratch import scratch_root
from ordermill.streaming.steps import Steps, numbered_folders

BRONZE_SCHEMA = T.StructType(ORDER_LOG_SCHEMA.fields + [T.StructField("event_date", T.DateType())])
BRONZE_COLUMNS = BRONZE_SCHEMA.names
DAY = ["topic", "event_date"]
TARGET_BYTES = 128 << 20
DAYS_AT_ONCE = 1000  # topics and days merged by one Spark job

#: What a folder holds, and the last landed batch that the list takes into account.
LIST_SCHEMA = "folder string, topic string, event_date date, records bigint, files bigint, bytes bigint, last_batch bigint"


def _lists(spark: SparkSession, table_dir: str) -> Steps:
    return Steps(spark, f"{table_dir}/_folders", LIST_SCHEMA)


def _latest_list(spark: SparkSession, table_dir: str) -> tuple[DataFrame, int]:
    """The table's folders when it was last merged, and the last batch among them."""
    lists = _lists(spark, table_dir)
    if (number := lists.last()) < 0:
        return spark.createDataFrame([], LIST_SCHEMA), -1
    folders = spark.read.schema(LIST_SCHEMA).parquet(f"{lists.folder}/step={number}")
    return folders, folders.agg(F.max("last_batch")).first()[0]


def _read(spark: SparkSession, table_dir: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], BRONZE_SCHEMA)
    paths = [f"{table_dir}/{folder}" for folder in folders]
    return spark.read.schema(BRONZE_SCHEMA).option("basePath", table_dir).parquet(*paths)


def _batches_after(spark: SparkSession, table_dir: str, last: int) -> list[int]:
    return [number for number in numbered_folders(spark, table_dir, "step") if number > last]


def read_bronze(spark: SparkSession, table_dir: str) -> DataFrame:
    """The landed table, with the record schema and ``event_date``.

    A folder without steps, such as a batch job writes, is read whole.
    """
    listed, last = _latest_list(spark, table_dir)
    batches = _batches_after(spark, table_dir, last)
    if last < 0 and not batches:
        return spark.read.schema(BRONZE_SCHEMA).parquet(table_dir).select(*BRONZE_COLUMNS)
    folders = [unquote(row.folder) for row in listed.select("folder").collect()]  # a few for each topic and day
    return _read(spark, table_dir, folders + [f"step={n}" for n in batches]).select(*BRONZE_COLUMNS)


def _measured(records: DataFrame, last_batch: int) -> DataFrame:
    """One row for each folder of landed records; only the files' footers are read."""
    files = records.groupBy(*DAY, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"))
    folder = F.regexp_extract("path", "(step=[^/]*/topic=[^/]*/event_date=[^/]*)/[^/]*$", 1).alias("folder")
    return files.agg(F.count(F.lit(1)).alias("records")).groupBy(folder, *DAY).agg(
        F.sum("records").alias("records"),
        F.count(F.lit(1)).alias("files"),
        F.sum("size").alias("bytes"),
        F.lit(last_batch).cast("bigint").alias("last_batch"),
    )


def table_folders(spark: SparkSession, table_dir: str) -> DataFrame:
    """The folders that make up the table now, with their records, files and bytes."""
    listed, last = _latest_list(spark, table_dir)
    batches = _batches_after(spark, table_dir, last)
    if not batches:
        return listed
    landed = _measured(_read(spark, table_dir, [f"step={n}" for n in batches]), batches[-1])
    return listed.withColumn("last_batch", F.lit(batches[-1]).cast("bigint")).unionByName(landed)


def _by_day(folders: DataFrame) -> DataFrame:
    return folders.groupBy(*DAY).agg(*[F.sum(c).alias(c) for c in ("records", "files", "bytes")])


def _merged(folders: DataFrame, crowded: list[Row], table_dir: str, target: int) -> DataFrame:
    """The table's folders after the ``crowded`` topics and days have been written anew."""
    spark, lots, first = folders.sparkSession, [], 0
    for day in crowded:
        files = -(-day.bytes // target)
        lots.append((day.topic, day.event_date, first, files))
        first += files
    days = F.broadcast(spark.createDataFrame(lots, "topic string, event_date date, first bigint, files bigint"))
    old = folders.join(days.select(*DAY), DAY).select("folder", "last_batch").collect()
    records = _read(spark, table_dir, [unquote(row.folder) for row in old]).join(days, DAY)
    # Each new file has a task of its own, so a busy day is written by many.
    task = F.col("first") + F.pmod(F.xxhash64("partition", "offset"), F.col("files"))
    records = records.repartitionById(first, task.cast("int")).select(*BRONZE_COLUMNS)
    records = records.sortWithinPartitions(*DAY, "partition", "offset")
    number = min(0, *numbered_folders(spark, table_dir, "step")) - 1
    Steps(spark, table_dir, "").publish(number, records, *DAY)
    new = _measured(_read(spark, table_dir, [f"step={number}"]), old[0].last_batch)
    return folders.join(days.select(*DAY), DAY, "left_anti").unionByName(new)


def compact_landed_orders(spark: SparkSession, table_dir: str, target: int = TARGET_BYTES) -> DataFrame:
    """Merge small files until no topic and day has more than ``1 + 2 * bytes / target``.

    Returns each topic and day with its ``records``, the number of its files before and
    after, and ``bytes_after``.  A day is only written anew when it has about twice the
    files it needs, so a few late records don't cost a rewrite of a large day, and a
    second run finds nothing to do.
    """
    scratch_root(spark)
    before = folders = table_folders(spark, table_dir).checkpoint()
    crowded = F.col("files") > 1 + 2 * F.col("bytes") / F.lit(target)
    while days := _by_day(folders).where(crowded).limit(DAYS_AT_ONCE).collect():
        folders = _merged(folders, days, table_dir, target).checkpoint()
    if folders is not before:
        lists = _lists(spark, table_dir)
        lists.publish(lists.last() + 1, folders)
    old = _by_day(before).select(*DAY, "records", F.col("files").alias("files_before"))
    new = _by_day(folders).select(*DAY, F.col("files").alias("files_after"), F.col("bytes").alias("bytes_after"))
    return old.join(new, DAY)
