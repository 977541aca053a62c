"""Publishing keyed records: to a Kafka topic, or to a folder laid out like one.

Records with equal keys go to one output partition, in their source order,
as a keyed producer would place them.  A key holding a large share of the
records therefore fills one partition; that is the contract of keyed
topics, not an accident of the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish_to_folder(
    records: DataFrame, folder: str, partitions: int, order: list[str] | None = None
) -> None:
    """Write ``records`` (with ``key`` and ``value``) so that equal keys share one file partition.

    ``order`` (default topic, partition, offset) is kept within each output
    partition.
    """
    order = order or ["topic", "partition", "offset"]
    (
        records.repartition(partitions, "key")
        .sortWithinPartitions(*order)
        .write.parquet(folder)
    )


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder)


def publish_to_kafka(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send ``key`` and ``value`` as UTF-8 bytes to ``topic``; Kafka places equal keys together.

    Needs Spark's Kafka connector on the classpath.
    """
    (
        records.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
