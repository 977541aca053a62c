"""Explicit schemas and batch readers for the three landed tables.

Reading with a fixed schema (never inference) keeps every job's input stable
and lets Spark prune columns and push filters into the parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# One row per record read from an order topic, as a consumer lands it.
ORDER_LOG_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestamp_type", T.IntegerType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField(
            "headers",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("key", T.StringType(), True),
                        T.StructField("value", T.BinaryType(), True),
                    ]
                ),
                True,
            ),
            True,
        ),
    ]
)

# One row per send attempt reported by a producer's delivery callback.
SEND_RECEIPTS_SCHEMA = T.StructType(
    [
        T.StructField("receipt_id", T.LongType(), True),
        T.StructField("client_id", T.StringType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("sent_at", T.TimestampType(), True),
        T.StructField("acked_at", T.TimestampType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)

# One row per offset commit of a consumer group for one topic partition.
OFFSET_COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("committed_offset", T.LongType(), True),
        T.StructField("commit_time", T.TimestampType(), True),
        T.StructField("member_id", T.StringType(), True),
        T.StructField("metadata", T.StringType(), True),
    ]
)


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under a folder of ``<name>.parquet`` tables."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_order_log(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a landed order log with the record schema."""
    return spark.read.schema(ORDER_LOG_SCHEMA).parquet(path)


def read_send_receipts(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of the producers' delivery receipts."""
    return spark.read.schema(SEND_RECEIPTS_SCHEMA).parquet(path)


def read_offset_commits(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of the consumer groups' offset commit log."""
    return spark.read.schema(OFFSET_COMMITS_SCHEMA).parquet(path)
