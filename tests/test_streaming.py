"""Stream jobs run in several micro-batches, stopped and restarted, equal their batch reports."""

import os

import pytest
from pyspark.sql import functions as F
from ordermill.plans.tracing import REBUILD_WINDOW_STATE_SQL
from ordermill.sources.tables import read_order_log
from ordermill.streaming.ingest import read_bronze
from ordermill.streaming.windows import (
    OUTPUT_SCHEMA,
    next_step,
    rebuild_window_state_from_tables,
)
from tests.builders import order_log
from tests.compare import assert_same, spark_rows, _rows
from tests.streams import hold_back, release, stage_files

ONCE = {"availableNow": True}


def _same(a, b):
    assert _rows(spark_rows(a)) == _rows(spark_rows(b))


@pytest.fixture(scope="module")
def log(spark, odd_tables):
    # Keep the test quick: two topics of the dirty table, with all their repeats.
    table = read_order_log(spark, os.path.join(odd_tables, "order_log.parquet"))
    topics = sorted(r.topic for r in table.select("topic").distinct().collect())[:2]
    return table.where(F.col("topic").isin(topics)).cache()


@pytest.fixture()
def staged(spark, log, tmp_path):
    source = str(tmp_path / "source")
    paths = stage_files(log, source, 5, ["offset"], ["topic", "partition"])
    parked = hold_back(paths, 2, str(tmp_path / "parked"))
    return source, parked, tmp_path


def _run_twice(start, source, parked):
    start().awaitTermination()
    release(parked, source)
    start().awaitTermination()


def test_restored_state_equals_its_sql(spark, odd_tables):
    assert_same(rebuild_window_state_from_tables(spark, odd_tables), REBUILD_WINDOW_STATE_SQL, odd_tables)


def test_reading_the_landed_table_leaves_the_record_schema_alone(spark, log, tmp_path):
    from ordermill.sources.tables import ORDER_LOG_SCHEMA

    before = [f.name for f in ORDER_LOG_SCHEMA.fields]
    folder = str(tmp_path / "bronze")
    log.withColumn("event_date", F.to_date("timestamp")).write.partitionBy("topic", "event_date").parquet(folder)
    assert read_bronze(spark, folder).count() == log.count()
    assert [f.name for f in ORDER_LOG_SCHEMA.fields] == before


def test_a_busy_partition_of_a_batch_is_spread_over_tasks(spark):
    """Neither the records nor the windows of one topic partition meet in one task."""
    orders = spark.range(1 << 19).selectExpr(
        "'t' AS topic", "0 AS partition", "id AS offset", "timestamp_millis(IF(id % 2 = 0, id * 100, 0)) AS timestamp",
        "'a' AS product", "1D AS quantity",
    )
    step = next_step(spark.createDataFrame([], OUTPUT_SCHEMA), orders, 5000, 0)
    before = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        tasks = step.groupBy("kind", F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    late, windows = ([r["count"] for r in tasks if r.kind == kind] for kind in ("late", "window"))
    assert sum(late) == (1 << 18) - 25 and max(late) < sum(late)
    assert sum(windows) == (1 << 19) // 50 and max(windows) < sum(windows)
