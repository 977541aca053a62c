"""Invariants of the dashboard: counts add up, keys are unique, layout does not matter."""

import os

from pyspark.sql import functions as F

from ordermill.operators.lateness import split_late
from ordermill.operators.records import good_order_rows, good_orders
from ordermill.operators.windows import window_totals
from ordermill.plans.windows import late_orders, on_time_orders, window_stats_with_open
from ordermill.sources.tables import read_order_log
from tests.compare import _rows, spark_rows


def _log(spark, odd_tables):
    return read_order_log(spark, os.path.join(odd_tables, "order_log.parquet"))


def test_counts_add_up_and_keys_are_unique(spark, odd_tables):
    log = _log(spark, odd_tables)
    stats = window_stats_with_open(log)
    kept = on_time_orders(log).count()
    assert stats.agg(F.sum("order_count")).first()[0] == kept
    key = ["topic", "partition", "product", "window_start"]
    assert stats.select(*key).distinct().count() == stats.count()
    candidates = good_orders(log).count()
    assert kept + late_orders(log).count() == candidates


def test_result_does_not_depend_on_layout(spark, odd_tables):
    log = _log(spark, odd_tables)

    def final(frame, bits):
        return window_totals(split_late(good_order_rows(frame), 5000, chunk_bits=bits).final)

    base = _rows(spark_rows(final(log, 20)))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert _rows(spark_rows(final(log.repartition(7), 3))) == base
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        assert _rows(spark_rows(final(log.repartition(2), 8))) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
