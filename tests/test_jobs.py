"""Strict alerting, the results upsert, and the physical plans of the main jobs."""

import pytest
from pyspark.sql import functions as F
from ordermill.plans.upsert import merge_final_windows, read_results
from ordermill.plans.windows import window_average_final
from tests.builders import order_log
from tests.compare import _rows, spark_rows

CLEAN = [("t", 0, i, i * 700, "A" if i % 3 else "B", f"{(i % 10) + 1}.0") for i in range(40)]


def test_upsert_over_growing_prefixes(spark, odd_tables, tmp_path):
    from ordermill.sources.tables import read_order_log
    import os

    log = read_order_log(spark, os.path.join(odd_tables, "order_log.parquet"))
    ends = log.groupBy("topic", "partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    table = str(tmp_path / "results")
    for share in (0.3, 0.6, 0.6, 1.0):
        prefix = log.join(ends, ["topic", "partition"]).where(
            F.col("offset") <= F.col("lo") + (F.col("hi") - F.col("lo")) * share
        ).drop("lo", "hi")
        merge_final_windows(spark, window_average_final(prefix), table)
    got = read_results(spark, table)
    assert _rows(spark_rows(got)) == _rows(spark_rows(window_average_final(log)))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_stays_in_the_jvm_and_prunes(spark, small_tables):
    from ordermill.plans.windows import window_average_final_from_tables

    plan = _plan(window_average_final_from_tables(spark, small_tables))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "SortAggregate" not in plan
    assert "IsNotNull(key)" in plan  # the key filter reaches the parquet scan
    assert "headers" not in plan.split("ReadSchema:")[1].split("\n")[0]
