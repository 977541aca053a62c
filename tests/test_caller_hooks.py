"""Caller-supplied predicates, aggregates, result columns and batch actions."""

from pyspark.sql import functions as F
from ordermill.plans.windows import final_window_aggregate, window_average_final
from tests.builders import order_log
from tests.compare import _rows, spark_rows

ROWS = [("t", p, i, i * 900 + p, "A" if i % 2 else "B", f"{i % 10 + 1}.0") for p in (0, 1) for i in range(30)]


def test_aggregate_and_result_mapper_reproduce_the_dashboard(spark):
    log = order_log(spark, ROWS)
    custom = final_window_aggregate(
        log,
        [F.count(F.lit(1)).alias("order_count"), F.sum("quantity").alias("quantity_sum")],
        {"avg_quantity": F.col("quantity_sum") / F.col("order_count")},
    )
    assert _rows(spark_rows(custom)) == _rows(spark_rows(window_average_final(log)))
