"""Tumbling-window aggregation.

The aggregate is a plain ``groupBy``: Spark pre-aggregates map-side, so each
task ships one partial row per product window, not its records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_KEY = ["topic", "partition", "product", "window_start", "window_end"]


def window_totals(kept: DataFrame, *extra: Column) -> DataFrame:
    """Count, sum and average of quantity per topic, partition, product and window.

    ``extra`` adds caller-defined aggregate columns to the same pass.
    NaN and infinities propagate through the sum, as in the producers' own
    arithmetic.
    """
    return kept.groupBy(*WINDOW_KEY).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("quantity").alias("quantity_sum"),
        *extra,
    ).withColumn("avg_quantity", F.col("quantity_sum") / F.col("order_count"))
