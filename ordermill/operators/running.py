"""Running count and sum per group in offset order, without one task per group.

A window over a whole group sorts the group in a single task, which fails
when one group holds a large share of the data.  Here the order column
(an offset) is cut into fixed-size chunks: each chunk's totals are
aggregated, a window over the small chunk table gives the totals of all
earlier chunks, and a window within each chunk (at most ``2**chunk_bits``
rows per distinct order value) adds the running part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.ordered import DEFAULT_CHUNK_BITS


def running_totals(
    rows: DataFrame,
    *,
    group: list[str],
    order: str,
    value: str,
    chunk_bits: int = DEFAULT_CHUNK_BITS,
) -> DataFrame:
    """Add ``running_count`` and ``running_sum`` of ``value`` over rows up to each row.

    Rows are ordered by ``order`` within ``group``; ``order`` must be unique
    within a group and non-negative.
    """
    keys = group + ["_chunk"]
    chunked = rows.withColumn("_chunk", F.shiftright(F.col(order), chunk_bits))
    per_chunk = chunked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_chunk_count"), F.sum(value).alias("_chunk_sum")
    )
    earlier = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_chunk.select(
        *keys,
        F.coalesce(F.sum("_chunk_count").over(earlier), F.lit(0)).alias("_prefix_count"),
        F.sum("_chunk_sum").over(earlier).alias("_prefix_sum"),
    )
    so_far = Window.partitionBy(*keys).orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        chunked.withColumn("_count", F.count(F.lit(1)).over(so_far))
        .withColumn("_sum", F.sum(value).over(so_far))
        .join(prefix, keys, "inner")
        .withColumn("running_count", F.col("_prefix_count") + F.col("_count"))
        .withColumn(
            "running_sum",
            F.when(F.col("_prefix_sum").isNull(), F.col("_sum")).otherwise(
                F.col("_prefix_sum") + F.col("_sum")
            ),
        )
        .drop("_chunk", "_count", "_sum", "_prefix_count", "_prefix_sum")
    )
