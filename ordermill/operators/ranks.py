"""Exact nearest-rank percentiles of groups that no task could hold.

Equal values are counted first, map-side.  Running totals of the counts over ranges
of values then tell each value's rank, so even a group with a large share of all rows
and very many distinct values is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.running import running_totals


def nearest_ranks(
    rows: DataFrame, part: list[str], value: str, percents: dict[str, int], *, chunk_bits: int = 16
) -> DataFrame:
    """Per ``part`` the least ``value`` that so many percent of the values don't exceed, by column name.

    ``value`` is a whole number; nulls don't count, and a part without values has no row.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*part, value).agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_totals(counts, group=part, order=value, value="_n", chunk_bits=chunk_bits)
    totals = counts.groupBy(*part).agg(F.sum("_n").alias("_total"))
    reached = lambda percent: F.col("running_sum") * 100 >= F.col("_total") * percent
    return ranked.join(totals, part).groupBy(*part).agg(
        *[F.min(F.when(reached(percent), F.col(value))).alias(name) for name, percent in percents.items()]
    )
