"""The dashboard job and its relatives: final windowed averages per product.

The dashboard reports, per topic partition, product and tumbling window, the
count, sum and average of ordered quantity, once the window has closed.
Records are the distinct, keyed records with a good quantity; the zero-grace
lateness rule drops records whose window has already ended in their
partition's stream time (see ``ordermill.operators.lateness``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.formats import dashboard_line
from ordermill.operators.lateness import LatenessSplit, split_late
from ordermill.operators.ranks import nearest_ranks
from ordermill.operators.records import good_order_rows
from ordermill.operators.running import running_totals
from ordermill.operators.windows import window_totals
from ordermill.plans.sql import LATENESS_CTES, RECORDS_PRELUDE, java_double_sql
from ordermill.sources.tables import read_order_log, table_path

FIVE_SECONDS_MS = 5_000
ONE_HOUR_MS = 3_600_000
LARGE_ORDER_THRESHOLD = 5.0

WINDOW_COLUMNS = [
    "topic",
    "partition",
    "product",
    "window_start",
    "window_end",
    "order_count",
    "quantity_sum",
    "avg_quantity",
]


def lateness(log: DataFrame, window_ms: int = FIVE_SECONDS_MS) -> LatenessSplit:
    """Keyed, good, distinct records split by the zero-grace rule."""
    return split_late(good_order_rows(log), window_ms)


def window_stats_with_open(log: DataFrame, window_ms: int = FIVE_SECONDS_MS) -> DataFrame:
    """Every product window as the aggregate holds it at the end of input, with ``closed``."""
    closed = F.bool_or("closed").alias("closed")  # the same for all records of a window
    return window_totals(lateness(log, window_ms).kept, closed).select(*WINDOW_COLUMNS, "closed")


def final_window_aggregate(
    log: DataFrame,
    aggregates: list[Column],
    results: dict[str, Column] | None = None,
    window_ms: int = FIVE_SECONDS_MS,
) -> DataFrame:
    """A caller-defined aggregate over the final windows, with optional result columns.

    ``aggregates`` are named aggregate columns over the kept records
    (``quantity``, ``timestamp``, ``offset``, ``product``); ``results`` maps
    new column names to expressions over those aggregates.  Windows, lateness
    and closing are those of the dashboard.
    """
    stats = lateness(log, window_ms).final.groupBy(*WINDOW_COLUMNS[:5]).agg(*aggregates)
    return stats.withColumns(results) if results else stats


def window_average_final(log: DataFrame, window_ms: int = FIVE_SECONDS_MS) -> DataFrame:
    """Closed product windows only: the dashboard job's output."""
    return window_totals(lateness(log, window_ms).final).select(*WINDOW_COLUMNS)


def window_average_hourly(log: DataFrame) -> DataFrame:
    """The dashboard at a one-hour window size."""
    return window_average_final(log, ONE_HOUR_MS)


def on_time_orders(log: DataFrame, window_ms: int = FIVE_SECONDS_MS) -> DataFrame:
    """The records the lateness rule keeps, each with its window start."""
    return lateness(log, window_ms).kept.select(
        "topic", "partition", "offset", "timestamp", "product", "quantity", "window_start"
    )


def late_orders(log: DataFrame, window_ms: int = FIVE_SECONDS_MS) -> DataFrame:
    """The records the lateness rule drops, with how far behind stream time they were."""
    return lateness(log, window_ms).dropped.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "product",
        "quantity",
        "window_end",
        "stream_time",
        (F.unix_millis("stream_time") - F.unix_millis("timestamp")).alias("lateness_ms"),
    )


def window_running_updates(log: DataFrame, window_ms: int = FIVE_SECONDS_MS) -> DataFrame:
    """The aggregate's update after every kept record: the changelog behind the dashboard."""
    kept = lateness(log, window_ms).kept
    running = running_totals(
        kept,
        group=["topic", "partition", "product", "window_start"],
        order="offset",
        value="quantity",
    )
    return running.select(
        "topic",
        "partition",
        "offset",
        "product",
        "window_start",
        F.col("running_count").alias("order_count"),
        F.col("running_sum").alias("quantity_sum"),
        (F.col("running_sum") / F.col("running_count")).alias("avg_quantity"),
    )


def dashboard_lines(log: DataFrame, window_ms: int = FIVE_SECONDS_MS) -> DataFrame:
    """The dashboard job's text line for each final window."""
    return window_average_final(log, window_ms).select(
        "topic",
        "partition",
        "product",
        "window_start",
        dashboard_line("window_start", "window_end", "product", "avg_quantity").alias("line"),
    )


def window_quantity_spread(log: DataFrame, window_ms: int = FIVE_SECONDS_MS) -> DataFrame:
    """A caller-defined aggregate on the final windows: least, greatest and range of quantity.

    NaN quantities are ignored by the bounds but still counted.
    """
    finite_or_inf = F.when(~F.isnan("quantity"), F.col("quantity"))
    stats = window_totals(
        lateness(log, window_ms).final,
        F.min(finite_or_inf).alias("min_quantity"),
        F.max(finite_or_inf).alias("max_quantity"),
    )
    return stats.select(
        "topic",
        "partition",
        "product",
        "window_start",
        "order_count",
        "min_quantity",
        "max_quantity",
        (F.col("max_quantity") - F.col("min_quantity")).alias("quantity_range"),
    )


def large_orders_per_window(
    log: DataFrame,
    window_ms: int = FIVE_SECONDS_MS,
    threshold: float = LARGE_ORDER_THRESHOLD,
) -> DataFrame:
    """Per final window, how many orders were large and their share."""
    is_large = (F.col("quantity") > F.lit(threshold)) & ~F.isnan("quantity")
    stats = window_totals(
        lateness(log, window_ms).final, F.sum(F.when(is_large, 1).otherwise(0)).cast("long").alias("large_count")
    )
    return stats.select(
        "topic",
        "partition",
        "product",
        "window_start",
        "order_count",
        "large_count",
        (F.col("large_count") / F.col("order_count")).alias("large_share"),
    )


def topic_window_average(log: DataFrame, window_ms: int = FIVE_SECONDS_MS) -> DataFrame:
    """Final windows of all partitions of a topic combined per product and window."""
    return (
        window_average_final(log, window_ms)
        .groupBy("topic", "product", "window_start")
        .agg(
            F.count(F.lit(1)).alias("partitions"),
            F.sum("order_count").alias("order_count"),
            F.sum("quantity_sum").alias("quantity_sum"),
        )
        .withColumn("avg_quantity", F.col("quantity_sum") / F.col("order_count"))
    )


def window_average_anomalies(log: DataFrame, window_ms: int = ONE_HOUR_MS) -> DataFrame:
    """Final windows whose average is more than three standard deviations from the product's mean.

    Mean and population standard deviation are taken per topic and product
    over its final windows with a finite average, across partitions.
    """
    finite = window_average_final(log, window_ms).where(
        ~F.isnan("avg_quantity") & (F.abs("avg_quantity") != F.lit(float("inf")))
    )
    profile = finite.groupBy("topic", "product").agg(
        F.avg("avg_quantity").alias("product_mean"),
        F.stddev_pop("avg_quantity").alias("product_std"),
    )
    return (
        finite.join(profile, ["topic", "product"], "inner")
        .where(
            (F.col("product_std") > 0)
            & (F.abs(F.col("avg_quantity") - F.col("product_mean")) > 3 * F.col("product_std"))
        )
        .select(
            "topic",
            "partition",
            "product",
            "window_start",
            "avg_quantity",
            "product_mean",
            "product_std",
            ((F.col("avg_quantity") - F.col("product_mean")) / F.col("product_std")).alias("z"),
        )
    )


# --- entry points over a folder of tables -------------------------------------------------


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_order_log(spark, table_path(tables_dir, "order_log"))


def window_average_final_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_average_final(_log(spark, tables_dir))


def window_average_hourly_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_average_hourly(_log(spark, tables_dir))


def window_stats_with_open_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_stats_with_open(_log(spark, tables_dir))


def on_time_orders_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return on_time_orders(_log(spark, tables_dir))


def late_orders_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_orders(_log(spark, tables_dir))


def window_running_updates_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_running_updates(_log(spark, tables_dir))


def dashboard_lines_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard_lines(_log(spark, tables_dir))


def window_quantity_spread_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_quantity_spread(_log(spark, tables_dir))


def large_orders_per_window_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return large_orders_per_window(_log(spark, tables_dir))


def topic_window_average_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_window_average(_log(spark, tables_dir))


def window_average_anomalies_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_average_anomalies(_log(spark, tables_dir))


# --- The same results in DuckDB SQL ----------------------------------------------------------

_FINAL_5S = RECORDS_PRELUDE + LATENESS_CTES.format(ms=FIVE_SECONDS_MS)
_FINAL_1H = RECORDS_PRELUDE + LATENESS_CTES.format(ms=ONE_HOUR_MS)

WINDOW_AVERAGE_FINAL_SQL = _FINAL_5S + """
SELECT topic, "partition", product, window_start, window_end, order_count, quantity_sum, avg_quantity
FROM wins WHERE closed"""

WINDOW_AVERAGE_HOURLY_SQL = _FINAL_1H + """
SELECT topic, "partition", product, window_start, window_end, order_count, quantity_sum, avg_quantity
FROM wins WHERE closed"""

WINDOW_STATS_WITH_OPEN_SQL = _FINAL_5S + """
SELECT topic, "partition", product, window_start, window_end, order_count, quantity_sum,
       avg_quantity, closed
FROM wins"""

ON_TIME_ORDERS_SQL = _FINAL_5S + """
SELECT topic, "partition", "offset", "timestamp", product, quantity, ws AS window_start FROM kept"""

LATE_ORDERS_SQL = _FINAL_5S + """
SELECT topic, "partition", "offset", "timestamp", product, quantity, we AS window_end,
       st AS stream_time, epoch_ms(st) - epoch_ms("timestamp") AS lateness_ms
FROM cand WHERE st IS NOT NULL AND we <= st"""

WINDOW_RUNNING_UPDATES_SQL = _FINAL_5S + """
SELECT topic, "partition", "offset", product, ws AS window_start,
       count(*) OVER w AS order_count, sum(quantity) OVER w AS quantity_sum,
       sum(quantity) OVER w / count(*) OVER w AS avg_quantity
FROM kept
WINDOW w AS (PARTITION BY topic, "partition", product, ws ORDER BY "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

WINDOW_QUANTITY_SPREAD_SQL = _FINAL_5S + """
, spread AS (
  SELECT k.topic, k."partition", product, ws, count(*) AS order_count,
         min(quantity) FILTER (WHERE NOT isnan(quantity)) AS min_quantity,
         max(quantity) FILTER (WHERE NOT isnan(quantity)) AS max_quantity,
         we <= any_value(p.fst) AS closed
  FROM kept k JOIN ptime p USING (topic, "partition")
  GROUP BY k.topic, k."partition", product, ws, we
)
SELECT topic, "partition", product, ws AS window_start, order_count, min_quantity, max_quantity,
       max_quantity - min_quantity AS quantity_range
FROM spread WHERE closed"""

LARGE_ORDERS_PER_WINDOW_SQL = _FINAL_5S + """
, large AS (
  SELECT k.topic, k."partition", product, ws, count(*) AS order_count,
         count(*) FILTER (WHERE quantity > 5 AND NOT isnan(quantity)) AS large_count,
         we <= any_value(p.fst) AS closed
  FROM kept k JOIN ptime p USING (topic, "partition")
  GROUP BY k.topic, k."partition", product, ws, we
)
SELECT topic, "partition", product, ws AS window_start, order_count, large_count,
       large_count / order_count AS large_share
FROM large WHERE closed"""

TOPIC_WINDOW_AVERAGE_SQL = _FINAL_5S + """
SELECT topic, product, window_start, count(*) AS partitions, sum(order_count) AS order_count,
       sum(quantity_sum) AS quantity_sum, sum(quantity_sum) / sum(order_count) AS avg_quantity
FROM wins WHERE closed GROUP BY ALL"""

WINDOW_AVERAGE_ANOMALIES_SQL = _FINAL_1H + """
, fin AS (
  SELECT * FROM wins WHERE closed AND NOT isnan(avg_quantity) AND NOT isinf(avg_quantity)
), prof AS (
  SELECT topic, product, avg(avg_quantity) AS product_mean, stddev_pop(avg_quantity) AS product_std
  FROM fin GROUP BY ALL
)
SELECT topic, "partition", product, window_start, avg_quantity, product_mean, product_std,
       (avg_quantity - product_mean) / product_std AS z
FROM fin JOIN prof USING (topic, product)
WHERE product_std > 0 AND abs(avg_quantity - product_mean) > 3 * product_std"""

_ISO = (
    "strftime({c}, '%Y-%m-%dT%H:%M:%S') || CASE WHEN epoch_ms({c}) % 1000 = 0 THEN '' "
    "ELSE '.' || lpad(CAST(epoch_ms({c}) % 1000 AS VARCHAR), 3, '0') END || 'Z'"
)

DASHBOARD_LINES_SQL = _FINAL_5S + f"""
SELECT topic, "partition", product, window_start,
       'Window [' || {_ISO.format(c="window_start")} || ' - ' || {_ISO.format(c="window_end")}
       || '] Added event to the Dashboard: Product: ' || product || '; Average order quantity: '
       || {java_double_sql("avg_quantity")} AS line
FROM wins WHERE closed"""


def late_share_per_partition(log: DataFrame, window_ms: int = FIVE_SECONDS_MS) -> DataFrame:
    """Per topic partition: how many usable records the zero-grace rule drops, and how late.

    ``candidates`` are distinct keyed records with a good quantity; ``late``
    those dropped; ``late_share = late / candidates``; ``max_lateness_ms``
    and ``p99_lateness_ms`` (nearest rank) describe how far behind stream
    time the late ones were, which sizes a grace period.
    """
    lateness_ms = F.unix_millis("stream_time") - F.unix_millis("timestamp")
    records = lateness(log, window_ms).records.withColumn(
        "_lateness", F.when(F.col("late"), lateness_ms)
    )
    part = ["topic", "partition"]
    counts = records.groupBy(*part).agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count(F.when(F.col("late"), 1)).alias("late"),
        (F.count(F.when(F.col("late"), 1)) / F.count(F.lit(1))).alias("late_share"),
        F.max("_lateness").alias("max_lateness_ms"),
    )
    return counts.join(nearest_ranks(records, part, "_lateness", {"p99_lateness_ms": 99}), part, "left")


def late_share_per_partition_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_share_per_partition(_log(spark, tables_dir))


LATE_SHARE_PER_PARTITION_SQL = _FINAL_5S + """
SELECT topic, "partition", count(*) AS candidates,
       count(*) FILTER (WHERE st IS NOT NULL AND we <= st) AS late,
       count(*) FILTER (WHERE st IS NOT NULL AND we <= st) / count(*) AS late_share,
       max(epoch_ms(st) - epoch_ms("timestamp")) FILTER (WHERE st IS NOT NULL AND we <= st)
         AS max_lateness_ms,
       quantile_disc(epoch_ms(st) - epoch_ms("timestamp"), 0.99)
         FILTER (WHERE st IS NOT NULL AND we <= st) AS p99_lateness_ms
FROM cand
GROUP BY topic, "partition"
"""
