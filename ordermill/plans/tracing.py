"""Following orders through the platform: from the send to the dashboard and the consumers.

These reports join what producers, the log and consumer groups each know: what became
of every send, which alerts a group never gave, how long orders take until a group has
processed them, and what late orders would have changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions.text import is_good_quantity, utf8
from ordermill.operators.lateness import PARTITION_ID
from ordermill.operators.ordered import neighbor, running_max_before
from ordermill.operators.ranks import nearest_ranks
from ordermill.operators.records import RECORD_ID, distinct_records
from ordermill.plans.alerts import large_order_alerts
from ordermill.plans.consumers import (
    DEFAULT_GROUP,
    GROUP_PARTITION,
    distinct_commits,
    latest_committed_offsets,
)
from ordermill.plans.sql import LATENESS_CTES, RECORDS_PRELUDE
from ordermill.plans.windows import FIVE_SECONDS_MS, lateness
from ordermill.sources.tables import read_offset_commits, read_order_log, read_send_receipts, table_path

ALERT_GROUP = "orders-alerts-app"


def window_restatements(log: DataFrame, window_ms: int = FIVE_SECONDS_MS) -> DataFrame:
    """Windows that lost late orders: the average reported, and the average with those orders."""
    on_time = F.when(~F.col("late"), F.col("quantity"))
    totals = lateness(log, window_ms).records.groupBy(*PARTITION_ID, "product", "window_start").agg(
        F.count(on_time).alias("reported_count"),
        F.sum(on_time).alias("_reported"),
        F.count(F.lit(1)).alias("restated_count"),
        F.sum("quantity").alias("_restated"),
    )
    late = F.col("restated_count") - F.col("reported_count")
    return totals.where(late > 0).select(
        *PARTITION_ID,
        "product",
        "window_start",
        "reported_count",
        F.try_divide("_reported", "reported_count").alias("reported_avg"),
        late.alias("late_count"),
        "restated_count",
        (F.col("_restated") / F.col("restated_count")).alias("restated_avg"),
    )


def order_fates(receipts: DataFrame, log: DataFrame) -> DataFrame:
    """Sends per client, topic and fate: reported on the dashboard, or where they were lost.

    A send ``failed``, was acknowledged but ``not_landed``, has ``no_product`` or a
    ``bad_quantity``, came ``late``, waits in an ``open`` window or was ``reported``.
    """
    fate = F.when(F.col("late"), "late").when(F.col("closed"), "reported").otherwise("open")
    orders = lateness(log).records.select(*RECORD_ID, fate.alias("fate"))
    no_key = F.col("key").isNull()
    unusable = log.where(no_key | ~is_good_quantity(utf8("value"))).select(
        *RECORD_ID, F.when(no_key, "no_product").otherwise("bad_quantity").alias("fate")
    )
    landed = orders.unionByName(unusable.distinct())
    # Failed sends have no offset; in the join they would all meet in one task.
    failed = receipts.where(F.col("error").isNotNull()).select("client_id", "topic", F.lit("failed").alias("fate"))
    acked = receipts.where(F.col("error").isNull()).select("client_id", *RECORD_ID).join(landed, RECORD_ID, "left")
    fates = failed.unionByName(acked.select("client_id", "topic", F.coalesce("fate", F.lit("not_landed")).alias("fate")))
    counts = fates.groupBy("client_id", "topic", "fate").agg(F.count(F.lit(1)).alias("sends"))
    total = F.sum("sends").over(Window.partitionBy("client_id", "topic"))
    return counts.withColumn("share", F.col("sends") / total)


def missed_alerts(log: DataFrame, commits: DataFrame, group: str = ALERT_GROUP) -> DataFrame:
    """Large orders that a group never read or has yet to read, as far as its commits show.

    The reason is ``no_commit`` on the order's partition, ``before_start`` of the group's
    reading there, or ``waiting`` at or behind its position.
    """
    own = commits.where(F.col("group_id") == F.lit(group))
    lowest = own.groupBy(*PARTITION_ID).agg(F.min("committed_offset").alias("lowest"))
    position = latest_committed_offsets(own).select(*PARTITION_ID, F.col("committed_offset").alias("position"))
    reason = (
        F.when(F.col("lowest").isNull(), "no_commit")
        .when(F.col("offset") < F.col("lowest"), "before_start")
        .when(F.col("offset") >= F.col("position"), "waiting")
    )
    alerts = large_order_alerts(log).join(lowest.join(position, PARTITION_ID), PARTITION_ID, "left")
    columns = [*RECORD_ID, "timestamp", "product", "quantity", "reason"]
    return alerts.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*columns)


def processing_intervals(commits: DataFrame, ends: DataFrame) -> DataFrame:
    """Offsets ``[low, high)`` that a group had processed by ``time``, or not yet where that is null.

    ``ends`` has each topic partition's ``end``, the offset after its last record.  An
    offset counts as processed by the earliest commit beyond it.  What lies below a
    group's first commit isn't covered: a new group starts at the end.
    """
    distinct = distinct_commits(commits).join(ends, PARTITION_ID).withColumn("ms", F.unix_millis("commit_time"))
    per_instant = distinct.groupBy(*GROUP_PARTITION, "commit_time").agg(F.min("committed_offset").alias("offset"))
    starts = per_instant.groupBy(*GROUP_PARTITION).agg(F.min_by("offset", "commit_time").alias("start"))
    marks = distinct.groupBy(*GROUP_PARTITION, "end", F.col("committed_offset").alias("high")).agg(F.min("ms").alias("ms"))
    # From the highest offset down, the greatest negative time so far is the earliest time.
    marks = marks.withColumns({"_down": -F.col("high"), "_sooner": -F.col("ms")})
    marks = running_max_before(
        marks, part=GROUP_PARTITION, order="_down", value="_sooner", chunk=F.shiftright("_down", 20), out="_beyond"
    )
    marks = neighbor(
        marks, part=GROUP_PARTITION, order=["high"], value="high", chunk=F.shiftright("high", 20), out="low"
    ).join(starts, GROUP_PARTITION)
    earliest = F.least(F.col("ms"), -F.col("_beyond"))
    done = marks.select(
        *GROUP_PARTITION,
        F.greatest("low", "start").alias("low"),
        F.least("high", "end").alias("high"),
        earliest.alias("time"),
    )
    open_ = marks.groupBy(*GROUP_PARTITION, "end").agg(F.max("high").alias("low")).select(
        *GROUP_PARTITION, "low", F.col("end").alias("high"), F.lit(None).cast("bigint").alias("time")
    )
    return done.unionByName(open_).where(F.col("low") < F.col("high"))


def record_to_commit_delay(log: DataFrame, commits: DataFrame, chunk_bits: int = 12) -> DataFrame:
    """Per group and topic partition: how long after its timestamp a record had been processed.

    Intervals of offsets between commits are cut at chunk borders, so records find theirs
    by an equal chunk and no partition meets in one task.
    """
    records = distinct_records(log, "timestamp").withColumn("chunk", F.shiftright("offset", chunk_bits))
    ends = log.groupBy(*PARTITION_ID).agg((F.max("offset") + 1).alias("end"))
    intervals = processing_intervals(commits, ends)
    chunks = F.sequence(F.shiftright("low", chunk_bits), F.shiftright(F.col("high") - 1, chunk_bits))
    pieces = intervals.withColumn("chunk", F.explode(chunks))
    within = (F.col("offset") >= F.col("low")) & (F.col("offset") < F.col("high"))
    delay = F.col("time") - F.unix_millis("timestamp")
    delays = records.join(pieces, [*PARTITION_ID, "chunk"]).where(within).select(*GROUP_PARTITION, delay.alias("delay"))
    counts = delays.groupBy(*GROUP_PARTITION).agg(
        F.count("delay").alias("processed"), F.count(F.when(F.col("delay").isNull(), 1)).alias("pending"), F.max("delay").alias("max_ms")
    )
    ranks = nearest_ranks(delays, GROUP_PARTITION, "delay", {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99})
    groups = commits.select(*GROUP_PARTITION).distinct().join(ends.select(*PARTITION_ID), PARTITION_ID, "left_semi")
    return groups.join(counts, GROUP_PARTITION, "left").join(ranks, GROUP_PARTITION, "left").select(
        *GROUP_PARTITION,
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("processed", "pending")],
        "p50_ms", "p95_ms", "p99_ms", "max_ms",
    )


def rebuild_window_state(
    log: DataFrame, commits: DataFrame, group: str = DEFAULT_GROUP, window_ms: int = FIVE_SECONDS_MS
) -> DataFrame:
    """The windows that were open when the group had read up to its last commits, with the stream time there."""
    position = latest_committed_offsets(commits.where(F.col("group_id") == F.lit(group)))
    read = log.join(position.select(*PARTITION_ID, "committed_offset"), PARTITION_ID)
    split = lateness(read.where(F.col("offset") < F.col("committed_offset")), window_ms)
    totals = split.kept.where(~F.col("closed")).groupBy(*PARTITION_ID, "product", "window_start").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("quantity").alias("quantity_sum")
    )
    return totals.join(split.kept.groupBy(*PARTITION_ID).agg(F.max("timestamp").alias("stream_time")), PARTITION_ID)


# --- entry points over a folder of tables -------------------------------------------------


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_order_log(spark, table_path(tables_dir, "order_log"))


def _commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_offset_commits(spark, table_path(tables_dir, "offset_commits"))


def window_restatements_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_restatements(_log(spark, tables_dir))


def order_fates_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    receipts = read_send_receipts(spark, table_path(tables_dir, "send_receipts"))
    return order_fates(receipts, _log(spark, tables_dir))


def missed_alerts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missed_alerts(_log(spark, tables_dir), _commits(spark, tables_dir))


def record_to_commit_delay_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return record_to_commit_delay(_log(spark, tables_dir), _commits(spark, tables_dir))


# --- The same results in DuckDB SQL ----------------------------------------------------------

_CANDIDATES = RECORDS_PRELUDE + LATENESS_CTES.format(ms=FIVE_SECONDS_MS)

WINDOW_RESTATEMENTS_SQL = _CANDIDATES + """
, c AS (SELECT *, coalesce(we <= st, false) AS late FROM cand)
SELECT topic, "partition", product, ws AS window_start, count(*) FILTER (WHERE NOT late) AS reported_count,
       sum(quantity) FILTER (WHERE NOT late) / nullif(count(*) FILTER (WHERE NOT late), 0) AS reported_avg,
       count(*) FILTER (WHERE late) AS late_count, count(*) AS restated_count,
       sum(quantity) / count(*) AS restated_avg
FROM c GROUP BY topic, "partition", product, ws HAVING bool_or(late)"""

ORDER_FATES_SQL = _CANDIDATES + """
, f AS (SELECT s.client_id, s.topic,
               CASE WHEN s.error IS NOT NULL THEN 'failed' WHEN p."offset" IS NULL THEN 'not_landed'
                    WHEN p.product IS NULL THEN 'no_product' WHEN NOT p.good THEN 'bad_quantity'
                    WHEN c.st IS NOT NULL AND c.we <= c.st THEN 'late' WHEN c.we > t.fst THEN 'open'
                    ELSE 'reported' END AS fate
        FROM send_receipts s
        LEFT JOIN parsed p ON p.topic = s.topic AND p."partition" = s."partition" AND p."offset" = s."offset"
        LEFT JOIN cand c ON c.topic = s.topic AND c."partition" = s."partition" AND c."offset" = s."offset"
        LEFT JOIN ptime t ON t.topic = s.topic AND t."partition" = s."partition"),
n AS (SELECT client_id, topic, fate, count(*) AS sends FROM f GROUP BY ALL)
SELECT client_id, topic, fate, sends, sends / sum(sends) OVER (PARTITION BY client_id, topic) AS share FROM n"""

MISSED_ALERTS_SQL = RECORDS_PRELUDE + f"""
, g AS (SELECT topic, "partition", min(committed_offset) AS lowest,
               arg_max(committed_offset, (commit_time, committed_offset)) AS position
        FROM offset_commits WHERE group_id = '{ALERT_GROUP}' GROUP BY ALL),
r AS (SELECT topic, "partition", "offset", "timestamp", product, quantity,
             CASE WHEN lowest IS NULL THEN 'no_commit' WHEN "offset" < lowest THEN 'before_start'
                  WHEN "offset" >= position THEN 'waiting' END AS reason
      FROM parsed LEFT JOIN g USING (topic, "partition") WHERE good AND quantity > 5 AND NOT isnan(quantity))
SELECT * FROM r WHERE reason IS NOT NULL"""

RECORD_TO_COMMIT_DELAY_SQL = """
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM order_log),
s AS (SELECT group_id, topic, "partition", arg_min(committed_offset, (commit_time, committed_offset)) AS start
      FROM offset_commits GROUP BY ALL),
c AS (SELECT group_id, topic, "partition", committed_offset, min(commit_time) AS commit_time
      FROM offset_commits GROUP BY ALL),
b AS (SELECT group_id, topic, "partition", committed_offset - 1 AS upto,
             min(commit_time) OVER (PARTITION BY group_id, topic, "partition" ORDER BY committed_offset DESC) AS done
      FROM c),
r AS (SELECT s.group_id, rec.* FROM rec JOIN s USING (topic, "partition") WHERE rec."offset" >= s.start),
d AS (SELECT r.group_id, r.topic, r."partition", epoch_ms(b.done) - epoch_ms(r."timestamp") AS delay
      FROM r ASOF LEFT JOIN b ON r.group_id = b.group_id AND r.topic = b.topic AND r."partition" = b."partition"
                              AND r."offset" <= b.upto),
p AS (SELECT group_id, topic, "partition", count(delay) AS processed, count(*) - count(delay) AS pending,
             quantile_disc(delay, 0.5) AS p50_ms, quantile_disc(delay, 0.95) AS p95_ms,
             quantile_disc(delay, 0.99) AS p99_ms, max(delay) AS max_ms
      FROM d GROUP BY ALL)
SELECT group_id, topic, "partition", coalesce(processed, 0) AS processed, coalesce(pending, 0) AS pending,
       p50_ms, p95_ms, p99_ms, max_ms
FROM s LEFT JOIN p USING (group_id, topic, "partition")
WHERE EXISTS (SELECT 1 FROM rec WHERE rec.topic = s.topic AND rec."partition" = s."partition")"""

REBUILD_WINDOW_STATE_SQL = _CANDIDATES.replace("  FROM order_log\n", f"""  FROM order_log JOIN (
    SELECT topic, "partition", arg_max(committed_offset, (commit_time, committed_offset)) AS position
    FROM offset_commits WHERE group_id = '{DEFAULT_GROUP}' GROUP BY ALL) USING (topic, "partition")
  WHERE "offset" < position
""", 1) + """
SELECT topic, "partition", product, window_start, order_count, quantity_sum, fst AS stream_time
FROM wins JOIN ptime USING (topic, "partition") WHERE NOT closed"""
