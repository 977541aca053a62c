"""Consumer-group reports over the offset commit log.

A consumer group commits, per topic partition, the offset of the next record
it will read.  The commit log is dirty: rows repeat, a group can rewind
below an earlier commit (a reset, which rereads records), commit past the
end of the partition, or commit two offsets at one instant.  A commit is a
distinct ``(group_id, topic, partition, commit_time, committed_offset)``;
a group's position is its latest commit, by commit time and then offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions.text import utf8
from ordermill.operators.ordered import count_below, neighbor
from ordermill.operators.records import RECORD_ID, distinct_records
from ordermill.sources.tables import read_offset_commits, read_order_log, table_path

GROUP_PARTITION = ["group_id", "topic", "partition"]
COMMIT_ID = GROUP_PARTITION + ["commit_time", "committed_offset"]
DEFAULT_GROUP = "orders-dashboard-app"
COMMIT_CHUNK_MS = 86_400_000  # a group commits a partition every few seconds at most: a day is a small chunk


def distinct_commits(commits: DataFrame) -> DataFrame:
    """One row per distinct commit."""
    return commits.select(*COMMIT_ID).dropDuplicates(COMMIT_ID)


def latest_committed_offsets(commits: DataFrame) -> DataFrame:
    """Each group's current position per topic partition, with its number of distinct commits.

    The latest commit wins, even when it rewinds.  The result depends only
    on the set of commits, so merging batches in any order, or twice, gives
    the same table.
    """
    # Two hash aggregates instead of a sort-based one over (time, offset)
    # pairs: the greatest offset per commit instant, then the latest instant.
    per_instant = (
        distinct_commits(commits)
        .groupBy(*GROUP_PARTITION, "commit_time")
        .agg(F.max("committed_offset").alias("top"), F.count(F.lit(1)).alias("n"))
    )
    return per_instant.groupBy(*GROUP_PARTITION).agg(
        F.max_by("top", "commit_time").alias("committed_offset"),
        F.max("commit_time").alias("commit_time"),
        F.sum("n").alias("commits"),
    )


def merge_positions(positions: DataFrame, seen_commits: DataFrame, new_commits: DataFrame) -> DataFrame:
    """Fold a batch of commits into a positions table, given the commits already merged.

    ``seen_commits`` holds the distinct commits already counted; commits in
    ``new_commits`` that are among them change nothing, so re-merging a
    batch leaves the table unchanged.
    """
    fresh = distinct_commits(new_commits).join(distinct_commits(seen_commits), COMMIT_ID, "left_anti")
    delta = latest_committed_offsets(fresh)
    both = positions.unionByName(delta)
    return (
        both.groupBy(*GROUP_PARTITION)
        .agg(
            F.max(F.struct("commit_time", "committed_offset")).alias("latest"),
            F.sum("commits").alias("commits"),
        )
        .select(
            *GROUP_PARTITION,
            F.col("latest.committed_offset").alias("committed_offset"),
            F.col("latest.commit_time").alias("commit_time"),
            "commits",
        )
    )


def _partition_ends(log: DataFrame) -> DataFrame:
    return log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def consumer_lag(commits: DataFrame, log: DataFrame) -> DataFrame:
    """How far each group's position trails the end of each topic partition.

    ``records_behind`` counts distinct records at or after the position; it
    is found by merging positions into the ordered offsets, not by joining
    every record to every group.
    """
    positions = latest_committed_offsets(commits).select(*GROUP_PARTITION, "committed_offset")
    ends = _partition_ends(log)
    offsets = log.select(*RECORD_ID).dropDuplicates(RECORD_ID)
    totals = offsets.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("_records"))
    probes = positions.join(ends, ["topic", "partition"], "inner").withColumnRenamed(
        "committed_offset", "offset"
    )
    below = count_below(offsets, probes, part=["topic", "partition"], position="offset")
    return below.join(totals, ["topic", "partition"], "inner").select(
        *GROUP_PARTITION,
        F.col("offset").alias("committed_offset"),
        "end_offset",
        (F.col("end_offset") - F.col("offset")).alias("offset_lag"),
        (F.col("_records") - F.col("below")).alias("records_behind"),
    )


def _with_previous_offset(commits: DataFrame) -> DataFrame:
    chunk = F.floor(F.unix_millis("commit_time") / F.lit(COMMIT_CHUNK_MS))
    return neighbor(
        distinct_commits(commits),
        part=GROUP_PARTITION,
        order=["commit_time", "committed_offset"],
        value="committed_offset",
        chunk=chunk,
        out="previous_offset",
    )


def commit_anomalies(commits: DataFrame, log: DataFrame) -> DataFrame:
    """Commits that rewind, point past the partition's end, or conflict at one instant."""
    ordered = _with_previous_offset(commits)
    ends = _partition_ends(log)
    same_time = (
        distinct_commits(commits)
        .groupBy(*GROUP_PARTITION, "commit_time")
        .agg(F.count(F.lit(1)).alias("_at_instant"))
    )
    annotated = (
        ordered.join(ends, ["topic", "partition"], "left")
        .withColumn("end_offset", F.coalesce("end_offset", F.lit(0).cast("long")))
        .join(same_time, GROUP_PARTITION + ["commit_time"], "inner")
    )
    offset, previous, end = (F.col(c) for c in ("committed_offset", "previous_offset", "end_offset"))
    nothing = F.lit(None).cast("long")
    kinds = [("rewind", offset < previous, previous), ("beyond_end", offset > end, nothing), ("same_time", F.col("_at_instant") > 1, nothing)]
    found = [
        F.when(applies, F.struct(F.lit(kind).alias("kind"), before.alias("previous_offset"), (before - offset).alias("reread")))
        for kind, applies, before in kinds
    ]
    return annotated.select(
        *GROUP_PARTITION, "commit_time", "committed_offset", "end_offset", F.inline(F.array_compact(F.array(*found)))
    ).select(
        *GROUP_PARTITION, "commit_time", "committed_offset", "kind", "previous_offset", "reread", "end_offset"
    )


def group_restarts(commits: DataFrame) -> DataFrame:
    """Each group's member sessions: first and last commit, volume and partitions."""
    members = commits.groupBy("group_id", "member_id").agg(
        F.min("commit_time").alias("first_commit"),
        F.max("commit_time").alias("last_commit"),
        F.count_distinct(F.struct("topic", "partition", "commit_time", "committed_offset")).alias("commits"),
        F.count_distinct(F.struct("topic", "partition")).alias("partitions"),
    )
    per_group = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("members_in_group"))
    return members.join(per_group, "group_id", "inner").select(
        "group_id", "member_id", "first_commit", "last_commit", "commits", "partitions", "members_in_group"
    )


def reprocessed_by_rewind(commits: DataFrame, log: DataFrame) -> DataFrame:
    """Records each group reads again because its committed offset rewound.

    A rewind to offset ``o`` after a commit at ``p`` rereads ``[o, p)``.
    ``reread_reads`` adds the records of every range; ``reread_records``
    counts each record once, over the union of a partition's ranges.
    Record counts in a range come from merging range ends into the ordered
    offsets (``count_below``), so no record is joined to every range.
    """
    # Only the first commit at an instant can rewind, so its time identifies the range.
    rewinds = _with_previous_offset(commits).where(
        F.col("committed_offset") < F.col("previous_offset")
    ).select(
        *GROUP_PARTITION,
        F.unix_micros("commit_time").alias("_range"),
        F.col("committed_offset").alias("lo"),
        F.col("previous_offset").alias("hi"),
    )

    # Union of each partition's ranges: a range starts a new island when it
    # begins after every earlier range has ended.
    by_start = Window.partitionBy(*GROUP_PARTITION).orderBy("lo", "hi")
    islands = (
        rewinds.withColumn(
            "_reach", F.max("hi").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
        )
        .withColumn(
            "_new",
            F.when(F.col("_reach").isNull() | (F.col("lo") > F.col("_reach")), 1).otherwise(0),
        )
        .withColumn("_range", F.sum("_new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*GROUP_PARTITION, "_range")
        .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    )
    spans = rewinds.withColumn("_kind", F.lit("range")).unionByName(
        islands.withColumn("_kind", F.lit("island"))
    )
    # Each span [lo, hi) holds below(hi) - below(lo) records.
    probes = spans.select(
        *GROUP_PARTITION, "_kind", "_range", F.col("lo").alias("offset"), F.lit(-1).alias("_sign")
    ).unionByName(
        spans.select(
            *GROUP_PARTITION, "_kind", "_range", F.col("hi").alias("offset"), F.lit(1).alias("_sign")
        )
    )
    offsets = log.select(*RECORD_ID).dropDuplicates(RECORD_ID)
    counted = count_below(offsets, probes, part=["topic", "partition"], position="offset")
    sizes = counted.groupBy(*GROUP_PARTITION, "_kind", "_range").agg(
        F.sum(F.col("_sign") * F.col("below")).alias("n")
    )
    totals = sizes.groupBy(*GROUP_PARTITION).agg(
        F.count(F.when(F.col("_kind") == "range", 1)).alias("rewinds"),
        F.coalesce(F.sum(F.when(F.col("_kind") == "island", F.col("n"))), F.lit(0))
        .cast("long")
        .alias("reread_records"),
        F.coalesce(F.sum(F.when(F.col("_kind") == "range", F.col("n"))), F.lit(0))
        .cast("long")
        .alias("reread_reads"),
    )
    return totals.select(*GROUP_PARTITION, "rewinds", "reread_records", "reread_reads")


def resume_after_restart(commits: DataFrame, log: DataFrame, group: str = DEFAULT_GROUP) -> DataFrame:
    """Records a group reads when it restarts: from its latest commit on each partition.

    Partitions the group never committed on start at their end and give no
    rows.  The positions table has one row per committed partition, so it is
    broadcast and the log isn't shuffled for it.
    """
    starts = (
        latest_committed_offsets(commits.where(F.col("group_id") == F.lit(group)))
        .select("topic", "partition", F.col("committed_offset").alias("_start"))
    )
    pending = log.join(F.broadcast(starts), ["topic", "partition"], "inner").where(F.col("offset") >= F.col("_start"))
    return distinct_records(
        pending, "timestamp", utf8("key").alias("product"), utf8("value").alias("raw_value")
    )


def commit_interval_stats(commits: DataFrame, stall_ms: int = 60_000) -> DataFrame:
    """Per group partition: time between consecutive commits, and how often it exceeded ``stall_ms``.

    A consumer that stops committing while records keep arriving is stalled
    or stuck; long intervals show when.  Commits are distinct and ordered by
    time, then offset.
    """
    timed = distinct_commits(commits).withColumn("_ms", F.unix_millis("commit_time"))
    ordered = neighbor(
        timed,
        part=GROUP_PARTITION,
        order=["commit_time", "committed_offset"],
        value="_ms",
        chunk=F.floor(F.col("_ms") / F.lit(COMMIT_CHUNK_MS)),
        out="_prev_ms",
    )
    gap = F.col("_ms") - F.col("_prev_ms")
    return ordered.groupBy(*GROUP_PARTITION).agg(
        F.count(F.lit(1)).alias("commits"),
        F.min(gap).alias("min_interval_ms"),
        F.max(gap).alias("max_interval_ms"),
        F.avg(gap).alias("mean_interval_ms"),
        F.count(F.when(gap > F.lit(stall_ms), 1)).alias("stalls"),
    )


# --- entry points over a folder of tables -------------------------------------------------


def _commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_offset_commits(spark, table_path(tables_dir, "offset_commits"))


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_order_log(spark, table_path(tables_dir, "order_log"))


def latest_committed_offsets_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_committed_offsets(_commits(spark, tables_dir))


def consumer_lag_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consumer_lag(_commits(spark, tables_dir), _log(spark, tables_dir))


def commit_anomalies_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commit_anomalies(_commits(spark, tables_dir), _log(spark, tables_dir))


def group_restarts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return group_restarts(_commits(spark, tables_dir))


def reprocessed_by_rewind_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reprocessed_by_rewind(_commits(spark, tables_dir), _log(spark, tables_dir))


def commit_interval_stats_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commit_interval_stats(_commits(spark, tables_dir))


def resume_after_restart_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resume_after_restart(_commits(spark, tables_dir), _log(spark, tables_dir))


# --- The same results in DuckDB SQL ----------------------------------------------------------

_COMMITS = """
WITH c AS (SELECT DISTINCT group_id, topic, "partition", commit_time, committed_offset
           FROM offset_commits)"""

_POSITIONS = _COMMITS + """
, pos AS (
  SELECT group_id, topic, "partition",
         arg_max(committed_offset, (commit_time, committed_offset)) AS committed_offset,
         max(commit_time) AS commit_time, count(*) AS commits
  FROM c GROUP BY ALL)"""

LATEST_COMMITTED_OFFSETS_SQL = _POSITIONS + """
SELECT group_id, topic, "partition", committed_offset, commit_time, commits FROM pos"""

CONSUMER_LAG_SQL = _POSITIONS + """
, rec AS (SELECT DISTINCT topic, "partition", "offset" FROM order_log),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM rec GROUP BY ALL)
SELECT group_id, topic, "partition", committed_offset, end_offset,
       end_offset - committed_offset AS offset_lag,
       (SELECT count(*) FROM rec r WHERE r.topic = p.topic AND r."partition" = p."partition"
          AND r."offset" >= p.committed_offset) AS records_behind
FROM pos p JOIN ends USING (topic, "partition")"""

COMMIT_ANOMALIES_SQL = _COMMITS + """
, ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM order_log GROUP BY ALL),
o AS (
  SELECT c.*, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                 ORDER BY commit_time, committed_offset) AS prev,
         count(*) OVER (PARTITION BY group_id, topic, "partition", commit_time) AS at_instant,
         coalesce(e.end_offset, 0) AS end_offset
  FROM c LEFT JOIN ends e USING (topic, "partition"))
SELECT group_id, topic, "partition", commit_time, committed_offset, 'rewind' AS kind,
       prev AS previous_offset, prev - committed_offset AS reread, end_offset
FROM o WHERE committed_offset < prev
UNION ALL
SELECT group_id, topic, "partition", commit_time, committed_offset, 'beyond_end',
       NULL, NULL, end_offset FROM o WHERE committed_offset > end_offset
UNION ALL
SELECT group_id, topic, "partition", commit_time, committed_offset, 'same_time',
       NULL, NULL, end_offset FROM o WHERE at_instant > 1"""

GROUP_RESTARTS_SQL = """
WITH m AS (
  SELECT group_id, member_id, min(commit_time) AS first_commit, max(commit_time) AS last_commit,
         count(DISTINCT (topic, "partition", commit_time, committed_offset)) AS commits,
         count(DISTINCT (topic, "partition")) AS partitions
  FROM offset_commits GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY group_id) AS members_in_group FROM m"""

REPROCESSED_BY_REWIND_SQL = _COMMITS + """
, o AS (
  SELECT c.*, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                 ORDER BY commit_time, committed_offset) AS prev
  FROM c),
rw AS (SELECT group_id, topic, "partition", committed_offset AS lo, prev AS hi,
              row_number() OVER () AS rid FROM o WHERE committed_offset < prev),
rec AS (SELECT DISTINCT topic, "partition", "offset" FROM order_log),
hits AS (
  SELECT rw.group_id, rw.topic, rw."partition", rw.rid, r."offset"
  FROM rw JOIN rec r ON r.topic = rw.topic AND r."partition" = rw."partition"
                     AND r."offset" >= rw.lo AND r."offset" < rw.hi)
SELECT group_id, topic, "partition",
       (SELECT count(*) FROM rw x WHERE x.group_id = g.group_id AND x.topic = g.topic
          AND x."partition" = g."partition") AS rewinds,
       coalesce((SELECT count(DISTINCT "offset") FROM hits h WHERE h.group_id = g.group_id
          AND h.topic = g.topic AND h."partition" = g."partition"), 0) AS reread_records,
       coalesce((SELECT count(*) FROM hits h WHERE h.group_id = g.group_id
          AND h.topic = g.topic AND h."partition" = g."partition"), 0) AS reread_reads
FROM (SELECT DISTINCT group_id, topic, "partition" FROM rw) g"""

COMMIT_INTERVAL_STATS_SQL = _COMMITS + """
, g AS (
  SELECT group_id, topic, "partition",
         epoch_ms(commit_time) - lag(epoch_ms(commit_time)) OVER (
           PARTITION BY group_id, topic, "partition" ORDER BY commit_time, committed_offset) AS gap
  FROM c)
SELECT group_id, topic, "partition", count(*) AS commits, min(gap) AS min_interval_ms,
       max(gap) AS max_interval_ms, avg(gap) AS mean_interval_ms,
       count(*) FILTER (WHERE gap > 60000) AS stalls
FROM g GROUP BY ALL"""

RESUME_AFTER_RESTART_SQL = """
WITH c AS (SELECT DISTINCT group_id, topic, "partition", commit_time, committed_offset
           FROM offset_commits WHERE group_id = 'orders-dashboard-app'),
s AS (SELECT topic, "partition", arg_max(committed_offset, (commit_time, committed_offset)) AS start
      FROM c GROUP BY ALL),
rec AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM order_log)
SELECT topic, "partition", "offset", "timestamp", decode(key) AS product, decode(value) AS raw_value
FROM rec JOIN s USING (topic, "partition") WHERE "offset" >= start"""
