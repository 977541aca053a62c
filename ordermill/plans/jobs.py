"""The batch jobs end to end: read the records, write every output they own.

* ``run_alert_job`` writes alerts and the quarantine of bad values.
* ``run_dashboard_job`` writes the final windows, the quarantine and,
  optionally, the dashboard's text lines.
* ``resume_and_commit`` reads what a consumer group has not processed yet,
  hands it to the caller, and appends the group's new positions to a commit
  log.

Outputs are written to folders that must not exist yet (commits are
appended); nothing is deleted or overwritten.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.plans.alerts import ALERT_THRESHOLD, large_order_alerts
from ordermill.plans.consumers import DEFAULT_GROUP, resume_after_restart
from ordermill.plans.records import quarantine_bad_orders
from ordermill.plans.windows import FIVE_SECONDS_MS, dashboard_lines, window_average_final


def run_alert_job(
    log: DataFrame, alerts_dir: str, quarantine_dir: str, threshold: float = ALERT_THRESHOLD
) -> None:
    """Alerts to ``alerts_dir``; records whose value is not a quantity to ``quarantine_dir``."""
    large_order_alerts(log, threshold).write.parquet(alerts_dir)
    quarantine_bad_orders(log).write.parquet(quarantine_dir)


def run_dashboard_job(
    log: DataFrame,
    results_dir: str,
    quarantine_dir: str,
    lines_dir: str | None = None,
    window_ms: int = FIVE_SECONDS_MS,
) -> None:
    """Final windows to ``results_dir``, bad values to ``quarantine_dir``, lines to ``lines_dir``."""
    window_average_final(log, window_ms).write.parquet(results_dir)
    quarantine_bad_orders(log).write.parquet(quarantine_dir)
    if lines_dir:
        dashboard_lines(log, window_ms).select("line").write.text(lines_dir)


def next_commits(read: DataFrame, group: str, member_id: str) -> DataFrame:
    """Commit rows after the records ``read``: per topic partition, the offset after the last one."""
    return read.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset")).select(
        F.lit(group).alias("group_id"),
        "topic",
        "partition",
        "committed_offset",
        F.current_timestamp().alias("commit_time"),
        F.lit(member_id).alias("member_id"),
        F.lit(None).cast("string").alias("metadata"),
    )


def resume_and_commit(
    log: DataFrame,
    commits: DataFrame,
    process: Callable[[DataFrame], None],
    commits_out: str,
    *,
    group: str = DEFAULT_GROUP,
    member_id: str = "ordermill",
) -> DataFrame:
    """Process what ``group`` has not read yet, then append its new positions to ``commits_out``.

    Commits are written only after ``process`` returns, so a failure before
    that makes the next run read the same records again (at-least-once).
    Partitions without a commit by the group start at their end, and that end
    is committed too, so the next run reads what arrives from now on.
    """
    pending = resume_after_restart(commits, log, group)
    process(pending)
    known = commits.where(F.col("group_id") == group).select("topic", "partition").distinct()
    unread = log.join(known, ["topic", "partition"], "left_anti")
    places = ["topic", "partition", "offset"]
    fresh = next_commits(pending.select(places).union(unread.select(places)), group, member_id)
    fresh.write.mode("append").parquet(commits_out)
    return fresh
