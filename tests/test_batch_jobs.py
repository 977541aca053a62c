"""Batch jobs write their outputs; resuming commits the group's new positions."""

import datetime as dt

from pyspark.sql import functions as F

from ordermill.plans.consumers import latest_committed_offsets, resume_after_restart
from ordermill.plans.jobs import resume_and_commit, run_alert_job, run_dashboard_job
from ordermill.plans.records import quarantine_bad_orders
from ordermill.plans.windows import window_average_final
from ordermill.sources.tables import OFFSET_COMMITS_SCHEMA
from tests.builders import offset_commits, order_log
from tests.compare import _rows, spark_rows

ROWS = [("t", 0, i, i * 1500, "A", f"{i % 10 + 1}.0") for i in range(20)] + [
    ("t", 0, 20, 31000, "A", "oops"),  # made-up bad value
    ("t", 1, 3, 500, "B", "7.0"),
    ("t", 1, 4, 9000, "B", "2.0"),
]


def test_alert_and_dashboard_jobs_write_their_outputs(spark, tmp_path):
    log = order_log(spark, ROWS)
    run_alert_job(log, str(tmp_path / "alerts"), str(tmp_path / "quarantine"))
    assert spark.read.parquet(str(tmp_path / "alerts")).count() == 11
    assert _rows(spark_rows(spark.read.parquet(str(tmp_path / "quarantine")))) == _rows(
        spark_rows(quarantine_bad_orders(log))
    )
    run_dashboard_job(log, str(tmp_path / "windows"), str(tmp_path / "q2"), str(tmp_path / "lines"))
    assert spark.read.parquet(str(tmp_path / "windows")).count() == window_average_final(log).count()
    assert spark.read.text(str(tmp_path / "lines")).count() == window_average_final(log).count()


def test_resume_reads_from_the_commit_and_commits_after(spark, tmp_path):
    log = order_log(spark, ROWS)
    t0 = dt.datetime(2024, 1, 1, 1)
    commits = offset_commits(spark, [("g", "t", 0, 15, t0, "m1", None)])
    seen = []
    fresh = resume_and_commit(log, commits, lambda df: seen.append(df.count()),
                              str(tmp_path / "commits"), group="g")
    assert seen == [6]  # offsets 15..20 of partition 0; partition 1 has no commit
    assert [(r.topic, r.partition, r.committed_offset) for r in fresh.orderBy("partition").collect()] == [
        ("t", 0, 21),
        ("t", 1, 5),  # starts at the end
    ]
    merged = commits.unionByName(spark.read.schema(OFFSET_COMMITS_SCHEMA).parquet(str(tmp_path / "commits")))
    assert resume_after_restart(merged, log, "g").count() == 0
    assert latest_committed_offsets(merged).where(F.col("partition") == 0).first().committed_offset == 21
