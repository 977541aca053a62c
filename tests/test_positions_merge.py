"""Merging commit batches in any order, or twice, gives the one-shot positions table."""

import os

from pyspark.sql import functions as F

from ordermill.plans.consumers import distinct_commits, latest_committed_offsets, merge_positions
from ordermill.sources.tables import read_offset_commits
from tests.compare import _rows, spark_rows


def test_merge_in_batches_and_twice(spark, odd_tables):
    commits = read_offset_commits(spark, os.path.join(odd_tables, "offset_commits.parquet")).cache()
    batches = [commits.where(F.pmod(F.hash("member_id", "commit_time"), F.lit(3)) == i) for i in (2, 0, 1)]
    batches.append(batches[1])  # the same batch merged again
    positions = latest_committed_offsets(commits.where(F.lit(False)))
    seen = distinct_commits(commits.where(F.lit(False)))
    for batch in batches:
        positions = merge_positions(positions, seen, batch)
        seen = seen.unionByName(distinct_commits(batch)).distinct()
    assert _rows(spark_rows(positions)) == _rows(spark_rows(latest_committed_offsets(commits)))
