"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.streaming.scratch import run_folder, scratch_root


def saved(rows: DataFrame) -> DataFrame:
    """The rows written to the session's shared checkpoint folder, where a lost executor can't take them along."""
    scratch_root(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows as a table in the shared checkpoint folder, encoded by column and so smaller than a checkpoint."""
    path = run_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def small_enough(rows: DataFrame, most: int = 1 << 18) -> DataFrame:
    """Stored rows, marked for a broadcast if there are at most so many of them."""
    return F.broadcast(rows) if rows.count() <= most else rows


def connected_components(edges: DataFrame) -> DataFrame:
    """For each node of the edges ``(a, b)`` its ``node`` and ``group``, the least node it is connected to.

    Alternates two steps that hang every node onto the least of its neighbours
    ("large star" and "small star"), so a long chain takes a logarithmic number
    of rounds, and a node with very many neighbours only ever passes on one edge
    for each.
    """
    links = saved(
        edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("group")).distinct()
    )
    before = None
    while True:
        both = links.union(links.select("group", "node"))
        least = both.groupBy("node").agg(F.least(F.min("group"), F.col("node")).alias("least"))
        large = both.where(F.col("group") > F.col("node")).join(least, "node").select(F.col("group").alias("node"), "least")
        large = large.where("node <> least").distinct()
        least = large.groupBy("node").agg(F.min("least").alias("first"))
        small = large.join(least, "node")
        small = small.select("node", F.col("first").alias("group")).union(
            small.where("least <> first").select(F.col("least").alias("node"), F.col("first").alias("group"))
        )
        links = saved(small.distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "group") % (1 << 40))).first()
        if state == before:
            return links
        before = state
