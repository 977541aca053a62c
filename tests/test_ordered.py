"""Chunked order operators against brute-force versions, with chunks of four offsets."""

import random

from pyspark.sql import functions as F

from ordermill.operators.lateness import split_late
from ordermill.operators.ordered import count_below, neighbor, offset_chunk, running_max_before
from ordermill.operators.ranks import nearest_ranks
from ordermill.operators.running import running_totals

BITS = 2  # four offsets per chunk, so most partitions span many chunks


def _rows(seed, n=300, partitions=3):
    rng = random.Random(seed)
    rows, offsets = [], {}
    for _ in range(n):
        p = rng.randrange(partitions)
        offsets[p] = offsets.get(p, rng.randrange(5)) + rng.choice([1, 1, 1, 2, 5])
        rows.append(("t", p, offsets[p], rng.randrange(0, 60_000)))
    return rows


def test_running_max_before(spark):
    rows = _rows(1)
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, ms long")
    got = running_max_before(df, part=["topic", "partition"], order="offset", value="ms",
                             chunk=offset_chunk("offset", BITS), out="prior").collect()
    for r in got:
        earlier = [m for (_, p, o, m) in rows if p == r.partition and o < r.offset]
        assert r.prior == (max(earlier) if earlier else None)


def test_neighbor_both_directions(spark):
    rows = _rows(2)
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, ms long")
    for following in (False, True):
        got = neighbor(df, part=["topic", "partition"], order=["offset"], value="offset",
                       chunk=offset_chunk("offset", BITS), out="other", following=following).collect()
        for r in got:
            same = [o for (_, p, o, _) in rows if p == r.partition]
            cands = [o for o in same if (o > r.offset if following else o < r.offset)]
            want = (min(cands) if following else max(cands)) if cands else None
            assert r.other == want


def test_count_below(spark):
    rows = _rows(3)
    items = spark.createDataFrame(rows, "topic string, partition int, offset long, ms long").select(
        "topic", "partition", "offset")
    rng = random.Random(4)
    probes = [("t", rng.randrange(3), rng.randrange(-3, 400), f"p{i}") for i in range(60)]
    probe_df = spark.createDataFrame(probes, "topic string, partition int, offset long, name string")
    got = {r.name: r.below for r in count_below(items, probe_df, part=["topic", "partition"],
                                                 position="offset", chunk_bits=BITS).collect()}
    for _, p, o, name in probes:
        assert got[name] == sum(1 for (_, q, x, _) in rows if q == p and x < o)


def test_running_totals(spark):
    rows = _rows(5)
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, ms long").withColumn(
        "v", (F.col("ms") % 7).cast("double"))
    got = running_totals(df, group=["topic", "partition"], order="offset", value="v",
                         chunk_bits=BITS).collect()
    for r in got:
        upto = [m % 7 for (_, p, o, m) in rows if p == r.partition and o <= r.offset]
        assert (r.running_count, r.running_sum) == (len(upto), float(sum(upto)))


def _sequential_rule(rows, window_ms):
    """The zero-grace rule taken literally: one record at a time, kept records only."""
    late = set()
    for p in {r[1] for r in rows}:
        stream_time = None
        for _, _, offset, ms in sorted(r for r in rows if r[1] == p):
            end = ms - ms % window_ms + window_ms
            if stream_time is not None and end <= stream_time:
                late.add((p, offset))
            else:
                stream_time = ms if stream_time is None else max(stream_time, ms)
    return late


def test_lateness_matches_the_sequential_rule(spark):
    for seed in range(3):
        rows = _rows(10 + seed, n=400)
        df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp_ms long")
        df = df.withColumn("timestamp", F.timestamp_millis("timestamp_ms"))
        split = split_late(df, 5000, chunk_bits=BITS)
        got = {(r.partition, r.offset) for r in split.dropped.collect()}
        assert got == _sequential_rule(rows, 5000)


def test_nearest_ranks_equal_sorting_all_values(spark):
    draw = random.Random(4)
    values = {part: [draw.randint(-300, 300) for _ in range(n)] for part, n in (("a", 1), ("b", 20), ("c", 777))}
    rows = [(part, v) for part, own in values.items() for v in own] + [("a", None), ("d", None)]
    percents = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    found = nearest_ranks(spark.createDataFrame(rows, "part string, v bigint"), ["part"], "v", percents, chunk_bits=4)
    assert {r.part: [r[name] for name in percents] for r in found.collect()} == {
        part: [sorted(own)[max(1, -(-len(own) * p // 100)) - 1] for p in percents.values()] for part, own in values.items()
    }


def test_a_busy_partition_is_spread_over_tasks(spark):
    """Half a million records of one topic partition don't meet in one task; copies count once."""
    log = spark.range(1 << 19).selectExpr("'t' AS topic", "0 AS partition", "id AS offset", "timestamp_millis(id) AS timestamp")
    records = split_late(log.unionByName(log.where("offset < 9")), 5000).records
    before = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        tasks = [r["count"] for r in records.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert sum(tasks) == 1 << 19 and max(tasks) < 1 << 19
