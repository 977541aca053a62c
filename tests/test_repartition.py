"""Moved topics against numbering all records in one list."""

import collections
import os

from pyspark.sql import functions as F

from ordermill.functions.partitions import key_hash
from ordermill.plans.repartition import MOVED_SCHEMA, PARTITIONS, repartition_topics
from ordermill.sources.tables import read_offset_commits, read_order_log


def test_keys_hash_as_producers_hash_them():
    known = {b"21": -973932308, b"foobar": -790332482, b"a-little-bit-long-string": -985981536, b"abc": 479470107}
    assert {key: (key_hash(key) ^ 1 << 31) - (1 << 31) for key in known} == known


def test_every_record_keeps_its_order_and_no_group_skips_one(spark, odd_tables, tmp_path):
    log = read_order_log(spark, os.path.join(odd_tables, "order_log.parquet"))
    commits = read_offset_commits(spark, os.path.join(odd_tables, "offset_commits.parquet"))
    repartition_topics(log, commits, str(tmp_path / "out"))

    old = collections.defaultdict(dict)
    for r in log.collect():
        old[r.topic, r.partition][r.offset] = r
    lists, places = collections.defaultdict(list), {}
    for (topic, partition), records in old.items():
        latest = None
        for offset in sorted(records):
            r = records[offset]
            latest = r.timestamp if latest is None else max(latest, r.timestamp)
            new = partition % PARTITIONS if r.key is None else (key_hash(bytes(r.key)) & 0x7FFFFFFF) % PARTITIONS
            lists[topic, new].append((latest, partition, offset))
    for (topic, new), own in lists.items():
        for place, (_, partition, offset) in enumerate(sorted(own)):
            places[topic, partition, offset] = (new, place)
    moved = spark.read.schema(MOVED_SCHEMA).parquet(str(tmp_path / "out" / "records"))
    assert {(r.topic, r.partition, r.offset): (r.new_partition, r.new_offset) for r in moved.collect()} == places
    assert moved.select(log.columns).exceptAll(log.distinct()).count() == 0

    position = {}
    for r in commits.collect():
        key = (r.group_id, r.topic, r.partition)
        position[key] = max(position.get(key, (r.commit_time, r.committed_offset)), (r.commit_time, r.committed_offset))
    expected = {}
    for group, topic in {(g, t) for g, t, _ in position if any(t == own for own, _ in old)}:
        for new in range(PARTITIONS):
            own = lists.get((topic, new), [])
            unread = [
                places[topic, p, o][1] for _, p, o in own if (group, topic, p) in position and o >= position[group, topic, p][1]
            ]
            expected[group, topic, new] = (min(unread, default=len(own)), len(own), len(unread))
    found = spark.read.parquet(str(tmp_path / "out" / "positions"))
    assert {(r.group_id, r.topic, r.new_partition): (r.start_offset, r.records, r.unread) for r in found.collect()} == expected
    assert found.agg(F.max("unread")).first()[0] > 0
