"""Jobs as they run on live topics: the processing clock, strict alerts and publishing."""

import os
import time

import pytest
from pyspark.sql import functions as F

from ordermill.__main__ import main
from ordermill.streaming.processing_time import (
    processing_time_final_average_from_tables,
    processing_time_window_average_from_tables,
)
from tests.builders import order_log

ONCE = {"availableNow": True}


def test_replayed_windows_hold_every_good_keyed_order_once(spark, tmp_path):
    rows = [("t", 0, i, i * 60_000, "AB"[i % 2], f"{i}.0") for i in range(6)] + [("t", 0, 9, 0, None, "1.0")]
    order_log(spark, rows + rows[:2]).write.parquet(str(tmp_path / "order_log.parquet"))
    windows = processing_time_window_average_from_tables(spark, str(tmp_path))
    totals = windows.groupBy("product").agg(F.sum("order_count"), F.sum("quantity_sum")).collect()
    assert sorted(map(tuple, totals)) == [("A", 3, 6.0), ("B", 3, 9.0)]
    lines = processing_time_final_average_from_tables(spark, str(tmp_path)).collect()
    assert len({(r.topic, r["product"], r.window_start) for r in lines}) == len(lines) >= 2


def test_publish_command_keeps_equal_keys_together(spark, tmp_path):
    log = str(tmp_path / "log")
    rows = [("t", i % 3, i, 0, f"P{i % 5}", "2") for i in range(40)] + [("t", 0, 99, 0, "P1", "bad")]
    order_log(spark, rows).write.parquet(log)
    main(["publish", "--log", log, "--out", str(tmp_path / "sent"), "--partitions", "4"])
    sent = spark.read.parquet(str(tmp_path / "sent")).withColumn("file", F.input_file_name())
    assert sent.count() == 40 and {r.value for r in sent.select("value").distinct().collect()} == {"2.0"}
    assert sent.groupBy("key").agg(F.count_distinct("file").alias("n")).agg(F.max("n")).first()[0] == 1


def test_consumer_positions_are_not_read_from_order_topics(tmp_path):
    with pytest.raises(SystemExit, match="--source"):
        main(["stream", "commit_positions", "--kafka", "host:1", "--out", os.path.join(tmp_path, "o"),
              "--checkpoint", os.path.join(tmp_path, "c"), "--memory-state"])
