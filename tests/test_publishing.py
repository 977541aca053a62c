"""Publishing jobs: what lands, what is kept aside, and what a second run adds."""

import os

import pytest
from pyspark.sql import functions as F

from ordermill.__main__ import main
from ordermill.plans.recovery import (
    PUBLISHED_LINES_SQL,
    publish_order_lines_from_tables,
    publish_recovered,
    read_order_lines,
    recover_lost_orders,
    recover_lost_orders_from_tables,
)
from tests.builders import at, order_log, send_receipts
from tests.compare import assert_same


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_sold_lines_are_published_by_product(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    published = publish_order_lines_from_tables(spark, folder)
    assert_same(published.drop("partition"), PUBLISHED_LINES_SQL, folder)
    assert published.groupBy("key").agg(F.count_distinct("partition").alias("n")).agg(F.max("n")).first()[0] == 1


def test_lines_without_a_product_or_quantity_are_set_aside(spark, tmp_path):
    # Made-up sales.
    lines = [(1, 1, 7.0), (1, 1, 7.0), (2, 2, None), (3, 3, 1e7), (4, 9, 1.0), (5, None, 1.0)]
    spark.createDataFrame(lines, "l_orderkey bigint, l_partkey bigint, l_quantity double").write.parquet(str(tmp_path / "lineitem.parquet"))
    parts = [(1, " Bolt"), (2, "Nut"), (3, None)]
    spark.createDataFrame(parts, "p_partkey bigint, p_name string").write.parquet(str(tmp_path / "part.parquet"))
    out = str(tmp_path / "out")
    main(["publish-lines", "--tables", str(tmp_path), "--out", out])
    assert [(r.order_key, r.key, r.value) for r in read_order_lines(spark, out).collect()] == [(1, " Bolt", "7.0")] * 2
    receipts = spark.read.text(f"{out}/receipts").collect()
    assert [r.value for r in receipts] == ['Generated Event:(Product: " Bolt"; Quantity: 7.0)'] * 2
    assert sorted(r.order_key for r in spark.read.parquet(f"{out}/set_aside").collect()) == [2, 3, 4, 5]


def test_lost_orders_are_published_once(spark, tmp_path):
    log = order_log(spark, [("t", 0, 1, 0, "A", "1.0"), ("t", 0, 2, 5000, "B", "2.0")])
    # Made-up receipts: A landed, B timed out but was written, C was lost twice, a null key was lost.
    rows = [
        (1, "c", "t", 0, 1, "A", "1.0", at(0), at(9), None),
        (2, "c", "t", None, None, "B", "2.0", at(5000), at(5999), "TimeoutException: x"),
        (3, "c", "t", None, None, "C", "3.0", at(6000), at(6999), "TimeoutException: x"),
        (4, "c", "t", 0, 7, "C", "3.0", at(6000), at(7999), None),
        (5, "c", "t", None, None, None, "4.0", at(8000), at(8999), "TimeoutException: x"),
    ]
    out = str(tmp_path / "out")
    first = recover_lost_orders(send_receipts(spark, rows[:3]), log)
    publish_recovered(first, out)
    lost = recover_lost_orders(send_receipts(spark, rows), log)
    assert {(r.key, r.attempts, r.acknowledged, r.maybe_written) for r in lost.collect()} == {
        ("B", 1, False, True), ("C", 2, True, False), (None, 1, False, False)
    }
    for _ in range(2):
        publish_recovered(lost, out)
        kept = sorted((r.kind, r.key or "") for r in spark.read.parquet(out).collect())
        assert kept == [("published", ""), ("published", "C"), ("unsure", "B")]


def test_a_retry_that_landed_saves_the_order(spark):
    log = order_log(spark, [("t", 0, 1, 0, "A", "1.0")])
    # Made-up receipts: the first try failed, the second landed; another order names a missing record.
    rows = [
        (1, "c", "t", None, None, "A", "1.0", at(0), at(9), "TimeoutException: x"),
        (2, "c", "t", 0, 1, "A", "1.0", at(0), at(99), None),
        (3, "c", "t", 0, 5, "A", "1.0", at(1), at(99), None),
    ]
    lost = recover_lost_orders(send_receipts(spark, rows), log).collect()
    assert [(r.sent_at.microsecond, r.attempts, r.acknowledged, r.maybe_written) for r in lost] == [(1000, 1, True, False)]


def test_lost_orders_are_searched_once(spark):
    """What is returned was written before publishing; reading it doesn't search the tables again."""
    lost = recover_lost_orders_from_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert lost.count() and not [f for f in lost.inputFiles() if "order_log" in f or "send_receipts" in f]
