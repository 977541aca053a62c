"""Worked examples of the alert and dashboard jobs on one partition with 5-second windows."""
from ordermill.plans.windows import dashboard_lines, lateness, window_average_final
from pyspark.sql import functions as F

from tests.builders import EPOCH, order_log

SOCKS = "Eco-Socks (Pack of 3)"
TEE = "The Eco-Tee"

EDGES = [
    ("t", 0, 0, 0, TEE, "2.0"),
    ("t", 0, 1, 1200, SOCKS, "10.0"),
    ("t", 0, 2, 3000, TEE, "7.0"),
    ("t", 0, 3, 4999, TEE, "1.0"),
    ("t", 0, 4, 5000, SOCKS, "5.0"),
    ("t", 0, 5, 9999, SOCKS, "6.0"),
    ("t", 0, 6, 15000, TEE, "9.0"),
    ("t", 0, 7, 21000, None, "8.0"),
]


def test_dashboard_lines_for_closed_windows_only(spark):
    log = order_log(spark, EDGES)
    got = sorted(r.line for r in dashboard_lines(log).collect())
    assert got == sorted([
        "Window [2024-01-01T00:00:00Z - 2024-01-01T00:00:05Z] Added event to the Dashboard: "
        f"Product: {TEE}; Average order quantity: 3.3333333333333335",
        "Window [2024-01-01T00:00:00Z - 2024-01-01T00:00:05Z] Added event to the Dashboard: "
        f"Product: {SOCKS}; Average order quantity: 10.0",
        "Window [2024-01-01T00:00:05Z - 2024-01-01T00:00:10Z] Added event to the Dashboard: "
        f"Product: {SOCKS}; Average order quantity: 5.5",
    ])


def test_late_records_follow_the_per_record_rule(spark):
    arrivals = [(1000, "2"), (6000, "4"), (2000, "10"), (3000, "6"), (10000, "1")]
    log = order_log(spark, [("t", 0, i, ms, "A", q) for i, (ms, q) in enumerate(arrivals)])
    final = window_average_final(log).select(
        (F.unix_millis("window_start") - F.lit(int(EPOCH.timestamp() * 1000))).alias("start"),
        "order_count", "avg_quantity",
    )
    assert {r.start: (r.order_count, r.avg_quantity) for r in final.collect()} == {
        0: (1, 2.0), 5000: (1, 4.0)
    }
    late = sorted(r.offset for r in lateness(log, 5000).dropped.collect())
    assert late == [2, 3]
