"""Physical plans of every batch report: no row-at-a-time Python, no sort-based record aggregation."""

import importlib
import os

import pytest

MODULES = ["alerts", "windows", "records", "consumers", "producers", "products", "tracing", "facts", "recovery", "repartition", "notifications"]


def _reports():
    for name in MODULES:
        module = importlib.import_module(f"ordermill.plans.{name}")
        for attr in sorted(dir(module)):
            if attr.endswith("_from_tables"):
                yield pytest.param(attr[: -len("_from_tables")], getattr(module, attr),
                                   id=attr[: -len("_from_tables")])


def test_window_reports_shuffle_records_once(spark):
    """Large tables, as far as the planner knows: no broadcast joins, no plans changed at run time."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        report = importlib.import_module("ordermill.plans.windows").window_average_final_from_tables
        plan = report(spark, folder)._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    exchanged = [node.split("\n")[1] for node in plan.split("- Exchange ")[1:]]
    totals = [node for node in exchanged if "partial_" in node]  # per chunk or per window
    tables = [node for node in exchanged if "_before" in node or "_chunk_max" in node]
    assert len(totals) == 2 and len(tables) == 2  # the chunk table is small
    assert len(exchanged) - len(totals) - len(tables) == 1
