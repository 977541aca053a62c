"""The order facts: what counts as one order, and how often its records move."""

from ordermill.plans.facts import order_facts
from tests.builders import order_log


def test_copies_and_retries_are_one_order(spark):
    # Made-up orders: offset 1 landed twice and was sent again as 4; the others differ in one column.
    rows = [
        ("t", 0, 1, 0, " Red  Mug", "7.0"), ("t", 0, 1, 0, " Red  Mug", "7.0"), ("t", 0, 4, 0, " Red  Mug", "7.0"),
        ("t", 0, 5, 1, " Red  Mug", "7.0"), ("t", 0, 6, 0, None, "7.0"), ("t", 0, 7, 0, " Red  Mug", "7"),
    ]
    found = {r.offset: (r.product, r.sends) for r in order_facts(order_log(spark, rows)).collect()}
    assert found == {1: ("red mug", 2), 5: ("red mug", 1), 6: (None, 1), 7: ("red mug", 1)}


def test_records_shuffle_once(spark):
    """Large tables, as far as the planner knows: no broadcast joins, no plans changed at run time."""
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        plan = order_facts(order_log(spark, []))._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert plan.count("Exchange ") == 1
