"""Hand-worked cases at the edges of reports: single sends, failed-only topics, odd bytes, time zones."""

import datetime as dt

from ordermill.functions.formats import iso_instant
from ordermill.functions.text import is_good_quantity, utf8
from ordermill.plans import producers
from pyspark.sql import functions as F
from tests.builders import order_log, send_receipts

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_a_client_with_one_send_has_no_gaps(spark):
    receipts = send_receipts(spark, [(1, "c", "t", 0, 1, "A", "1.0", T0, T0, None)])
    row = producers.arrival_gap_stats(receipts).first()
    assert (row.sends, row.gaps, row.min_gap_ms, row.paced_share) == (1, 0, None, None)


def test_a_topic_with_only_failed_sends_is_reconciled(spark):
    receipts = send_receipts(spark, [(1, "c", "failed", None, None, "A", "1.0", T0, T0, "TimeoutException: late")])
    log = order_log(spark, [("landed", 0, 1, 0, "A", "1.0")])
    found = {r.topic: tuple(r)[1:] for r in producers.receipt_log_reconciliation(receipts, log).collect()}
    assert found == {"failed": (0, 0, 0, 0, 0, 0, 0), "landed": (0, 0, 0, 0, 1, 0, 1)}


def test_a_line_separator_after_a_number_is_bad(spark):
    rows = spark.createDataFrame([("7",), ("7\u2028",), ("7\u0085",)], "v string")  # made-up bad texts
    assert [r[0] for r in rows.select(is_good_quantity("v")).collect()] == [True, False, False]


def test_malformed_bytes_become_readable_text(spark):
    rows = spark.createDataFrame([(b"A\xff",)], "key binary")  # made-up corrupted key
    assert rows.select(utf8("key")).first()[0] == "A\ufffd"


def test_instants_print_in_utc_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # The hour before clocks go forward, and both hours that share a local time when they go back.
        instants = {1710037800000: "2024-03-10T02:30:00Z", 1730611800000: "2024-11-03T05:30:00Z", 1730615400250: "2024-11-03T06:30:00.250Z"}
        for millis, text in instants.items():
            assert spark.range(1).select(iso_instant(F.timestamp_millis(F.lit(millis)))).first()[0] == text
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
