"""Small order-log tables built in the tests."""

from __future__ import annotations

import datetime as dt

from ordermill.sources.tables import OFFSET_COMMITS_SCHEMA, ORDER_LOG_SCHEMA, SEND_RECEIPTS_SCHEMA

EPOCH = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(ms: int) -> dt.datetime:
    return EPOCH + dt.timedelta(milliseconds=ms)


def order_log(spark, rows):
    """rows: (topic, partition, offset, ms, key text or None, value text or None[, headers])."""
    data = []
    for r in rows:
        topic, partition, offset, ms, key, value = r[:6]
        headers = r[6] if len(r) > 6 else None
        data.append((
            topic, partition, offset, at(ms), 0,
            None if key is None else key.encode("utf-8"),
            None if value is None else value.encode("utf-8"),
            headers,
        ))
    return spark.createDataFrame(data, ORDER_LOG_SCHEMA)


def send_receipts(spark, rows):
    return spark.createDataFrame(rows, SEND_RECEIPTS_SCHEMA)


def offset_commits(spark, rows):
    return spark.createDataFrame(rows, OFFSET_COMMITS_SCHEMA)
