"""From landed rows to distinct, typed order records.

A record is identified by ``(topic, partition, offset)``.  Consumers land
some records more than once, and the copies are equal in every column.  So
filters and projections can run before de-duplication (they shrink what the
shuffle moves), and de-duplication is a ``distinct`` over the projected
columns: a hash aggregate with only grouping keys, which removes copies
map-side before the shuffle, so a record replayed many times never piles up
in one task.  (Keeping the first of each identity with ``dropDuplicates``
would need a sort-based aggregate for text and byte columns.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.text import (
    good_quantity_value,
    is_good_quantity,
    parse_quantity,
    reject_reason,
    utf8,
)

RECORD_ID = ["topic", "partition", "offset"]


def distinct_records(rows: DataFrame, *columns: str | Column) -> DataFrame:
    """One row per record identity, keeping the identity and ``columns``."""
    cols = [F.col(c) for c in RECORD_ID] + [F.col(c) if isinstance(c, str) else c for c in columns]
    return rows.select(*cols).distinct()


def decoded_records(log: DataFrame) -> DataFrame:
    """Every distinct record with its key and value as text and its parsed quantity.

    Columns: topic, partition, offset, timestamp, timestamp_type, product,
    raw_value, quantity, reject_reason.
    """
    return distinct_records(
        log,
        "timestamp",
        "timestamp_type",
        utf8("key").alias("product"),
        utf8("value").alias("raw_value"),
    ).select(
        *RECORD_ID,
        "timestamp",
        "timestamp_type",
        "product",
        "raw_value",
        parse_quantity("raw_value").alias("quantity"),
        reject_reason("raw_value").alias("reject_reason"),
    )


def good_orders(log: DataFrame, *, keyed: bool = True) -> DataFrame:
    """Distinct records with a good quantity (and, by default, a key).

    Columns: topic, partition, offset, timestamp, product, quantity.  The
    filter runs before the shuffle, so bad and keyless records never move.
    """
    return good_order_rows(log, keyed=keyed).distinct()


def good_order_rows(log: DataFrame, *, keyed: bool = True) -> DataFrame:
    """The rows of ``good_orders`` with their copies, not yet shuffled."""
    value = utf8("value")
    cond = is_good_quantity(value)
    if keyed:
        cond = F.col("key").isNotNull() & cond
    return log.where(cond).select(
        *RECORD_ID,
        "timestamp",
        utf8("key").alias("product"),
        good_quantity_value(value).alias("quantity"),
    )
