"""Readers and writers for the order platform's tables and topics."""

from ordermill.sources.tables import (
    OFFSET_COMMITS_SCHEMA,
    ORDER_LOG_SCHEMA,
    SEND_RECEIPTS_SCHEMA,
    read_offset_commits,
    read_order_log,
    read_send_receipts,
    table_path,
)

__all__ = [
    "ORDER_LOG_SCHEMA",
    "SEND_RECEIPTS_SCHEMA",
    "OFFSET_COMMITS_SCHEMA",
    "read_order_log",
    "read_send_receipts",
    "read_offset_commits",
    "table_path",
]
