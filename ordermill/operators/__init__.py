"""Relational building blocks of the order jobs."""

from ordermill.operators.lateness import LatenessSplit, split_late
from ordermill.operators.ordered import count_below, neighbor, offset_chunk, running_max_before
from ordermill.operators.records import RECORD_ID, decoded_records, distinct_records, good_order_rows, good_orders
from ordermill.operators.running import running_totals
from ordermill.operators.windows import window_totals

__all__ = [
    "RECORD_ID",
    "distinct_records",
    "decoded_records",
    "good_orders",
    "good_order_rows",
    "LatenessSplit",
    "split_late",
    "offset_chunk",
    "running_max_before",
    "neighbor",
    "count_below",
    "running_totals",
    "window_totals",
]
