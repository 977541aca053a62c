"""Column expressions shared by the order jobs.

Everything here returns a ``Column`` built from Spark's own functions, so it
runs inside whole-stage code generation.  The two exceptions are marked: the
shortest round-trip number text and Unicode NFC key normalisation have no
Spark built-in, and run as Arrow-batched pandas UDFs.
"""

from ordermill.functions.formats import (
    alert_line,
    dashboard_line,
    exception_message,
    exception_name,
    iso_instant,
    java_double_text,
    receipt_line,
)
from ordermill.functions.keys import canonical_product_key
from ordermill.functions.text import (
    QUANTITY_PATTERN,
    hour_start,
    is_good_quantity,
    parse_quantity,
    reject_reason,
    trim_control,
    utc_date,
    utf8,
    window_start,
)

__all__ = [
    "utf8",
    "trim_control",
    "QUANTITY_PATTERN",
    "is_good_quantity",
    "parse_quantity",
    "reject_reason",
    "window_start",
    "hour_start",
    "utc_date",
    "java_double_text",
    "iso_instant",
    "alert_line",
    "dashboard_line",
    "receipt_line",
    "exception_name",
    "exception_message",
    "canonical_product_key",
]
