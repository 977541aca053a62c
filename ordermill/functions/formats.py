"""Text layouts of the order jobs' outputs.

The console outputs of the order feed and of the two order jobs are part of
their interface, so their layouts are fixed here as constants:

* alert line, for each large order;
* dashboard line, for each closed product window;
* receipt line, for each acknowledged send.

Numbers print the way the JVM producers print a double: the shortest decimal
that reads back to the same double, in plain notation with at least one
fractional digit when ``0.001 <= |x| < 10^7`` and as ``<digit>.<digits>E<n>``
otherwise, with ``NaN``, ``Infinity`` and ``-Infinity`` for special values.
Instants print as ISO-8601 in UTC with milliseconds only when non-zero.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.functions.text import utc_date

# Line layouts of the alert job, the dashboard job and the order feed, in that order.
ALERT_LINE_FORMAT = "MyProcessor::got message  K:%s   V:%s"
DASHBOARD_LINE_FORMAT = (
    "Window [%s - %s] Added event to the Dashboard: Product: %s; Average order quantity: %s"
)
RECEIPT_LINE_FORMAT = 'Generated Event:(Product: "%s"; Quantity: %s)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def double_text(x: float) -> str:
    """Shortest round-trip text of one double in the JVM's notation."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0.0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    text = repr(x)  # Python's repr is the shortest text that round-trips
    sign = ""
    if text.startswith("-"):
        sign, text = "-", text[1:]
    mantissa, _, exp = text.partition("e")
    int_part, _, frac_part = mantissa.partition(".")
    digits = int_part + frac_part
    point = len(int_part) + (int(exp) if exp else 0)
    significant = digits.lstrip("0")
    point -= len(digits) - len(significant)
    significant = significant.rstrip("0") or "0"
    if 1e-3 <= abs(x) < 1e7:
        if point <= 0:
            body = "0." + "0" * (-point) + significant
        elif point >= len(significant):
            body = significant + "0" * (point - len(significant)) + ".0"
        else:
            body = significant[:point] + "." + significant[point:]
    elif len(significant) == 1:
        # The JVM prints two digits here, the two closest to the exact value
        # (they differ from "d.0" only for subnormals).
        mantissa2, _, exp2 = f"{abs(x):.1e}".partition("e")
        body = mantissa2 + "E" + str(int(exp2))
    else:
        body = significant[0] + "." + significant[1:] + "E" + str(point - 1)
    return sign + body


@F.pandas_udf(T.StringType())
def _double_text_udf(values: pd.Series) -> pd.Series:
    # Quantities repeat heavily, so format each distinct value once per batch.
    distinct = pd.unique(values.to_numpy())
    table = {float(v): double_text(float(v)) for v in distinct if not math.isnan(v)}
    out = values.map(table)
    return out.where(~values.isna(), "NaN")


def java_double_text(c: Column | str) -> Column:
    """Shortest round-trip text of a double column, null for null.

    Spark's own cast prints the JVM's older, sometimes longer digit strings,
    so this one step runs as an Arrow-batched pandas UDF.
    """
    col = _col(c)
    return F.when(col.isNotNull(), _double_text_udf(col))


def iso_instant(c: Column | str) -> Column:
    """ISO-8601 UTC text of a timestamp: ``yyyy-MM-ddTHH:mm:ss[.SSS]Z``.

    The fraction is printed only when it is not zero, with three digits for
    whole milliseconds and six otherwise, as the JVM prints an instant.
    """
    ts = _col(c)
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = (
        F.when(micros == 0, F.lit(""))
        .when(F.pmod(micros, F.lit(1000)) == 0, F.concat(F.lit("."), F.lpad((micros / 1000).cast("int").cast("string"), 3, "0")))
        .otherwise(F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    )
    # From the count of seconds, as local times are ambiguous when clocks go back.
    second = F.pmod(F.unix_seconds(ts), F.lit(86_400))
    parts = [F.floor(second / 3600), F.floor(second / 60) % 60, second % 60]
    clock = F.concat_ws(":", *[F.lpad(part.cast("string"), 2, "0") for part in parts])
    return F.concat(utc_date(ts).cast("string"), F.lit("T"), clock, fraction, F.lit("Z"))


def alert_line(product: Column | str, raw_value: Column | str) -> Column:
    """The alert job's line; a null key or value prints as ``null``."""
    return F.format_string(ALERT_LINE_FORMAT, _col(product), _col(raw_value))


def dashboard_line(
    window_start: Column | str,
    window_end: Column | str,
    product: Column | str,
    avg_quantity: Column | str,
) -> Column:
    """The dashboard job's line for one closed product window."""
    return F.format_string(
        DASHBOARD_LINE_FORMAT,
        iso_instant(window_start),
        iso_instant(window_end),
        _col(product),
        java_double_text(avg_quantity),
    )


def receipt_line(key: Column | str, value: Column | str) -> Column:
    """The order feed's receipt line; a null key or value prints as ``null``."""
    return F.format_string(RECEIPT_LINE_FORMAT, _col(key), _col(value))


def _first_line(error: Column | str) -> Column:
    return F.regexp_extract(_col(error), r"^([^\n]*)", 1)


def exception_name(error: Column | str) -> Column:
    """Exception class named by an error: its first line up to the first colon, trimmed."""
    head = F.split(_first_line(error), ":", 2).getItem(0)
    return F.when(_col(error).isNotNull(), F.regexp_replace(head, r"^\s+|\s+$", ""))


def exception_message(error: Column | str) -> Column:
    """Message of an error: the rest of its first line after the first colon, trimmed."""
    parts = F.split(_first_line(error), ":", 2)
    rest = F.when(F.size(parts) > 1, parts.getItem(1)).otherwise(F.lit(""))
    return F.when(_col(error).isNotNull(), F.regexp_replace(rest, r"^\s+|\s+$", ""))
