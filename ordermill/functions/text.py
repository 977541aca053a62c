"""Decoding record bytes and reading the quantity text.

Producers send the quantity as text.  A text is a good quantity when, after
removing the characters U+0000 to U+0020 from both ends, it is a decimal
number or one of the special values the platform's producers emit:

* an optional sign, then digits with an optional point and fraction (``7``,
  ``7.``, ``7.25``, ``.5``), an optional exponent (``1e1``, ``2E0``) and an
  optional ``d``/``f`` type suffix in either case;
* ``NaN`` or ``Infinity``, exact case, with an optional sign.

Everything else (empty text, ``nan``, ``inf``, ``7,5``, ``5 pcs``, hex
literals, non-Latin digits, JSON) is bad, and so is a null value.  A good
text is rounded to the nearest double, so a 400-digit number becomes
Infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000..U+0020, removed from both ends of a quantity text.
_CONTROL_CHARS = "".join(chr(c) for c in range(0x21))

# Grammar of a good quantity text, after trimming (see the module docstring).
QUANTITY_PATTERN = r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)\z"

NULL_VALUE = "null_value"
UNPARSEABLE = "unparseable"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8(c: Column | str) -> Column:
    """Bytes read as UTF-8 text; null stays null.

    Malformed bytes become U+FFFD, so that later steps can read every text.
    """
    return F.make_valid_utf8(_col(c).cast("string"))


def trim_control(c: Column | str) -> Column:
    """Remove characters U+0000 to U+0020 from both ends of a text."""
    return F.btrim(_col(c), F.lit(_CONTROL_CHARS))


def is_good_quantity(text: Column | str) -> Column:
    """True when ``text`` is a good quantity; false for bad or null text."""
    return F.coalesce(trim_control(text).rlike(QUANTITY_PATTERN), F.lit(False))


def parse_quantity(text: Column | str) -> Column:
    """The nearest double of a good quantity text, else null.

    Spark's cast reads a trailing ``d``/``f`` type suffix as the JVM does;
    the grammar check rules out the forms the cast would also accept (hex
    literals, ``nan``, ``inf``).
    """
    trimmed = trim_control(text)
    return F.when(trimmed.rlike(QUANTITY_PATTERN), trimmed.try_cast("double"))


def good_quantity_value(text: Column | str) -> Column:
    """The nearest double of a text already known to be a good quantity.

    For use after filtering on ``is_good_quantity``: it skips the grammar
    check (Spark's cast reads the ``d``/``f`` suffix as the JVM does), so
    each record's text is matched against the grammar once.
    """
    return trim_control(text).try_cast("double")


def reject_reason(text: Column | str) -> Column:
    """Why a value cannot be used: ``null_value``, ``unparseable`` or null."""
    t = _col(text)
    return (
        F.when(t.isNull(), F.lit(NULL_VALUE))
        .when(~is_good_quantity(t), F.lit(UNPARSEABLE))
        .otherwise(F.lit(None).cast("string"))
    )


def _bucket_start(ts: Column | str, size_ms: int) -> Column:
    millis = F.unix_millis(_col(ts))
    return F.timestamp_millis(millis - F.pmod(millis, F.lit(size_ms)))


def window_start(ts: Column | str, size_ms: int) -> Column:
    """Start of the tumbling window of ``size_ms`` milliseconds holding ``ts``.

    Windows are ``[start, start + size)`` with start a multiple of the size
    counted from 1970-01-01 UTC; the arithmetic is on epoch milliseconds, so
    the session time zone does not matter.
    """
    return _bucket_start(ts, size_ms)


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return _bucket_start(ts, 3_600_000)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of ``ts``, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86_400)).cast("int"))
