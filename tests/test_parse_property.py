"""The quantity grammar and parse, checked against a hand-written parser on generated texts."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ordermill.functions.text import is_good_quantity, parse_quantity

ALPHABET = "0123456789+-.eEdDfFxXpPNnaAIinfty \t\n\x00١,"


def _digits(s, i):
    j = i
    while j < len(s) and s[j] in "0123456789":
        j += 1
    return j


def expected(text):
    """(good, value) by the grammar, written out without regular expressions."""
    if text is None:
        return False, None
    s = text
    while s and ord(s[0]) <= 0x20:
        s = s[1:]
    while s and ord(s[-1]) <= 0x20:
        s = s[:-1]
    body = s[1:] if s[:1] in ("+", "-") else s
    negative = s[:1] == "-"
    if body == "NaN":
        return True, math.nan
    if body == "Infinity":
        return True, -math.inf if negative else math.inf
    i = _digits(body, 0)
    int_digits = i
    frac_digits = 0
    if i < len(body) and body[i] == ".":
        j = _digits(body, i + 1)
        frac_digits = j - i - 1
        i = j
    if int_digits == 0 and frac_digits == 0:
        return False, None
    if i < len(body) and body[i] in "eE":
        k = i + 1
        if k < len(body) and body[k] in "+-":
            k += 1
        m = _digits(body, k)
        if m == k:
            return False, None
        i = m
    number_end = i
    if i < len(body) and body[i] in "dDfF":
        i += 1
    if i != len(body):
        return False, None
    return True, float(s[: len(s) - len(body) + number_end])


@settings(max_examples=120, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12)), min_size=1, max_size=40))
def test_parse_matches_hand_written_parser(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", is_good_quantity("t").alias("g"), parse_quantity("t").alias("q")
    ).collect()
    for row in rows:
        good, value = expected(row.t)
        assert row.g is good, repr(row.t)
        if value is None:
            assert row.q is None, repr(row.t)
        elif math.isnan(value):
            assert math.isnan(row.q), repr(row.t)
        else:
            assert row.q == value, repr(row.t)


SPECIAL_TEXTS = ["0X1P3", "0x1p3", "-0x1p5000", "INF", "Inf", "Nan", "nan", "-nan", "+inf", "-infinity",
                 "INFINITY", "1e400", "-1e400", "Infinity ", " NaN", "+NaN", "-Infinity", "NaNd", "Infinityf",
                 "1e-400", "0x", "x1", "1x"]


def test_special_texts(spark):
    rows = spark.createDataFrame([(t,) for t in SPECIAL_TEXTS], "t string").select(
        "t", is_good_quantity("t").alias("g"), parse_quantity("t").alias("q")
    ).collect()
    for row in rows:
        good, value = expected(row.t)
        assert row.g is good, repr(row.t)
        if value is not None and not math.isnan(value):
            assert row.q == value, repr(row.t)


def test_known_texts():
    assert expected(" +7.5e1d ") == (True, 75.0)
    assert expected("7.") == (True, 7.0)
    assert expected(".5") == (True, 0.5)
    assert expected("e5") == (False, None)
    assert expected("-Infinity") == (True, -math.inf)
    assert expected("nan") == (False, None)
