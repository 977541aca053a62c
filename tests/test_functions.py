import math
import random
import struct

import pytest
from pyspark.sql import functions as F

from ordermill.functions.formats import double_text, java_double_text
from ordermill.functions.keys import canonical_text
from ordermill.functions.text import is_good_quantity, parse_quantity, reject_reason

# Quantity texts and how they read: (text, good, value).
QUANTITY_CASES = [
    ("7.0", True, 7.0), (" 7 ", True, 7.0), ("+7", True, 7.0), ("7.", True, 7.0),
    ("7d", True, 7.0), ("7F", True, 7.0), ("1e1", True, 10.0), ("2E0", True, 2.0),
    (".5", True, 0.5), ("\t6.0", True, 6.0), ("4.0 ", True, 4.0), ("-1.0", True, -1.0),
    ("1.0E7", True, 1e7), ("1e400", True, math.inf), ("-1e400", True, -math.inf),
    ("1" * 400, True, math.inf), ("Infinity", True, math.inf), ("-Infinity", True, -math.inf),
    ("+Infinity", True, math.inf), ("NaN", True, math.nan), ("+NaN", True, math.nan),
    ("0x1p3", False, None), ("nan", False, None), ("inf", False, None), ("infinity", False, None),
    ("", False, None), ("abc", False, None), ("7,5", False, None), ("5 pcs", False, None),
    ("١٢", False, None), ("7e", False, None), (".", False, None), ("NaNd", False, None),
]


def test_quantity_grammar(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in QUANTITY_CASES] + [(None,)], "t string")
    got = df.select("t", is_good_quantity("t").alias("g"), parse_quantity("t").alias("q"),
                    reject_reason("t").alias("r")).collect()
    expected = {t: (g, v) for t, g, v in QUANTITY_CASES}
    for row in got:
        if row.t is None:
            assert (row.g, row.q, row.r) == (False, None, "null_value")
            continue
        good, value = expected[row.t]
        assert row.g is good, row.t
        assert row.r == (None if good else "unparseable"), row.t
        if value is None:
            assert row.q is None
        elif math.isnan(value):
            assert math.isnan(row.q)
        else:
            assert row.q == value, row.t


@pytest.mark.parametrize(
    "value,text",
    [(7.0, "7.0"), (10 / 3, "3.3333333333333335"), (1e7, "1.0E7"), (1e-4, "1.0E-4"),
     (0.001, "0.001"), (9999999.0, "9999999.0"), (123456789.0, "1.23456789E8"), (1e23, "1.0E23"),
     (-1.0, "-1.0"), (0.0, "0.0"), (-0.0, "-0.0"), (math.inf, "Infinity"), (-math.inf, "-Infinity"),
     (math.nan, "NaN"), (5e-324, "4.9E-324"), (1234567.125, "1234567.125")],
)
def test_double_text_layout(value, text):
    assert double_text(value) == text


def test_double_text_agrees_with_the_jvm_where_the_jvm_is_shortest(spark):
    rng = random.Random(7)
    values = [struct.unpack("d", struct.pack("Q", rng.getrandbits(64)))[0] for _ in range(3000)]
    values += [rng.uniform(-1e9, 1e9) * 10 ** rng.randint(-9, 9) for _ in range(3000)]
    values = [v for v in values if not math.isnan(v)]
    rows = spark.createDataFrame([(v,) for v in values], "d double").select(
        "d", F.col("d").cast("string").alias("jvm"), java_double_text("d").alias("ours")
    ).collect()
    for r in rows:
        # Both read back to the same double; ours is never longer.
        assert float(r.ours.replace("E", "e")) == r.d or math.isinf(r.d)
        assert len(r.ours) <= len(r.jvm)
        mant_ours, mant_jvm = r.ours.split("E")[0], r.jvm.split("E")[0]
        if len(mant_ours) == len(mant_jvm):
            assert r.ours == r.jvm


def test_java_double_text_keeps_null_and_nan(spark):
    rows = spark.createDataFrame([(None,), (float("nan"),), (2.5,)], "d double").select(
        java_double_text("d").alias("t")
    ).collect()
    assert [r.t for r in rows] == [None, "NaN", "2.5"]


def test_canonical_key():
    assert canonical_text("  Bamboo  Socks (Pack of 5) ") == "bamboo socks (pack of 5)"
    assert canonical_text("Café Filter Cloth") == canonical_text("Café Filter Cloth")
    assert canonical_text("Açaí\tSoap Bar") == "açaí soap bar"
