"""The strict number rule against an independent Python reading of the same rule."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from airshed.functions.numbers import parse_decimal, parse_year

_DECIMAL = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")


def expected(text):
    if text is None:
        return None
    core = text.strip(" \t\n\r\f\v")
    if not _DECIMAL.fullmatch(core) or not core.isascii():
        return None
    value = float(core)
    return value if math.isfinite(value) else None


pieces = st.sampled_from(["1", "0", "9", ".", "5", "e", "E", "-", "+", ",", " ", "\t", "x", "d", "NaN", "Infinity",
                          "3.520E-01", "1e999", "0,35", "12"])
texts = st.one_of(st.none(), st.lists(pieces, min_size=0, max_size=6).map("".join))


@settings(max_examples=60, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_parse_decimal_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_decimal("t")).collect()]
    assert got == [expected(v) for v in values]


def test_years(spark):
    df = spark.createDataFrame([("2019",), ("19",), (" 2019",), ("20190",), (None,), ("２０１９",)], "t string")
    assert [r[0] for r in df.select(parse_year("t")).collect()] == [2019, None, None, None, None, None]
