"""Scalar expressions against Python's own string methods and hand-worked values."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from estrato.functions import normalize_code, percent_of, round2, zero_pad_key
from estrato.functions.text import UNICODE_WHITESPACE


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x"))).first()[0]


def test_whitespace_list_matches_python():
    import sys

    expected = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace())
    assert UNICODE_WHITESPACE == expected


@pytest.mark.parametrize(
    "value,expected",
    [("12345", "0012345"), ("99999999", "99999999"), ("-12", "-000012"), ("", "0000000"),
     ("abc", "0000abc"), (None, None), ("　3550308\xa0", "3550308"), ("3550308.0", "3550308.0"),
     ("\t357754 ", "0357754")],
)
def test_zero_pad_key(spark, value, expected):
    assert one(spark, zero_pad_key, value) == expected


def test_normalize_code(spark):
    assert one(spark, normalize_code, "\tsp ") == "SP"
    assert one(spark, normalize_code, None) is None


@pytest.mark.parametrize("num,den,expected", [(1, 32, 3.12), (5, 32, 15.62), (23, 4000, 0.57), (1, 3, 33.33)])
def test_percent_rounding(spark, num, den, expected):
    df = spark.createDataFrame([(num, den)], "n long, d long")
    assert df.select(percent_of(F.col("n") / F.col("d"))).first()[0] == expected


def test_round2_difference(spark):
    df = spark.createDataFrame([(0.125,), (-1.005,)], "x double")
    assert [r[0] for r in df.select(round2("x")).collect()] == [0.12, -1.0]


key_text = st.text(
    alphabet=st.sampled_from(list("0123456789+-ab.") + list(UNICODE_WHITESPACE[:12]) + ["　"]),
    max_size=10,
)


@settings(max_examples=60, deadline=None)
@given(st.lists(key_text, min_size=1, max_size=20))
def test_zero_pad_agrees_with_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(zero_pad_key("x")).collect()]
    assert got == [v.strip().zfill(7) for v in values]


@settings(max_examples=40, deadline=None)
@given(st.lists(key_text, min_size=1, max_size=20))
def test_normalize_code_agrees_with_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(normalize_code("x")).collect()]
    assert got == [v.strip().upper() for v in values]


@pytest.mark.parametrize("num,den,expected", [(1, 160, 0.62), (23, 4000, 0.57), (1, 3, 33.33), (2, 0, None)])
def test_percent_ratio_multiplies_before_dividing(spark, num, den, expected):
    from estrato.functions import percent_ratio

    df = spark.createDataFrame([(num, den)], "n long, d long")
    assert df.select(percent_ratio("n", "d")).first()[0] == expected
