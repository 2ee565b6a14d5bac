"""Field parsers, address and distance expressions, on small hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flatlens.functions import cleaning as C
from flatlens.functions.geo import build_address, distance_to_point

NBSP = " "


def _one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("x")).first()["x"]


@pytest.mark.parametrize(
    "text, expected",
    [(f"{NBSP}3 ", 3), ("3", 3), ("+4", 4), ("3.5", None), ("1985 г.", None), ("", None), ("3000000000", None)],
)
def test_strict_int(spark, text, expected):
    assert _one(spark, C.strict_int, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [(f"85{NBSP}000", 85000), ("1.5", 15), ("3 000 000 000", None), ("None", None), ("", None)],
)
def test_digits_to_int(spark, text, expected):
    assert _one(spark, C.digits_to_int, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("54.3 м²", 54.3), ("9 м²", 9.0), ("2,7 м", 2.0), ("ок. 45", None), ("2.7.", None), ("0 м²", 0.0)],
)
def test_first_decimal(spark, text, expected):
    assert _one(spark, C.first_decimal, text) == expected


@pytest.mark.parametrize("text, expected", [("3 / 9", 3), ("-1 / 9", 1), ("цоколь", None)])
def test_first_int(spark, text, expected):
    assert _one(spark, C.first_int, text) == expected


def test_zero_to_null(spark):
    df = spark.createDataFrame([(0,), (5,), (None,)], "v int")
    assert [r[0] for r in df.select(C.zero_to_null(F.col("v"))).collect()] == [None, 5, None]


def test_build_address_keeps_empty_parts_and_order(spark):
    df = spark.createDataFrame([("D", None, "N", "1"), (None, None, None, None), ("", "S", None, None)],
                               "d string, s string, n string, h string")
    out = [r[0] for r in df.select(build_address("Минск", [F.col("d"), F.col("s"), F.col("n"), F.col("h")])).collect()]
    assert out == ["Минск, D, N, 1", "Минск, ", "Минск, , S"]


def test_distance_to_centre(spark):
    df = spark.createDataFrame([(53.902627, 27.561216), (53.961396, 27.657836), (None, 27.5)], "lat double, lon double")
    out = [r[0] for r in df.select(distance_to_point(F.col("lat"), F.col("lon"))).collect()]
    assert out[0] == 0.0
    assert out[1] == pytest.approx(9.095, abs=0.0015)
    assert out[2] is None
