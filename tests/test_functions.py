from decimal import Decimal

from pyspark.sql import functions as F
from vitrina.functions.numbers import clamp_0_100, int_or_null, leading_int, leading_number
from vitrina.functions.text import ilike_contains, trim_ws
from vitrina.sources.requests import form_pairs, pair_map, pair_value, param


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_integer_readings(spark):
    vals = [("",), ("12.7",), ("12abc",), ("abc",), (None,), (" 42 ",), ("-3",), ("1e3",)]
    assert _one(spark, int_or_null(F.col("v")), vals, "v string") == [None, 12, None, None, None, 42, -3, 1000]
    assert _one(spark, leading_int(F.col("v")), vals, "v string") == [0, 12, 12, 0, 0, 42, -3, 1]
    assert _one(spark, leading_number(F.col("v")), [("339.905",), ("x",), ("10abc",)], "v string") == [
        Decimal("339.91"), Decimal("0.00"), Decimal("10.00")]


def test_clamp_keeps_null(spark):
    assert _one(spark, clamp_0_100(F.col("v")), [(120,), (-3,), (None,), (55,)], "v int") == [100, 0, None, 55]


def test_trim_and_match(spark):
    assert _one(spark, trim_ws(F.col("v")), [("\t a b \n",), (None,)], "v string") == ["a b", None]
    rows = [("iPhone 13 Pro", "pro"), ("iPhone", "i_h"), ("a\\b", "a\\b"), (None, "x"), ("Pacífico", "PACÍ")]
    assert _one(spark, ilike_contains(F.col("t"), F.col("p")), rows, "t string, p string") == [
        True, True, True, False, True]


def test_query_params_last_key_wins(spark):
    rows = [("q=a+b&x=1&q=%C3%ADc&flag",), ("qq=1",), (None,), ("id=12&id=",)]
    df = spark.createDataFrame(rows, "qs string")
    got = df.select(param(F.col("qs"), "q"), param(F.col("qs"), "flag"), param(F.col("qs"), "id")).collect()
    assert [tuple(r) for r in got] == [("íc", "", None), (None, None, None), (None, None, None), (None, None, "")]
    pv = df.select(pair_value(form_pairs(F.col("qs")), "q")).collect()
    assert [r[0] for r in pv] == ["íc", None, None, None]
    m = df.select(pair_map(form_pairs(F.col("qs")), ["q", "x"])).collect()[0][0]
    assert m == {"q": "íc", "x": "1"}
