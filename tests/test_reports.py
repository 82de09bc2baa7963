import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitrina.functions.numbers import compact_number


def test_compact_number_edges(spark):
    vals = [None, "2.5", "999.5", "1250", "999999", "1500000", "2500000000", "-1500", "0", "1.25"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(compact_number(F.col("v").cast("decimal(18,2)"))).collect()]
    assert got == ["0", "3", "1,000", "1.3K", "1,000.0K", "1.5M", "2.5B", "-1,500", "0", "1"]


def test_compact_number_duckdb_agrees(spark):
    from tests.oracle import duckdb
    from vitrina.plans.duck import compact_sql
    vals = ["2.5", "999.5", "1250", "999999", "1500000", "2500000000", "-1500", "1049.95", "1234567.89"]
    con = duckdb.connect()
    duck = [con.sql(f"SELECT {compact_sql(f'CAST({v} AS DECIMAL(18,2))')}").fetchall()[0][0] for v in vals]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(compact_number(F.col("v").cast("decimal(18,2)"))).collect()]
    assert got == duck
