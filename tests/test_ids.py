"""New ids are distinct, dense and the same whenever the result is read."""

from pyspark.sql import functions as F

from vitrina.functions.numbers import leading_number
from vitrina.operators.ids import assign_ids


def test_ids_of_a_large_stored_table_are_dense_and_stable(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(400_000).select(F.xxhash64("id").alias("k")).write.parquet(path)
    numbered = assign_ids(spark.read.parquet(path), [F.col("k")], 0)
    numbered.write.parquet(str(tmp_path / "out"))
    out = spark.read.parquet(str(tmp_path / "out"))
    assert out.agg(F.min("new_id"), F.max("new_id"), F.count_distinct("new_id")).first() == (1, 400_000, 400_000)
    assert out.join(numbered, ["k", "new_id"]).count() == 400_000


def test_an_amount_too_large_for_its_column_counts_as_none(spark):
    rows = spark.createDataFrame([("1e17",), ("12.5",), ("x",)], "t string")
    assert [float(r[0]) for r in rows.select(leading_number(rows.t)).collect()] == [0, 12.5, 0]
