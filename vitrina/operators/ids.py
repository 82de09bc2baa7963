"""New increasing ids without a single-task window.

Rows are range-partitioned on their order; each block counts its rows, a
running sum over the (few) blocks gives each block's offset, and a row's id
is ``base + offset + rank inside its block``.  The block offsets are one row
per partition, a size fixed by the partition count, so they are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.session import ensure_checkpoint_dir


def default_blocks(spark) -> int:
    return max(8, int(spark.conf.get("spark.sql.shuffle.partitions")) * 4)


def assign_ids(df: DataFrame, order: list[Column], base: Column | int, name: str = "new_id") -> DataFrame:
    """``df`` with ``name`` = base + 1, base + 2, ... following ``order``.

    ``base`` is a literal or a column of ``df`` (for example the largest
    stored id attached with ``with_base``).
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    # Range bounds are sampled anew on each run, so counts and ranks must read the same stored blocks.
    blocked = df.repartitionByRange(default_blocks(spark), *order).withColumn("_blk", F.spark_partition_id()).checkpoint()
    counts = blocked.groupBy("_blk").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_blk", F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_off"))
    ranked = blocked.withColumn("_rn", F.row_number().over(Window.partitionBy("_blk").orderBy(*order)))
    out = ranked.join(F.broadcast(offsets), "_blk")
    base_col = F.lit(base) if isinstance(base, int) else base
    return out.withColumn(name, (base_col + F.col("_off") + F.col("_rn")).cast("bigint")).drop("_blk", "_rn", "_off")


def max_id(df: DataFrame, col: str = "id") -> DataFrame:
    """One-row DataFrame holding the largest ``col`` (0 for an empty table)."""
    return df.agg(F.coalesce(F.max(col), F.lit(0)).cast("bigint").alias("_max_id"))


def with_base(df: DataFrame, base_row: DataFrame) -> DataFrame:
    """Attach the one-row ``_max_id`` to every row (a broadcast of a single row)."""
    one = base_row.withColumn("_one", F.lit(0))
    return df.withColumn("_one", F.lit(0)).join(F.broadcast(one), "_one").drop("_one")
