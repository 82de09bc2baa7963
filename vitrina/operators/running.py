"""Running sums along an order without a single-task window.

Rows are range-partitioned on their order.  Each block is summed within
itself, and the sums of earlier blocks (one row per block, a size fixed by
the partition count) are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.operators.ids import default_blocks
from vitrina.session import ensure_checkpoint_dir


def sum_before(df: DataFrame, order: list[Column], amount: str, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``amount`` over all rows that come earlier in ``order`` (0 for the first)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    # Range bounds are sampled anew on each run, so both uses must read the same stored blocks.
    blocked = df.repartitionByRange(default_blocks(spark), *order).withColumn("_blk", F.spark_partition_id()).checkpoint()
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocked.groupBy("_blk").agg(F.sum(amount).alias("_sum")).select(
        "_blk", F.coalesce(F.sum("_sum").over(earlier.orderBy("_blk")), F.lit(0)).alias("_off"))
    within = F.coalesce(F.sum(amount).over(earlier.partitionBy("_blk").orderBy(*order)), F.lit(0))
    return blocked.withColumn("_in", within).join(F.broadcast(offsets), "_blk").withColumn(
        name, F.col("_off") + F.col("_in")).drop("_blk", "_in", "_off")
