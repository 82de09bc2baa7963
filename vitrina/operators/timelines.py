"""What happened before: running totals and last values along a key's timeline.

A key's rows are cut into spans of turns.  Each span is worked off by itself
and what earlier spans left behind (one row a key and span) is added, so a
key that holds a large share of all rows still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Turns that one group may cover.
SPAN = 500_000


def with_earlier(rows: DataFrame, key: str, sums: list[str] = [], lasts: list[str] = [], turns: int | None = None,
                 span: int = SPAN) -> DataFrame:
    """``rows`` with ``<name>_before``: the total or the last value of a column at lower turns of the same key.

    ``rows`` has a non-negative number ``turn``; rows of one turn don't see
    each other.  Nulls are passed over, so wrap values that may be null.
    ``turns``, where known, bounds the turns; spans are left out if one holds all.
    """
    one_span = turns is not None and turns < span
    rows = rows.withColumn("_span", F.lit(0) if one_span else F.floor(F.col("turn") / span))
    inside = Window.partitionBy(key, "_span").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    out = rows.withColumns({f"{c}_before": F.coalesce(F.sum(c).over(inside), F.lit(0)) for c in sums}
                           | {f"{c}_before": F.last(c, ignorenulls=True).over(inside) for c in lasts})
    if one_span:
        return out.drop("_span")
    left = rows.groupBy(key, "_span").agg(
        *[F.sum(c).alias(c) for c in sums], *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("turn"))).alias(c) for c in lasts])
    before = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = left.select(F.col(key).alias("_key"), F.col("_span").alias("_at"),
                          *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}") for c in sums],
                          *[F.last(c, ignorenulls=True).over(before).alias(f"_{c}") for c in lasts])
    joined = out.join(carried, out[key].eqNullSafe(F.col("_key")) & (out["_span"] == F.col("_at")))
    return joined.withColumns({f"{c}_before": F.col(f"{c}_before") + F.col(f"_{c}") for c in sums}
                              | {f"{c}_before": F.coalesce(f"{c}_before", f"_{c}") for c in lasts}).select(out.drop("_span").columns)
