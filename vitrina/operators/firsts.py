"""First row per group without a window.

``first_per_group`` keeps, for each key, the values of the row that sorts
first under an ORDER BY given as a list of sort terms.  It plans as a hash
aggregate with ``min_by``, so a hot key is reduced on the map side before
the shuffle and no group is ever materialised in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Sort:
    """One ORDER BY term over a numeric column."""

    col: str
    descending: bool = False
    nulls_first: bool | None = None  # default: NULLs first ascending, last descending

    def key_fields(self, i: int) -> list[Column]:
        c = F.col(self.col)
        nulls_first = (not self.descending) if self.nulls_first is None else self.nulls_first
        null_rank = F.when(c.isNull(), F.lit(0 if nulls_first else 1)).otherwise(F.lit(1 if nulls_first else 0))
        value = -c if self.descending else c
        return [null_rank.alias(f"n{i}"), value.alias(f"v{i}")]


def sort_key(order: list[Sort]) -> Column:
    fields = []
    for i, s in enumerate(order):
        fields.extend(s.key_fields(i))
    return F.struct(*fields)


def first_per_group(df: DataFrame, key: str, order: list[Sort], values: list[str],
                    prefix: str = "") -> DataFrame:
    """One row per ``key``: the ``values`` of the first row under ``order``."""
    picked = F.min_by(F.struct(*[F.col(v) for v in values]), sort_key(order)).alias("_first")
    out = df.groupBy(key).agg(picked)
    return out.select(key, *[F.col(f"_first.{v}").alias(prefix + v) for v in values])
