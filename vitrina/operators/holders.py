"""Who held a value at a given turn: the lowest-numbered holder.

A hold says that ``who`` had ``key`` after turn ``since`` and up to turn
``until``.  Each key is worked off by itself.  The turns of a crowded key are cut
into spans, and each of them is worked off from three things: holds that begin or
end in it, probes in it, and the lowest of the holds that last all through it.  So no
group grows with the number of holders of a value, and a value that nearly
everyone holds spreads over all spans.

A hold that lasts through many spans isn't repeated for each.  It is laid over
blocks of 1, 2, 4, ... spans, at most two of each size, and a span with probes
looks into the one block of each size that it lies in.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turns that one group of a crowded key may cover.
SPAN = 200_000
_FOREVER = (1 << 63) - 1


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by key, span and turn: a hold's row (``until`` set) adds it, a probe's row asks for the lowest alive."""
    group, alive = None, []
    for rows in batches:
        found = []
        for key, span, at, until, who in zip(*(rows[c].tolist() for c in ("key", "span", "at", "until", "who"))):
            if (key, span) != group:
                group, alive = (key, span), []
            if until >= 0:
                heapq.heappush(alive, (who, until))
                continue
            while alive and alive[0][1] < at:
                heapq.heappop(alive)
            if alive:
                found.append((key, at, alive[0][0]))
        yield pd.DataFrame(found, columns=["key", "turn", "who"])


def _block(size: int, number: Column) -> Column:
    """The block of 2 ** ``size`` spans with this number."""
    return F.struct(F.lit(size).alias("size"), number.cast("bigint").alias("number"))


def _ends_of_size(first: Column, end: Column, size: int) -> list[Column]:
    """The blocks of one size, or nulls, among the fewest that make up the spans from ``first`` to before ``end``."""
    low, high = F.shiftright(first + ((1 << size) - 1), size), F.shiftright(end, size)
    return [F.when((low < high) & (side % 2 == 1), _block(size, number)) for side, number in ((low, low), (high, high - 1))]


def lowest_holders(holds: DataFrame, probes: DataFrame, turns: int, span: int = SPAN, crowded: list[str] | None = None) -> DataFrame:
    """(key, turn, who) for each distinct probe (key, turn) that finds a holder.

    ``holds`` has key, who, since and until; a ``since`` of 0 means from the
    start, a null ``until`` for good.  Turns run from 1 to ``turns``.
    Of the keys only ``crowded`` ones, if given, are cut into spans.
    """
    cut = F.lit(True) if crowded is None else F.col("key").isin(crowded)
    last = turns // span
    sizes = range(last.bit_length() + 1)
    # Holds for good end past the largest block, so those from the start fill it alone.
    end = 1 << last.bit_length()
    h = holds.select(
        "key", "who", "since", F.coalesce("until", F.lit(_FOREVER)).alias("until"),
        F.when(F.col("since") <= 0, -1).otherwise(F.floor(F.col("since") / span)).alias("_from"),
        F.when(F.col("until").isNull(), end).otherwise(F.floor(F.col("until") / span)).alias("_to"))
    partly = (h.select("key", "who", "since", "until", F.explode(
        F.when(cut, F.array_distinct(F.array("_from", "_to"))).otherwise(F.array(F.lit(0).cast("bigint")))).alias("span"))
              .where(F.col("span").between(0, last))
              .select("key", "span", F.greatest("since", F.col("span") * span - 1).alias("at"), "until", "who"))
    blocks = [b for size in sizes for b in _ends_of_size(F.col("_from") + 1, F.col("_to"), size)]
    lasting = (h.where(cut & (F.col("_to") - F.col("_from") > 1)).groupBy("key", "_from", "_to").agg(F.min("who").alias("who"))
               .select("key", "who", F.explode(F.array_compact(F.array(*blocks))).alias("block"))
               .groupBy("key", "block").agg(F.min("who").alias("who")))
    asked = probes.select("key", F.col("turn").alias("at")).distinct().select(
        "key", F.when(cut, F.floor(F.col("at") / span)).otherwise(0).alias("span"), "at", F.lit(-1).cast("bigint").alias("until"), F.lit(0).cast("bigint").alias("who"))
    around = F.array(*[_block(size, F.shiftright("span", size)) for size in sizes])
    wholly = (asked.where(cut).select("key", "span").distinct().withColumn("block", F.explode(around)).join(lasting, ["key", "block"])
              .groupBy("key", "span").agg(F.min("who").alias("who"))
              .select("key", "span", (F.col("span") * span - 1).alias("at"), F.lit(_FOREVER).alias("until"), "who"))
    # Of rows with one turn, probes come first: a hold counts from the next turn on.
    rows = partly.unionByName(wholly).unionByName(asked).repartition("key", "span").sortWithinPartitions("key", "span", "at", "until")
    return rows.mapInPandas(_sweep, "key string, turn bigint, who bigint")
