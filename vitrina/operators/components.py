"""Connected components in a number of rounds that grows with the logarithm of the graph's size.

Every round rewires the edges twice.  First each vertex ties its larger
neighbours to the smallest vertex it knows, then its smaller ones and itself.
Connections never change, but paths halve, until every vertex hangs directly
on the smallest one of its component.  The smallest neighbour is a grouped
aggregate (map-side combined), so a vertex with very many edges is reduced
before the shuffle and never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.session import ensure_checkpoint_dir


def _tied_to_smallest(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) with ``m``, the smallest of ``a`` and all its neighbours."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    return edges.join(smallest, "a").withColumn("m", F.least("a", "m"))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(vertex, component) for every vertex named by ``edges``; the component is its smallest vertex."""
    ensure_checkpoint_dir(edges.sparkSession)
    given = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).distinct().checkpoint()
    vertices = given.select(F.explode(F.array("a", "b")).alias("vertex")).distinct()
    links, before = given.where("a != b"), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _tied_to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smaller = _tied_to_smallest(larger)
        links = (smaller.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
                 .where("a != b").distinct().checkpoint())
        # Equal counts and sums of hashes mean equal edges: nothing moved.
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return vertices.join(links.withColumnRenamed("a", "vertex"), "vertex", "left").select(
        "vertex", F.coalesce("b", "vertex").alias("component"))
