"""Mixing sources to target weights by capped water-filling.

A budget of words is shared between sources by weight.  A source can be
repeated at most ``max_epochs`` times, so one whose share is above that is
clamped, and what it can't take is shared again by weight among the others
until no share is above its cap.

A source's documents are then taken ``target / size`` times each: the whole
part for all, one more for a seeded draw of them.  Of ``DRAWS`` seeded
draws, each source uses the one whose words come nearest to its target;
all of them are summed in the same pass over the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.llm.corpus import WORD, read_table

#: Seeded draws to choose from, for each source.
DRAWS = 64
#: Source tables up to this many rows are broadcast (about 100 bytes each).
_SMALL_TABLE = 50_000


def word_count(text: Column) -> Column:
    """The number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``.

    A source is clamped when the water level, budget over weight, passes its
    cap over its weight.  Sources ordered by that ratio are clamped from the
    lowest up, so one running sum finds the level: it is where the rest of
    the budget, spread over the rest of the weight, stays below the next
    ratio.  The table has one row for each source.
    """
    cap = F.col("source_size") * max_epochs
    before = Window.orderBy("_ratio", "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    levels = (sources.withColumn("_ratio", cap / F.col("weight"))
              .withColumn("_budget", F.sum("source_size").over(everything) * share)
              .withColumn("_weight", F.sum("weight").over(everything))
              .withColumn("_rest", F.col("_budget") - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
              .withColumn("_free", F.col("_weight") - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
              .withColumn("_level", F.col("_rest") / F.col("_free"))
              .withColumn("_first", F.min(F.when(F.col("_level") <= F.col("_ratio"), F.struct("_ratio", -F.col("_level")))).over(everything)))
    target = F.least(cap, F.coalesce(-F.col("_first")["col2"] * F.col("weight"), cap))
    return levels.select("source", "source_size", "weight", target.alias("target"))


def _draw(doc_id: Column, k: Column, seed: int) -> Column:
    """A number in [0, 1) that depends on the document, the draw and the seed only."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, k, F.lit(seed)), 11) / F.lit(float(1 << 53))


def plan_mix(docs: DataFrame, weights: list[float], share: float, max_epochs: float, seed: int = 7,
             id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """(source, source_size, target, whole, part, draw): how often each source's documents are taken.

    ``weights`` repeat over the sources in code-point order, a null source
    being one of its own and last.  A source without words takes nothing.
    """
    sized = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                        word_count(F.col(text_col)).alias("size"))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    rates = (fill(sizes.withColumn("weight", weight), share, max_epochs)
             .withColumn("_rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
             .withColumn("whole", F.floor("_rate")).withColumn("part", F.col("_rate") - F.col("whole"))
             .select("source", "source_size", "target", "whole", "part").checkpoint())
    drawn = [F.sum(F.when(_draw(F.col("doc_id"), F.lit(k), seed) < F.col("part"), F.col("size")).otherwise(0)).alias(f"d{k}")
             for k in range(DRAWS)]
    sums = with_source(sized, rates).groupBy("source").agg(*drawn)
    missed = F.transform(F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"d{k}").alias("words")) for k in range(DRAWS)]),
                         lambda d: F.struct(F.abs(d["words"] - F.col("part") * F.col("source_size")).alias("miss"), d["k"].alias("k")))
    best = sums.withColumnRenamed("source", "_s").join(rates, F.col("_s").eqNullSafe(F.col("source")))
    return best.select("source", "source_size", "target", "whole", "part",
                       F.array_min(missed)["k"].alias("draw")).checkpoint()


def with_source(docs: DataFrame, table: DataFrame, source_col: str = "source") -> DataFrame:
    """``docs`` joined with a checkpointed table of one row for each source; broadcast while that is small."""
    side = table.withColumnRenamed("source", "_source")
    if side.count() <= _SMALL_TABLE:
        side = F.broadcast(side)
    return docs.join(side, F.col(source_col).eqNullSafe(F.col("_source"))).drop("_source")


def times_taken(doc_id: Column, seed: int = 7) -> Column:
    """How often a document joined with its source's plan is taken."""
    return (F.col("whole") + (_draw(doc_id, F.col("draw"), seed) < F.col("part")).cast("bigint")).cast("bigint")


def mix(docs: DataFrame, weights: list[float], share: float, max_epochs: float, seed: int = 7,
        id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``docs`` as the mix takes them: rows are left out, kept or repeated, with their columns as they were."""
    plan = plan_mix(docs, weights, share, max_epochs, seed, id_col, source_col, text_col)
    names = [f"_c{i}" for i in range(len(docs.columns))]  # a document column may be called "target" or "draw"
    by_old = dict(zip(docs.columns, names))
    taken = with_source(docs.toDF(*names), plan, by_old[source_col])
    repeated = taken.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), times_taken(F.col(by_old[id_col]), seed).cast("int"))))
    return repeated.select(*names).toDF(*docs.columns)


#: The production mix: weights by source in order, 150 % of the corpus, no source more than twice.
WEIGHTS, SHARE, MAX_EPOCHS = [5.0, 2.0, 1.0], 1.5, 2.0


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the production mix takes of every document: its words, its source's words and target, words taken."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    plan = plan_mix(docs, WEIGHTS, SHARE, MAX_EPOCHS)
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return with_source(sized, plan).select("doc_id", "size", "source_size", "target",
                                           (F.col("size") * times_taken(F.col("doc_id"))).alias("taken"))
