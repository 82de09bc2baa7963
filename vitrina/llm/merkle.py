"""Merkle fingerprints of documents: a tree of hashes over sections, paragraphs and short pieces.

Blank lines part a text into sections and line ends part a section into
paragraphs.  A paragraph's leaves are its pieces of up to ``PIECE``
characters.  Each inner hash covers the hashes below it, so equal roots mean
equal texts, and comparing two trees from the root down finds the
paragraphs in which they differ.

Everything is made of SQL functions, so no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.llm.corpus import read_table

PIECE = 16
_BLANK_LINES = r"\n(?:[ \t]*\n)+"
#: At most so many blocks of ids; their table is broadcast.
_BLOCKS = 20_000


def tree(text: Column) -> Column:
    """An array of sections, each ``(hash, paragraphs)``, its paragraphs each ``(hash, pieces)``.

    A null text is taken as empty; an empty text has one section with one
    empty paragraph.
    """
    pieces = lambda p: F.transform(F.regexp_extract_all(p, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0)), lambda x: F.xxhash64(x))
    paragraphs = lambda s: F.transform(F.split(s, "\n"), lambda p: F.struct(F.sha2(p, 256).alias("hash"), pieces(p).alias("pieces")))
    sections = F.transform(F.split(F.coalesce(text, F.lit("")), _BLANK_LINES), paragraphs)
    return F.transform(sections, lambda ps: F.struct(_over(ps).alias("hash"), ps.alias("paragraphs")))


def _over(nodes: Column) -> Column:
    """The hash of a node: over the hashes of the nodes below it, in order."""
    return F.sha2(F.array_join(F.transform(nodes, lambda n: n["hash"]), ""), 256)


def root(tree_col: Column, text: Column) -> Column:
    """The root hash, as hexadecimal text.  It also covers the blank lines between sections."""
    gaps = F.array_join(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_BLANK_LINES), F.lit(0)), "|")
    return F.sha2(F.concat(_over(tree_col), gaps), 256)


def likeness(a: Column, b: Column) -> Column:
    """The share of distinct pieces that two trees have in common, from 0 to 1; 1 for equal trees."""
    pieces = lambda t: F.array_distinct(F.flatten(F.flatten(t["paragraphs"])["pieces"]))
    return F.when(_over(a) == _over(b), F.lit(1.0)).otherwise(
        2.0 * F.size(F.array_intersect(pieces(a), pieces(b))) / F.greatest(F.size(pieces(a)) + F.size(pieces(b)), F.lit(1)))


def edited_paragraphs(a: Column, b: Column) -> Column:
    """The (section, paragraph) places, from 0, at which two trees differ; equal sections are not looked into."""
    def places(x: Column, y: Column) -> Column:
        """Places where the hashes of two node arrays differ, or only one has a node."""
        most = F.greatest(F.coalesce(F.size(x), F.lit(0)), F.coalesce(F.size(y), F.lit(0)))
        return F.filter(F.sequence(F.lit(0), most - 1), lambda i: ~F.get(x, i)["hash"].eqNullSafe(F.get(y, i)["hash"]))

    inside = lambda i: F.transform(places(F.get(a, i)["paragraphs"], F.get(b, i)["paragraphs"]),
                                   lambda j: F.struct(i.alias("section"), j.alias("paragraph")))
    return F.flatten(F.transform(places(a, b), inside))


def with_next(docs: DataFrame, rows_per_block: int = 2000) -> DataFrame:
    """(doc_id, text, next_text): each text with that of the next lower id; the lowest is followed by the highest.

    Ids are cut into blocks of equal width.  The highest row of a block also
    goes to the block above, where it follows the lowest one, so a window in
    each block sees every pair and texts are shuffled once.  Rows with
    equal ids follow each other in text order; a null id counts as lowest.
    """
    ids = docs.select("doc_id")
    low, high, rows = ids.agg(F.min("doc_id"), F.max("doc_id"), F.count(F.lit(1))).first()
    low = 0 if low is None else low
    span = (high or 0) - low + 1
    width = max(1, span * rows_per_block // max(rows, 1), -(-span // _BLOCKS))
    block = F.coalesce(F.expr(f"(doc_id - {low}) div {width}"), F.lit(-1))
    # One row for each block: its highest id, and the block that holds the row before it.
    tops = ids.groupBy(block.alias("block")).agg(F.max("doc_id").alias("top"))
    above = Window.orderBy("block")
    tops = tops.select("block", "top", F.lead("block").over(above).alias("above"),
                       F.min("block").over(Window.partitionBy(F.lit(0))).alias("lowest"))
    placed = docs.select("doc_id", "text").withColumn("block", block).join(F.broadcast(tops), "block")
    is_top = F.col("doc_id").eqNullSafe(F.col("top"))
    guest = F.when(is_top, F.coalesce("above", "lowest"))
    spread = placed.select(
        "doc_id", "text", F.posexplode(F.filter(F.array(F.col("block"), guest), lambda b: b.isNotNull())).alias("guest", "block"))
    last_comes_round = (F.col("guest") == 1).cast("int")
    w = Window.partitionBy("block").orderBy(last_comes_round, F.col("doc_id").desc_nulls_last(), "text")
    return (spread.withColumn("next_text", F.coalesce(F.lead("text").over(w), F.lit("")))
            .where("guest = 0").select("doc_id", "text", "next_text"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its text with the last third replaced by the next document's start."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(docs).withColumn("n_chars", F.length("text").cast("bigint"))
    cut = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - cut), F.substring("next_text", F.lit(1), cut))
    trees = (paired.withColumn("edited", edited).withColumn("own", tree(F.col("text")))
             .withColumn("changed", tree(F.col("edited"))).withColumn("following", tree(F.col("next_text"))))
    return trees.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                        root(F.col("own"), F.col("text")).alias("fingerprint"),
                        root(F.col("changed"), F.col("edited")).alias("edited_fingerprint"),
                        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
                        likeness(F.col("own"), F.col("following")).alias("near_next"))
