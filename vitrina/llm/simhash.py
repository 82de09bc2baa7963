"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits; a bit is set when it is set in more than half of
the hashes of the text's word shingles, repeats included.  Documents link
when their fingerprints differ in at most ``max_bits`` bits, and a group is
everything reachable over links.

The search runs over distinct fingerprints, so exact copies cost one row.
``max_bits + 1`` trees hold them.  A pair within the distance agrees on all
bits of at least one of as many equal bands, so the root of each tree parts
fingerprints by one band (Hamming distance zero over it).  Below the root,
any node above ``leaf_rows`` picks a vantage fingerprint and parts its rows
into rings of Hamming distance to it.  By the triangle inequality two
linked fingerprints differ by at most ``max_bits`` in that distance, so a
row near a ring's outer edge is also given to the next ring and no pair is
lost.  Leaves are searched exactly and give a spanning tree of their links,
never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from vitrina.llm.corpus import kept, read_table, words
from vitrina.operators.components import connected_components

_HASHES_AT_ONCE = 1 << 16
_RING = 8
_MAX_DEPTH = 24


def simhash(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The fingerprint as a signed 64-bit integer; 0 for a text without words."""
    w = words(text)
    if not w:
        return 0
    n = max(1, len(w) - shingle_words + 1)
    joined = [b" ".join(w[i:i + shingle_words]) for i in range(n)]
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _HASHES_AT_ONCE):
        part = joined[at:at + _HASHES_AT_ONCE]
        digests = b"".join([xxhash.xxh64_digest(s, seed) for s in part])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(len(part), 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """(doc_id, fp bigint), one row for each row of ``docs``; a null text counts as empty."""
    @pandas_udf("bigint")
    def fingerprint(text: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in text], dtype="int64")

    return docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col)).alias("fp"))


def leaf_links(fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """A spanning forest of the pairs of distinct ``fps`` within ``max_bits``.

    Rows are ordered by distance to the first one.  Each reached row is
    compared only with unreached rows whose distance to it differs by at
    most ``max_bits``; what it reaches leaves the search.
    """
    bits = fps.view(np.uint64)
    away = np.bitwise_count(bits ^ bits[0]).astype(np.int16)
    order = np.argsort(away, kind="stable")
    bits, away, names = bits[order], away[order], fps[order]
    links: list[tuple[int, int]] = []
    while len(bits):
        frontier = [(bits[0], away[0], int(names[0]))]
        bits, away, names = bits[1:], away[1:], names[1:]
        while frontier and len(bits):
            one, d, name = frontier.pop()
            lo, hi = np.searchsorted(away, (d - max_bits, d + max_bits + 1))
            hit = np.flatnonzero(np.bitwise_count(bits[lo:hi] ^ one) <= max_bits) + lo
            if len(hit):
                links += [(name, int(x)) for x in names[hit]]
                frontier += zip(bits[hit], away[hit], names[hit].tolist())
                bits, away, names = np.delete(bits, hit), np.delete(away, hit), np.delete(names, hit)
    return links


def _search_leaves(max_bits: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by node; the last node of a batch may go on in the next one."""
        def found(nodes: np.ndarray, fps: np.ndarray) -> pd.DataFrame:
            cuts = np.flatnonzero(np.diff(nodes)) + 1
            starts, ends = np.r_[0, cuts], np.r_[cuts, len(nodes)]
            links = [x for s, e in zip(starts, ends) if e - s > 1 for x in leaf_links(fps[s:e], max_bits)]
            return pd.DataFrame(links, columns=["src", "dst"], dtype="int64")

        open_fps: list[np.ndarray] = []
        open_node = None
        for batch in batches:
            nodes, fps = batch["node"].to_numpy(), batch["fp"].to_numpy()
            if not len(nodes):
                continue
            if open_node is not None and nodes[0] != open_node:
                whole = np.concatenate(open_fps)
                yield found(np.full(len(whole), open_node), whole)
                open_fps = []
            last = int(np.searchsorted(nodes, nodes[-1]))
            if last:
                head = np.concatenate([*open_fps, fps[:last]])
                yield found(np.concatenate([np.full(len(head) - last, nodes[0]), nodes[:last]]), head)
                open_fps = []
            open_fps.append(fps[last:])
            open_node = nodes[-1]
        if open_fps:
            whole = np.concatenate(open_fps)
            yield found(np.full(len(whole), open_node), whole)

    return search


def fingerprint_links(fps: DataFrame, max_bits: int = 3, leaf_rows: int = 4096) -> DataFrame:
    """(src, dst): a spanning set of the links between the distinct values of ``fps.fp``."""
    bands = max_bits + 1
    edges = [round(64 * i / bands) for i in range(bands + 1)]
    roots = [F.xxhash64(F.lit(i), F.shiftrightunsigned("fp", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)))
             for i, (lo, hi) in enumerate(zip(edges, edges[1:]))]
    nodes = fps.select("fp").distinct().select("fp", F.explode(F.array(*roots)).alias("node"))
    leaves = None
    largest = None
    for depth in range(_MAX_DEPTH):
        crowded = (nodes.groupBy("node")
                   .agg(F.count(F.lit(1)).alias("rows"), F.min_by("fp", F.xxhash64("fp", F.lit(depth))).alias("vantage"))
                   .where(F.col("rows") > leaf_rows).checkpoint())
        most = crowded.agg(F.max("rows")).first()[0]
        if most is None or largest is not None and most > 0.9 * largest:
            break  # nothing left to part, or rings no longer part it; a leaf of any size is searched exactly
        largest = most
        settled = nodes.join(crowded, "node", "left_anti")
        leaves = settled if leaves is None else leaves.unionByName(settled)
        away = F.bit_count(F.col("fp").bitwiseXOR(F.col("vantage")))
        rings = F.array_distinct(F.array(F.floor(away / _RING), F.floor((away + max_bits) / _RING)))
        nodes = (nodes.join(crowded, "node").select("fp", "node", F.explode(rings).alias("ring"))
                 .select("fp", F.xxhash64("node", "ring").alias("node")).checkpoint())
    leaves = nodes if leaves is None else leaves.unionByName(nodes)
    return (leaves.repartition("node").sortWithinPartitions("node")
            .mapInPandas(_search_leaves(max_bits), "src bigint, dst bigint"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_bits: int = 3, leaf_rows: int = 4096) -> DataFrame:
    """(doc_id, fp, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id of the row's group, its own when it
    has no near copy.  Null and blank texts share the fingerprint 0 and link
    like any other.  Rows with a null id are fingerprinted and grouped, and
    never name a group.  Repeated rows give repeated results.
    """
    marked = kept(fingerprints(docs, id_col, text_col, shingle_words))
    links = fingerprint_links(marked, max_bits, leaf_rows)
    reached = connected_components(links).withColumnRenamed("vertex", "fp")
    firsts = marked.groupBy("fp").agg(F.min("doc_id").alias("first"))
    joined = firsts.join(reached, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    named = joined.join(smallest, "component").select("fp", "component_id")
    return marked.join(named, "fp").select("doc_id", "fp", "component_id")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and near-copy group: 3-word shingles, links at 3 bits or fewer."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each near-copy group left: that of the smallest id.

    Rows with a null id can't be told apart from their group and stay.
    Repeated rows of an id count as copies of each other.
    """
    groups = near_duplicate_groups(docs, id_col, text_col)
    beaten = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias(id_col)).distinct()
    left = docs.join(beaten, id_col, "left_anti").select(*docs.columns)
    ids = docs.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1")
    if not ids.take(1):
        return left
    once = left.where(F.col(id_col).isNotNull()).dropDuplicates([id_col])
    return once.unionByName(left.where(F.col(id_col).isNull()))
