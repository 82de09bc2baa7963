"""Nearest neighbours by cosine with one-bit codes of randomly rotated vectors.

Indexing turns each vector to unit length, applies one random rotation and
keeps the signs of the result, a bit for each dimension, with one number
that corrects the estimate.  A query is rotated too and cut into bit
planes, so its inner product with a code is a few ANDs and bit counts.  The
estimate's error has a known bound; every vector whose upper bound reaches
the k-th best lower bound is compared exactly, in double precision.

Vectors are parted by nearest centroid, and a query looks into the nearest
parts.  How many is measured on each table: a bounded sample of the queries is
compared with every vector, and as many parts are taken as hold the wanted
share of what was found.  Large parts are cut into shards, as are their
queries, so a task's share is bounded.  Equal vectors are searched once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from vitrina.llm.corpus import kept, read_table

#: Rows of a shard, and queries that meet them in one task.
SHARD_ROWS, SHARD_QUERIES = 16_384, 4096
#: Centroids are fitted on at most so many vectors; there are at most CENTROIDS of them.
SAMPLE, CENTROIDS = 20_000, 1024
#: Queries that the number of parts is measured on, and the share of their neighbours that it must reach.
MEASURED, RECALL = 256, 0.95
_PLANES = 6
_SURE = 3.0  # standard deviations of the estimate's error


def rotation(dim: int, seed: int = 5) -> np.ndarray:
    """A random rotation into a multiple of 64 dimensions."""
    wide = -(-dim // 64) * 64
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(wide, wide)))
    return (q * np.sign(np.diag(r)))[:, :dim].T


def encode(unit: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated rows, and their inner product with the rotated row itself."""
    turned = unit @ turn
    return np.packbits(turned > 0, axis=1).view(np.uint64), np.abs(turned).sum(1) / np.sqrt(turn.shape[1])


def estimate(codes: np.ndarray, fit: np.ndarray, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of a rotated unit query with coded unit vectors, and their error bounds."""
    wide = len(query)
    low = query.min()
    step = max((query.max() - low) / (2 ** _PLANES - 1), 1e-12)
    level = np.rint((query - low) / step).astype(np.uint8)
    dots = low * np.bitwise_count(codes).sum(1, dtype=np.int64)
    for p in range(_PLANES):
        plane = np.packbits((level >> p) & 1).view(np.uint64)
        dots = dots + step * 2 ** p * np.bitwise_count(codes & plane).sum(1, dtype=np.int64)
    guess = (2 * dots - query.sum()) / np.sqrt(wide) / fit
    bound = _SURE * (np.sqrt(np.maximum(0, 1 - fit ** 2) / (wide - 1)) + step / np.sqrt(12)) / fit
    return guess, bound


def nearest(vectors: np.ndarray, uids: np.ndarray, codes: np.ndarray, fit: np.ndarray,
            queries: np.ndarray, turn: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query: places of its k nearest rows, ties to the smaller uid, and their exact cosines."""
    norms = np.sqrt((vectors ** 2).sum(1))
    out = []
    for q in queries:
        length = np.sqrt((q ** 2).sum())
        guess, bound = estimate(codes, fit, (q / length) @ turn)
        low = guess - bound
        floor = np.partition(low, len(low) - k)[len(low) - k] if len(low) > k else -np.inf
        some = np.flatnonzero(guess + bound >= floor)
        cosine = (vectors[some] * q).sum(1) / (norms[some] * length)
        best = np.lexsort((uids[some], -cosine))[:k]
        out.append((some[best], cosine[best]))
    return out


def centroids(sample: np.ndarray, k: int, rounds: int = 8, seed: int = 3) -> np.ndarray:
    """Spherical k-means over unit rows."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), k, replace=False)]
    for _ in range(rounds if k > 1 else 1):
        own = (sample @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 0, sums / np.maximum(lengths, 1e-12), centres)
    return centres


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, v): rows with an id and a finite, non-zero vector; of a repeated id, the smallest vector."""
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(id_col).alias("vec_id"), v.alias("v"))
            .where(F.col("vec_id").isNotNull() & F.col("v").isNotNull() & finite & F.exists("v", lambda x: x != 0))
            .groupBy("vec_id").agg(F.min("v").alias("v")))


def parts_to_probe(index: DataFrame, queries: np.ndarray, centres: np.ndarray, k: int, recall: float) -> int:
    """How many nearest parts hold ``recall`` of the k nearest other rows of the queries, found by comparing every row."""
    def top(batches):
        best = pd.DataFrame({"query": [], "score": [], "part": []})
        for rows in batches:
            if not len(rows):
                continue
            unit = np.stack(rows["v"].to_list())
            scores = queries @ (unit / np.linalg.norm(unit, axis=1, keepdims=True)).T
            at = np.argpartition(-scores, min(k, scores.shape[1] - 1), axis=1)[:, :k + 1]
            new = pd.DataFrame({"query": np.repeat(np.arange(len(queries)), at.shape[1]), "score": np.take_along_axis(scores, at, 1).ravel(),
                                "part": rows["part"].to_numpy()[at].ravel()})
            best = pd.concat([best, new]).sort_values("score", ascending=False, kind="stable").groupby("query").head(k + 1)
        yield best.astype({"query": "int32", "part": "int32", "score": "float64"})

    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "part"))
    found = (index.select("v", "part").mapInPandas(top, "query int, score double, part int")
             .withColumn("place", place).where(F.col("place").between(2, k + 1)).select("query", "part").toPandas())  # place 1 is the query
    if not len(found):
        return len(centres)
    order = np.argsort(np.argsort(-(queries @ centres.T), axis=1, kind="stable"), axis=1)
    needed = np.sort(order[found["query"], found["part"]] + 1)
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))) - 1)])


def search(vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
           recall: float = RECALL, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest other rows of each row for which ``is_query`` (of its id) holds.

    Rows whose vector is null, zero or not finite take no part, nor do those
    of another dimension than most.  Ties go to the smaller id.  A query
    with fewer than k candidates gets them all; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows = kept(_usable(vectors, id_col, vector_col))
    common = rows.groupBy(F.size("v").alias("dim")).count().orderBy(F.desc("count"), "dim").first()
    empty = spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    if common is None:
        return empty
    dim = common["dim"]
    rows = rows.where(F.size("v") == dim)
    # Of equal vectors only the k + 1 smallest ids can be answers: k, and the query's own.
    place = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    unique = (rows.withColumn("place", place).where(F.col("place") <= k + 1)
              .groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn("uid", F.col("ids")[0]))

    sample = np.array([r["v"] for r in rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toLocalIterator()])
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    centres = centroids(sample, int(min(CENTROIDS, len(sample), -(-common["count"] // shard_rows))))
    turn = rotation(dim)

    @pandas_udf("struct<part:int,code:binary,fit:double>")
    def indexed(v: pd.Series) -> pd.DataFrame:
        unit = np.stack(v.to_list()) if len(v) else np.empty((0, dim))
        unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
        codes, fit = encode(unit, turn)
        return pd.DataFrame({"part": (unit @ centres.T).argmax(1).astype("int32"), "code": [c.tobytes() for c in codes], "fit": fit})

    index = kept(unique.withColumn("x", indexed("v")).select("uid", "ids", "v", "x.part", "x.code", "x.fit"))
    asked = rows.where(is_query(F.col("vec_id"))).select(F.col("vec_id").alias("query_id"), "v")
    probes = len(centres)
    if probes > 1:
        some = np.array([r["v"] for r in asked.orderBy(F.xxhash64("query_id")).limit(MEASURED).collect()]).reshape(-1, dim)
        probes = parts_to_probe(index, some / np.linalg.norm(some, axis=1, keepdims=True), centres, k, recall)

    @pandas_udf("array<int>")
    def probed(v: pd.Series) -> pd.Series:
        near = np.argsort(-(np.stack(v.to_list()) @ centres.T), axis=1, kind="stable")[:, :probes] if len(v) else []
        return pd.Series(list(near), dtype=object)

    asked = kept(asked.join(index.select("v", "uid"), "v").select("query_id", "uid"))
    questions = kept(index.join(asked.select("uid").distinct(), "uid", "left_semi")
                     .select(F.col("uid").alias("asker"), F.col("v").alias("q"), F.explode(probed("v")).alias("part")))
    # One row for each centroid: into how many shards its rows and its queries are cut.
    cuts = (index.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / shard_rows).alias("row_cuts"))
            .join(questions.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / SHARD_QUERIES).alias("query_cuts")), "part").checkpoint())
    share = lambda key, n: F.pmod(F.xxhash64(key), n)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), n - 1))
    held = (index.join(F.broadcast(cuts), "part").withColumn("r", share("uid", F.col("row_cuts")))
            .withColumn("s", every(F.col("query_cuts"))).select("part", "r", "s", "uid", "ids", "v", "code", "fit"))
    sent = (questions.join(F.broadcast(cuts), "part").withColumn("s", share("asker", F.col("query_cuts")))
            .withColumn("r", every(F.col("row_cuts"))).select("part", "r", "s", "asker", "q"))

    def compare(have: pd.DataFrame, want: pd.DataFrame) -> pd.DataFrame:
        if not len(have) or not len(want):
            return pd.DataFrame({"asker": np.zeros(0, np.int64), "ids": np.zeros(0, object), "score": np.zeros(0)})
        uids = have["uid"].to_numpy()
        codes = np.frombuffer(b"".join(have["code"]), np.uint64).reshape(len(have), -1)
        found = nearest(np.stack(have["v"].to_list()), uids, codes, have["fit"].to_numpy(),
                        np.stack(want["q"].to_list()), turn, k + 1)
        at = np.concatenate([f[0] for f in found])
        return pd.DataFrame({"asker": np.repeat(want["asker"].to_numpy(), [len(f[0]) for f in found]),
                             "ids": have["ids"].to_numpy()[at], "score": np.concatenate([f[1] for f in found])})

    keys = ["part", "r", "s"]
    found = (held.groupBy(*keys).cogroup(sent.groupBy(*keys))
             .applyInPandas(compare, "asker bigint, ids array<bigint>, score double")
             .select("asker", "score", F.explode("ids").alias("vec_id")))
    first = lambda by, n: F.row_number().over(Window.partitionBy(by).orderBy(F.desc("score"), "vec_id")) <= n
    best = found.withColumn("in", first("asker", k + 1)).where("in").drop("in")
    answers = asked.join(best, asked["uid"] == best["asker"]).where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (answers.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every embedding whose id is divisible by 50."""
    return search(read_table(spark, data_dir, "embeddings"), lambda vec_id: vec_id % 50 == 0)
