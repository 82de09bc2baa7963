"""A text-quality classifier: a factorisation machine over hashed words, text statistics and metadata.

The score of a text with feature values x is
``sigmoid(w0 + sum w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j)``.  The pairwise
part needs no loop over pairs: it is half of ``(sum v_i x_i)^2 -
sum (v_i x_i)^2``, summed over the few dimensions of v, so a text costs
time in proportion to its distinct words.

Training reads at most ``max_train`` labelled texts, the first by a hash of
their id.  The model is a few MB and goes to the tasks as it is.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from vitrina.llm.corpus import fold, read_table

BUCKETS = 1 << 16
FACTORS = 8
MAX_TRAIN = 6000
KEEP_AT = 0.7
_STATISTICS = 11


def text_statistics(data: bytes, words: list[bytes], distinct: int) -> np.ndarray:
    """Length, character classes, word shapes and repetition, each about 0 to 1."""
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256) / max(1, len(data))
    n = max(1, len(words))
    lines = data.split(b"\n")
    lower, upper, digits = counts[97:123].sum(), counts[65:91].sum(), counts[48:58].sum()
    marks = counts[33:127].sum() - lower - upper - digits
    commas = counts[44] + counts[46]
    return np.array([
        np.log1p(len(words)) / 10, len(data) / n / 20, lower, upper * 4, digits * 4, (marks - commas) * 4, commas * 4,
        counts[128:].sum(), distinct / n, len(set(lines)) / len(lines), float(not words),
    ], np.float32)


def features(text: str | None, metadata: list[float]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values: hashed words with damped counts of unit length, then statistics and metadata."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    hashed = np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) % BUCKETS
    index, count = np.unique(hashed, return_counts=True)
    value = np.log1p(count).astype(np.float32)
    value /= max(1e-6, float(np.sqrt((value ** 2).sum())))
    numbers = np.array([0.0 if m is None or m != m else np.sign(m) * np.log1p(abs(m)) / 10 for m in metadata], np.float32)
    dense = np.concatenate([text_statistics(data, words, len(index)), numbers])
    return (np.concatenate([index.astype(np.int32), BUCKETS + np.arange(len(dense), dtype=np.int32)]),
            np.concatenate([value, dense]))


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, index: np.ndarray, value: np.ndarray) -> float:
        v = self.factors[index] * value[:, None]
        pairs = 0.5 * float((v.sum(0) ** 2 - (v ** 2).sum(0)).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + float(self.weights[index] @ value) + pairs, -30, 30))))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_features: int,
        epochs: int = 12, batch: int = 64, rate: float = 0.1, decay: float = 1e-4, seed: int = 1) -> FactorisationMachine:
    """AdaGrad on the log loss.  Both classes weigh the same; without rows, or with one class, the bias alone speaks."""
    rng = np.random.default_rng(seed)
    w, v = np.zeros(n_features, np.float32), rng.normal(0, 0.01, (n_features, FACTORS)).astype(np.float32)
    positive = int(labels.sum())
    if not len(rows) or positive in (0, len(rows)):
        return FactorisationMachine(0.0 if not len(rows) else 3.0 if positive else -3.0, w, np.zeros_like(v))
    weigh = np.where(labels > 0, len(rows) / (2 * positive), len(rows) / (2 * (len(rows) - positive)))
    bias, gb, gw, gv = 0.0, 1e-6, np.full_like(w, 1e-6), np.full_like(v, 1e-6)
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            some = order[at:at + batch]
            index = np.concatenate([rows[i][0] for i in some])
            x = np.concatenate([rows[i][1] for i in some])
            starts = np.cumsum([0] + [len(rows[i][0]) for i in some[:-1]])
            row = np.repeat(np.arange(len(some)), [len(rows[i][0]) for i in some])
            vx = v[index] * x[:, None]
            total = np.add.reduceat(vx, starts)
            z = bias + np.add.reduceat(w[index] * x, starts) + 0.5 * (total ** 2 - np.add.reduceat(vx ** 2, starts)).sum(1)
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[some]) * weigh[some] / len(some)
            gb += float(error.sum()) ** 2
            bias -= rate * float(error.sum()) / np.sqrt(gb)
            touched, inverse = np.unique(index, return_inverse=True)
            e = error[row].astype(np.float32)
            dw = np.bincount(inverse, e * x, len(touched)).astype(np.float32) + decay * w[touched]
            dv = np.stack([np.bincount(inverse, e * x * (total[row, f] - vx[:, f]), len(touched)) for f in range(FACTORS)], 1)
            dv = dv.astype(np.float32) + decay * v[touched]
            gw[touched] += dw ** 2
            gv[touched] += dv ** 2
            w[touched] -= rate * dw / np.sqrt(gw[touched])
            v[touched] -= rate * dv / np.sqrt(gv[touched])
    return FactorisationMachine(float(bias), w, v)


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
          metadata: tuple[str, ...] = ()) -> FactorisationMachine:
    """A model from ``labelled``, whose rows the caller has bounded.  Rows without a label are left out."""
    @pandas_udf("struct<index:array<int>,value:array<float>>")
    def extract(text: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        rows = [features(t, list(m)) for t, m in zip(text, numbers)]
        return pd.DataFrame({"index": [r[0] for r in rows], "value": [r[1] for r in rows]})

    got = (labelled.where(F.col(label_col).isNotNull())
           .select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"),
                   extract(F.col(text_col), _numbers(metadata)).alias("x"))
           .select("id", "label", "x.index", "x.value").toPandas().sort_values(["id", "label"], kind="stable"))
    rows = [(np.asarray(i, np.int32), np.asarray(v, np.float32)) for i, v in zip(got["index"], got["value"])]
    return fit(rows, got["label"].to_numpy(), BUCKETS + _STATISTICS + len(metadata))


def _numbers(metadata: tuple[str, ...]) -> Column:
    return F.array(*[F.col(c).cast("double") for c in metadata]) if metadata else F.array().cast("array<double>")


def score(model: FactorisationMachine, text: Column, metadata: tuple[str, ...] = ()) -> Column:
    """The probability of label 1; null and empty texts are scored by their statistics."""
    @pandas_udf("double")
    def scored(texts: pd.Series, numbers: pd.Series) -> pd.Series:
        return pd.Series([model.score(*features(t, list(m))) for t, m in zip(texts, numbers)], dtype="float64")

    return scored(text, _numbers(metadata))


def train_on_labels(docs: DataFrame, labels: DataFrame, max_train: int = MAX_TRAIN) -> FactorisationMachine:
    """A model from the documents that ``labels`` (doc_id, quality) judges, leaving out fold 2 of 4.

    Labels that contradict each other for an id are averaged and rounded.
    """
    judged = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & (fold(F.col("doc_id"), 4) != 2))
              .groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_train))
    text = docs.select("doc_id", "text").join(F.broadcast(judged), "doc_id")
    return train(text.dropDuplicates(["doc_id"]))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score; those in fold 2 of 4 by id are never trained on."""
    docs = read_table(spark, data_dir, "documents")
    model = train_on_labels(docs, read_table(spark, data_dir, "labels"))
    return (docs.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= KEEP_AT).cast("int")))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that the classifier rejects."""
    model = train_on_labels(docs, labels)
    return docs.where(score(model, F.col("text")) >= KEEP_AT)
