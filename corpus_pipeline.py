"""From raw documents to token ids: filter, de-duplicate, clean, mix and encode, each step written and reread."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrina.llm import byte_bpe, mixing, quality, secrets, simhash
from vitrina.llm.corpus import kept, read_table


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    return quality.good_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-copy group."""
    return simhash.one_of_each_group(docs)


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced."""
    return secrets.redact(docs, length_col="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents left out, kept or repeated so that sources meet their target weights."""
    return mixing.mix(docs, mixing.WEIGHTS, mixing.SHARE, mixing.MAX_EPOCHS)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each row of the mix, with the bytes that they decode to."""
    return byte_bpe.encode_documents(docs, byte_bpe.default_ranks_path())


STAGES = [
    ("quality", drop_poor_texts),
    ("near_copies", drop_near_copies),
    ("secrets", blank_secrets),
    ("mix", mix_sources),
    ("encode", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = kept(stage(spark, docs, sf_dir))
    return kept(STAGES[-1][1](spark, docs, sf_dir))
