"""Reading the corpus tables and keeping intermediate tables, shared by the jobs of this package."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.session import ensure_checkpoint_dir

#: A word is a run of anything but a space and the controls from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8, A-Z in lower case; ``bytes`` methods touch ASCII only, as the rule asks."""
    return (text or "").encode("utf-8", "replace").lower().split()


def fold(doc_id: Column, parts: int) -> Column:
    """The cross-validation part of a document: the CRC-32 of its id written as text, modulo ``parts``."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts, F.lit(0))


def kept(df: DataFrame) -> DataFrame:
    """``df`` written once, as Parquet, into a fresh folder beside the session's checkpoints, and read back.

    Later steps then start from the file: a lost executor costs no
    recomputation of Python work, and compressed columns take a fraction
    of the room of ``checkpoint()``.
    """
    spark = df.sparkSession
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/kept-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
