"""The exchange-quote history kept continuously from landing poll replies.

Polls land out of order, some hours late and some twice.  Replays are
dropped by poll id with a streaming de-duplication (late polls are kept,
however late); each poll that yields a quote is appended to the history
through a checkpointed file sink, which commits each micro-batch exactly
once across restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.plans.fx import quotes, read_history
from vitrina.sources.schemas import QUOTE_POLLS, QUOTES
from vitrina.streaming.common import run_available, scratch_folder, stream_source_path


def start_quote_history(spark: SparkSession, source: str, history: str, checkpoint: str, available_now: bool = True):
    stream = spark.readStream.schema(QUOTE_POLLS).parquet(source)
    rows = quotes(stream).where(F.col("source").isNotNull()).select(*[f.name for f in QUOTES.fields])
    writer = (rows.writeStream.format("parquet").option("path", history)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def fx_quote_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quote-history stream over the poll log to completion and return the history."""
    run = scratch_folder(spark, "quotes")
    history = os.path.join(run, "history")
    q = start_quote_history(spark, stream_source_path(data_dir, "quote_polls"), history,
                            os.path.join(run, "checkpoint"))
    run_available(q)
    return read_history(spark, history)
