"""Loading the stored tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vitrina.sources.schemas import TABLES


STARTS_EMPTY = ("pagos", "historial")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema (never inferred).

    ``pagos`` and ``historial`` start without a file and are then empty; any
    other missing table is an error, so a wrong folder can't look like no sales.
    """
    schema = TABLES[name]
    path = table_path(data_dir, name)
    if name in STARTS_EMPTY and not os.path.exists(path) and "://" not in path:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a glob pattern, on any file system that Spark reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in found or [])
