"""Appending rows to stored tables: supplier batches and conforming inserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.operators.ids import assign_ids, max_id, with_base

SUPPLIER_FIELDS = ["razon_social", "cuit", "telefono", "email", "direccion", "notas"]


def append_suppliers(proveedores: DataFrame, batch: DataFrame, order_col: str) -> DataFrame:
    """New supplier rows for ``batch``: ids follow the largest stored id in ``order_col`` order.

    Nothing is de-duplicated, trimmed or validated; NULLs stay NULL.
    """
    ided = assign_ids(with_base(batch, max_id(proveedores)), [F.col(order_col)], F.col("_max_id"), "id")
    return ided.select("id", F.col(order_col).alias("source_id"), *SUPPLIER_FIELDS)


def conforming_insert(target: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """``target`` plus the ``rows`` whose ``key`` (ignoring case) is absent from it.

    Only the columns ``target`` actually has are kept from ``rows``; target
    columns the rows lack are NULL.  Fails when no column of ``rows`` maps.
    """
    shared = [c for c in rows.columns if c in target.columns]
    if not shared:
        raise ValueError("no column of the inserted rows exists in the target table")
    existing = target.select(F.lower(F.col(key)).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    fresh = rows.select(*shared).withColumn("_k", F.lower(F.col(key))).join(existing, "_k", "left_anti").drop("_k")
    return target.unionByName(fresh, allowMissingColumns=True)
