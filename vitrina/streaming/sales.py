"""Posting sale requests continuously as they land in the write log.

The write log is read as a stream; replayed deliveries, late ones included,
are dropped by request_id, with the ids seen kept in an on-disk state store.
Each micro-batch is posted in arrival order (received_at, then request_id)
against the stored tables plus what earlier micro-batches changed.

A batch writes, under its batch id, the records of its sales, every unit and
customer that differs from the stored tables by then, and the last id given
in each table.  So a batch reads the stored tables and one earlier batch,
however many there were.  The folder is marked complete last: a replayed
batch rewrites its own folder, so restarts neither lose nor double-post a
request.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.plans.posting import apply_buyers, complete_attempt, post_sales, posting_outputs, publish_batch
from vitrina.plans.customers import changed_customer_rows
from vitrina.plans.sale_requests import SALE_ENDPOINT
from vitrina.sources.schemas import TABLES, WRITE_REQUESTS
from vitrina.sources.tables import matching_paths, read_table
from vitrina.streaming.common import disk_state, previous_batch, run_available, scratch_folder, stream_source_path

RESULT_SCHEMA = ("request_id bigint, accepted boolean, reason string, venta_id bigint, subtotal decimal(18,2), "
                 "descuento decimal(18,2), impuestos decimal(18,2), total decimal(18,2)")
#: Tables whose rows sales change, and tables that they only add to.
CHANGING, GROWING = ("productos", "clientes"), ("ventas", "venta_items", "inventario_movimientos")
LAST_IDS = ", ".join(f"{name} bigint" for name in GROWING)


def _done_batches(spark: SparkSession, out_dir: str, before: int) -> list[str]:
    """One complete attempt folder per published batch with an id below ``before``."""
    found = []
    for folder in matching_paths(spark, os.path.join(out_dir, "batch=*")):
        bid = int(folder.rsplit("=", 1)[1])
        attempt = complete_attempt(spark, folder)
        if bid < before and attempt is not None:
            found.append((bid, attempt))
    return [a for _, a in sorted(found)]


def _read_outputs(spark: SparkSession, folders: list[str], name: str, schema) -> DataFrame:
    paths = [os.path.join(f, name) for f in folders]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _with_changes(spark: SparkSession, stored: DataFrame, name: str, batch: str | None) -> DataFrame:
    """``stored`` with the rows that micro-batches up to the one in folder ``batch`` changed or added."""
    if batch is None:
        return stored
    changed = _read_outputs(spark, [batch], f"{name}_changed", TABLES[name])
    return stored.join(changed.select("id"), "id", "left_anti").select(*stored.columns).unionByName(changed)


def current_tables(spark: SparkSession, data_dir: str, folders: list[str]) -> dict[str, DataFrame]:
    """Stored tables plus the changes of the completed micro-batches."""
    last = folders[-1] if folders else None
    return {name: _with_changes(spark, read_table(spark, data_dir, name), name, last) if name in CHANGING
            else read_table(spark, data_dir, name).unionByName(_read_outputs(spark, folders, name, TABLES[name]))
            for name in (*CHANGING, *GROWING)}


def _tables_before(spark: SparkSession, data_dir: str, batch: str | None) -> dict[str, DataFrame]:
    """What posting needs: the changing tables as they are, and of the growing ones any rows with the largest id."""
    tables = {name: _with_changes(spark, read_table(spark, data_dir, name), name, batch) for name in CHANGING}
    if batch is None:
        return tables | {name: read_table(spark, data_dir, name) for name in GROWING}
    ids = spark.read.schema(LAST_IDS).parquet(os.path.join(batch, "last_ids"))
    return tables | {name: ids.select(F.col(name).alias("id")) for name in GROWING}


def _all_changes(spark: SparkSession, name: str, changed: DataFrame, batch: str | None) -> DataFrame:
    """``changed`` with the rows that earlier micro-batches changed and this one did not."""
    if batch is None:
        return changed
    earlier = _read_outputs(spark, [batch], f"{name}_changed", TABLES[name])
    return earlier.join(changed.select("id"), "id", "left_anti").select(*changed.columns).unionByName(changed)


def start_sale_stream(spark: SparkSession, data_dir: str, out_dir: str, checkpoint: str, available_now: bool = True):
    disk_state(spark)
    source = stream_source_path(data_dir, "write_requests")
    stream = (spark.readStream.schema(WRITE_REQUESTS).parquet(source)
              .where((F.col("metodo") == "POST") & (F.col("endpoint") == SALE_ENDPOINT))
              .dropDuplicates(["request_id"]))

    arrival = ["received_at", "request_id"]

    def post_batch(batch: DataFrame, batch_id: int) -> None:
        last = previous_batch(spark, out_dir, batch_id)
        fresh = batch.checkpoint()
        tables = _tables_before(spark, data_dir, last)
        results, _ = post_sales(fresh, tables["productos"], tables["ventas"], order=arrival)
        results = results.checkpoint()
        bought = apply_buyers(fresh, tables["clientes"], arrival)
        outputs = posting_outputs(fresh, results, tables, bought)
        sold_or_new = outputs["productos"].join(
            outputs["venta_items"].select(F.col("producto_id").alias("id")).unionByName(
                outputs["inventario_movimientos"].where(F.col("tipo") == "permuta_ingreso")
                .select(F.col("producto_id").alias("id"))), "id", "left_semi")
        ids = [t[name].select(F.col("id").alias(name)) for name in GROWING for t in (tables, outputs)]
        ids = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), ids)
        last_ids = ids.agg(*[F.max(name).alias(name) for name in GROWING])
        publish_batch({"results": results, **{name: outputs[name] for name in GROWING}, "pagos": outputs["pagos"], "last_ids": last_ids,
                       "productos_changed": _all_changes(spark, "productos", sold_or_new, last),
                       "clientes_changed": _all_changes(spark, "clientes", changed_customer_rows(bought.customers, tables["clientes"]), last),
                       "rejects": outputs["rejects"]}, os.path.join(out_dir, f"batch={batch_id}"))

    writer = stream.writeStream.foreachBatch(post_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_results(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read_outputs(spark, _done_batches(spark, out_dir, 1 << 62), "results", RESULT_SCHEMA)


def sale_posting_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post the write log's sale requests as a stream (to completion) and return every result."""
    run = scratch_folder(spark, "sales")
    out = os.path.join(run, "out")
    run_available(start_sale_stream(spark, data_dir, out, os.path.join(run, "checkpoint")))
    return read_results(spark, out)
