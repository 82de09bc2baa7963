"""Applying product create, edit, delete and image requests as they land.

The write log is read as a stream and replays are dropped by request_id, with
the ids seen kept in an on-disk state store.  Each micro-batch is applied in
arrival order to the shop as the batch before left it, creations, edits and
deletions judged together (``plans.stock_log``).

A batch writes, under its batch id: the outcome of each request, and every
unit and image that differs from the stored tables by then.  So a batch reads
the stored tables and one earlier batch, however many there were.  The folder
is marked complete last: a restart rewrites an unfinished batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.plans.images import register_uploads
from vitrina.plans.posting import complete_attempt, publish_batch
from vitrina.plans.product_requests import PRODUCT_ENDPOINT
from vitrina.plans.stock_log import Judged, judge, stock_after
from vitrina.sources.schemas import PRODUCTOS, PRODUCTOS_IMAGENES, WRITE_REQUESTS
from vitrina.sources.tables import matching_paths, read_table
from vitrina.streaming.common import disk_state, previous_batch, run_available, scratch_folder, stream_source_path

OUTCOME_SCHEMA = "request_id bigint, kind string, outcome string"
ARRIVAL = ["received_at", "request_id"]
CHANGED_UNITS = T.StructType([*PRODUCTOS, T.StructField("gone", T.BooleanType())])
KINDS = {"POST": "product_create", "PUT": "product_edit", "DELETE": "product_delete"}


def current_shop(spark: SparkSession, data_dir: str, batch: str | None) -> tuple[DataFrame, DataFrame, int]:
    """(units, images, largest id ever given) after the micro-batch in folder ``batch``; None for the stored tables."""
    units, images = read_table(spark, data_dir, "productos"), read_table(spark, data_dir, "productos_imagenes")
    ids = units.select("id")
    if batch is not None:
        changed = spark.read.schema(CHANGED_UNITS).parquet(os.path.join(batch, "units"))
        new_images = spark.read.schema(PRODUCTOS_IMAGENES).parquet(os.path.join(batch, "images"))
        owners = spark.read.schema("producto_id bigint").parquet(os.path.join(batch, "image_owners"))
        ids = ids.unionByName(changed.select("id"))
        units = units.join(changed.select("id"), "id", "left_anti").select(*PRODUCTOS.names).unionByName(
            changed.where("not gone").select(*PRODUCTOS.names))
        images = images.join(owners, "producto_id", "left_anti").select(*PRODUCTOS_IMAGENES.names).unionByName(new_images)
    return units, images, ids.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]


def request_outcomes(batch: DataFrame, judged: Judged) -> DataFrame:
    """(request_id, kind, outcome): invalid, unknown_unit, imei_exists, no_change or applied."""
    empty = judged.edits.where((F.col("n_fields") == 0) & ~F.col("has_uploads")).select("request_id", F.lit(True).alias("_empty"))
    taken = F.col("taken_1") | F.col("taken_2")
    outcome = (F.when(~F.coalesce("valid", F.lit(False)), "invalid").when(F.col("missing"), "unknown_unit").when(taken, "imei_exists")
               .when(F.col("_empty"), "no_change").otherwise("applied"))
    kind = F.create_map(*[F.lit(v) for pair in KINDS.items() for v in pair])[F.col("metodo")]
    return (batch.where(kind.isNotNull()).select("request_id", kind.alias("kind"))
            .join(judged.actions.drop("kind"), "request_id", "left").join(empty, "request_id", "left")
            .select("request_id", "kind", outcome.alias("outcome")))


def apply_product_batch(batch: DataFrame, shop: tuple[DataFrame, DataFrame, int], before: DataFrame | None,
                        owners_before: DataFrame | None, out_folder: str) -> None:
    """Publish the outcomes of ``batch`` and all that differs from the stored tables after it.

    ``before`` and ``owners_before`` are the changed units and image owners that the batch before published.
    """
    units, images, last_id = shop
    judged = judge(batch, units, ARRIVAL, last_id=last_id)
    applied = judged.actions.where("applied")
    after = stock_after(batch, units, judged, last_id).checkpoint()
    touched = applied.select(F.explode("units").alias("id")).unionByName(after.where("added_by is not null").select("id"))
    touched = (touched if before is None else touched.unionByName(before.select("id"))).distinct().checkpoint()
    changed = touched.join(after.drop("added_by").withColumn("gone", F.lit(False)), "id", "left").withColumn(
        "gone", F.coalesce("gone", F.lit(True))).select(*PRODUCTOS.names, "gone")

    deleted = applied.where("kind = 'delete'").select(F.explode("units").alias("producto_id"))
    uploads = judged.edits.where(F.col("multipart") & F.col("has_uploads")).join(applied.select("request_id", "turn"), "request_id")
    uploaded = register_uploads(uploads, images).select(
        F.col("new_image_id").alias("id"), "producto_id", "url", "es_principal", F.lit(None).cast("int").alias("orden")).checkpoint()
    owners = uploads.select("producto_id").unionByName(deleted)
    owners = (owners if owners_before is None else owners.unionByName(owners_before)).distinct().checkpoint()
    kept = images.join(owners, "producto_id", "left_semi").join(uploads.select("producto_id"), "producto_id", "left_anti")
    publish_batch({"outcomes": request_outcomes(batch, judged), "units": changed, "image_owners": owners,
                   "images": kept.select(*PRODUCTOS_IMAGENES.names).unionByName(uploaded).join(deleted, "producto_id", "left_anti")
                   .select(*PRODUCTOS_IMAGENES.names)}, out_folder)


def start_product_stream(spark: SparkSession, data_dir: str, out_dir: str, checkpoint: str,
                         available_now: bool = True):
    disk_state(spark)
    stream = (spark.readStream.schema(WRITE_REQUESTS).parquet(stream_source_path(data_dir, "write_requests"))
              .where(F.col("endpoint") == PRODUCT_ENDPOINT).dropDuplicates(["request_id"]))

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        last = previous_batch(spark, out_dir, batch_id)
        before = owners = None
        if last is not None:
            before = spark.read.schema("id bigint").parquet(os.path.join(last, "units"))
            owners = spark.read.schema("producto_id bigint").parquet(os.path.join(last, "image_owners"))
        apply_product_batch(batch.checkpoint(), current_shop(spark, data_dir, last), before, owners,
                            os.path.join(out_dir, f"batch={batch_id}"))

    writer = stream.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def published(spark: SparkSession, out_dir: str) -> list[str]:
    """The complete folder of every micro-batch, in order."""
    found = sorted(matching_paths(spark, os.path.join(out_dir, "batch=*")), key=lambda f: int(f.rsplit("=", 1)[1]))
    return [a for a in (complete_attempt(spark, f) for f in found) if a is not None]


def _run(spark: SparkSession, data_dir: str) -> list[str]:
    run = scratch_folder(spark, "products")
    out = os.path.join(run, "out")
    run_available(start_product_stream(spark, data_dir, out, os.path.join(run, "checkpoint")))
    return published(spark, out)


def product_change_stream_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every product request of the log, applied as a stream until it is used up."""
    folders = [os.path.join(f, "outcomes") for f in _run(spark, data_dir)]
    return spark.read.schema(OUTCOME_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], OUTCOME_SCHEMA)


def product_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The units in stock, with their number of images, after the log's product requests were applied as a stream."""
    folders = _run(spark, data_dir)
    units, images, _ = current_shop(spark, data_dir, folders[-1] if folders else None)
    counts = images.groupBy(F.col("producto_id").alias("id")).agg(F.count(F.lit(1)).alias("n_images"))
    return units.join(counts, "id", "left").withColumn("n_images", F.coalesce("n_images", F.lit(0)))
