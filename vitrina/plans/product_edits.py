"""Product edits (sparse patches) and deletions applied in request order.

An edit is rejected when its unit does not exist at that moment
(``unknown_unit``) or when the unit's resulting IMEIs (patched, else
current) equal an IMEI of another unit at that moment (``imei_exists``);
an edit with no editable key and no uploaded file changes nothing
(``no_change``); otherwise it is ``applied``.  A delete removes the unit if
it still exists.  ``plans.replay`` finds these outcomes; the final field
values are then a grouped "last applied value per unit and field".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.numbers import int_or_null, money_or_null
from vitrina.plans.product_changes import AUDIT_DELETE, AUDIT_EDIT, delete_requests
from vitrina.plans.product_requests import EDITABLE, product_requests
from vitrina.plans.replay import deletion_actions, edit_actions, log_actions, replay
from vitrina.sources.tables import read_table

INT_FIELDS = ["almacenamiento_gb", "garantia_meses", "bateria_salud", "bateria_ciclos"]
MONEY_FIELDS = ["costo", "precio_lista"]


def edit_requests(write_requests: DataFrame) -> DataFrame:
    r = product_requests(write_requests).where(F.col("metodo") == "PUT")
    return r.select("request_id", "request_ts", "usuario_id", "producto_id", "patch",
                    F.size("patch").cast("int").alias("n_fields"),
                    (F.coalesce(F.size("uploads"), F.lit(0)) > 0).alias("has_uploads"),
                    "multipart", "reemplazar_fotos", "uploads", "fields")


def edit_outcomes(edits: DataFrame, productos: DataFrame, deletes: DataFrame | None = None) -> DataFrame:
    """(request_id, status) of every edit (and delete) applied in request order."""
    parts = [edit_actions(edits)] + ([] if deletes is None else [deletion_actions(deletes)])
    turns = edits.select("request_id") if deletes is None else edits.select("request_id").unionByName(deletes.select("request_id"))
    actions = log_actions(turns.withColumn("turn", F.col("request_id")), parts)
    judged = replay(actions, productos).withColumnRenamed("turn", "request_id")
    empty = edits.where((F.col("n_fields") == 0) & ~F.col("has_uploads")).select("request_id", F.lit(True).alias("_empty"))
    is_edit = F.col("kind") == "edit"
    status = (F.when(is_edit & F.col("missing"), "unknown_unit").when(F.col("missing"), "missing").when(~is_edit, "deleted")
              .when(~F.col("applied"), "imei_exists").when(F.col("_empty"), "no_change").otherwise("applied"))
    return judged.join(actions.select("request_id", "kind"), "request_id").join(empty, "request_id", "left").select(
        "request_id", status.alias("status"))


def _coerce(key: str, v: Column) -> Column:
    if key in INT_FIELDS:
        return int_or_null(v).try_cast("int")
    if key == "proveedor_id":
        return int_or_null(v)
    if key in MONEY_FIELDS:
        return money_or_null(v)
    if key in ("imei_1", "imei_2"):
        return F.when(v != "", v)
    return v


def apply_patches(edits: DataFrame, outcomes: DataFrame, productos: DataFrame, order: str = "request_id") -> DataFrame:
    """productos after the applied patches: each field takes its last applied value, by ``order``."""
    applied = edits.join(outcomes.where(F.col("status") == "applied"), "request_id")
    kv = applied.select("producto_id", F.col(order).alias("_turn"), F.explode("patch").alias("k", "v"))
    last = kv.groupBy("producto_id", "k").agg(F.max_by("v", "_turn").alias("v"))
    wide = last.groupBy("producto_id").pivot("k", EDITABLE).agg(F.first("v"))
    touched = (applied.where(F.col("n_fields") > 0).groupBy("producto_id")
               .agg(F.max("request_ts").alias("_updated_at")))
    j = productos.join(wide.withColumnRenamed("producto_id", "id"), "id", "left") \
        .join(touched.withColumnRenamed("producto_id", "id"), "id", "left")
    keys = (kv.groupBy("producto_id").agg(F.collect_set("k").alias("_keys")).withColumnRenamed("producto_id", "id"))
    j = j.join(keys, "id", "left")
    cols = []
    for c in productos.columns:
        if c in EDITABLE:
            has = F.coalesce(F.array_contains("_keys", F.lit(c)), F.lit(False))
            cols.append(F.when(has, _coerce(c, wide[c])).otherwise(productos[c])
                        .cast(productos.schema[c].dataType).alias(c))
        elif c == "updated_at":
            cols.append(F.coalesce("_updated_at", productos["updated_at"]).alias(c))
        else:
            cols.append(productos[c].alias(c))
    return j.select(*cols)


def patch_results(write_requests: DataFrame, productos: DataFrame) -> DataFrame:
    edits = edit_requests(write_requests)
    return edits.join(edit_outcomes(edits, productos), "request_id").select(
        "request_id", "producto_id", "status", "n_fields")


def audit_rows(write_requests: DataFrame, productos: DataFrame) -> DataFrame:
    """One audit row per applied edit and per delete of an existing unit, edits and deletes in one order."""
    edits = edit_requests(write_requests)
    dels = delete_requests(write_requests)
    out = edit_outcomes(edits, productos, dels)
    e = edits.join(out.where(F.col("status") == "applied"), "request_id").select(
        "request_id", "usuario_id", F.lit(AUDIT_EDIT[0]).alias("accion"), "producto_id",
        F.lit(AUDIT_EDIT[1]).alias("detalles"), F.col("request_ts").alias("created_at"))
    d = dels.join(out.where(F.col("status") == "deleted"), "request_id").select(
        "request_id", "usuario_id", F.lit(AUDIT_DELETE[0]).alias("accion"), "producto_id",
        F.lit(AUDIT_DELETE[1]).alias("detalles"), F.col("request_ts").alias("created_at"))
    return e.unionByName(d)


def updated_history(historial: DataFrame, audit: DataFrame) -> DataFrame:
    """The whole ``historial`` table with the rows of ``audit_rows`` appended."""
    return historial.unionByName(audit.select(historial.columns))


# ---------------------------------------------------------------- jobs

def product_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product edits applied in order as sparse patches, each with its outcome."""
    return patch_results(read_table(spark, data_dir, "write_requests"), read_table(spark, data_dir, "productos"))


def product_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit trail of applied product edits and deletions."""
    return audit_rows(read_table(spark, data_dir, "write_requests"), read_table(spark, data_dir, "productos")).select(
        "request_id", "usuario_id", "accion", "producto_id", "detalles")
