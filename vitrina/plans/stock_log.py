"""Stock after sales, trade-ins, creations, edits and deletions in one order.

``plans.replay`` tells which requests apply.  What they leave is then put
together with joins: added units, the last value of every edited field, sales
since the last change of status, and deletions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators.ids import assign_ids, max_id
from vitrina.operators.timelines import SPAN
from vitrina.plans.posting import trade_in_unit
from vitrina.plans.product_changes import created_unit, delete_requests, intake_values
from vitrina.plans.product_edits import apply_patches, edit_requests
from vitrina.plans.product_requests import PRODUCT_ENDPOINT, creation_requests
from vitrina.plans.replay import AVAILABLE, SOLD, creation_actions, deletion_actions, edit_actions, log_actions, replay
from vitrina.plans.sale_requests import SALE_ENDPOINT, trade_ins, typed_sales
from vitrina.sources.tables import read_table


def request_turns(write_requests: DataFrame, order: list[str] | None) -> DataFrame:
    """(request_id, turn) of the distinct sale and product requests; turns follow ``order``, by default the request's own number."""
    asked = write_requests.where(F.col("endpoint").isin(SALE_ENDPOINT, PRODUCT_ENDPOINT)).select("request_id", *[c for c in order or [] if c != "request_id"])
    if not order:
        return asked.distinct().withColumn("turn", F.col("request_id"))
    return assign_ids(asked.dropDuplicates(["request_id"]), [F.col(c) for c in order], 0, "turn").select("request_id", "turn").checkpoint()


def sale_actions(write_requests: DataFrame) -> DataFrame:
    """Sales as actions: the units they take, and the unit that a trade-in adds."""
    items = F.transform("items", lambda i: F.coalesce(i["producto_id"], F.lit(0)))
    sales = typed_sales(write_requests).select("request_id", "ok", items.alias("units"))
    trades = trade_ins(write_requests).select("request_id", "imei_1", "imei_2", "qualifies")
    valid = F.col("ok") & (F.size("units") > 0) & (F.size("units") == F.size(F.array_distinct("units")))
    return sales.join(trades, "request_id", "left").select(
        "request_id", F.lit("sale").alias("kind"), F.coalesce(valid, F.lit(False)).alias("valid"), "units",
        F.coalesce("qualifies", F.lit(False)).alias("adds"), F.struct("imei_1").alias("one"), F.struct("imei_2").alias("two"),
        F.struct(F.lit(AVAILABLE)).alias("status"))


class Judged(NamedTuple):
    """A log's requests with their outcomes.  ``actions`` has the columns of ``replay.log_actions`` and ``replay.replay``."""

    actions: DataFrame
    edits: DataFrame
    created: DataFrame


def judge(write_requests: DataFrame, productos: DataFrame, order: list[str] | None = None, span: int = SPAN,
          last_id: int | None = None) -> Judged:
    """Every sale, creation, edit and deletion of the log, judged as if applied one by one in ``order``."""
    edits, created = edit_requests(write_requests), intake_values(creation_requests(write_requests))
    actions = log_actions(request_turns(write_requests, order), [
        sale_actions(write_requests), creation_actions(created), edit_actions(edits), deletion_actions(delete_requests(write_requests))])
    return Judged(actions.join(replay(actions, productos, span, last_id), "turn").checkpoint(), edits, created)


def stock_after(write_requests: DataFrame, productos: DataFrame, judged: Judged, last_id: int | None = None) -> DataFrame:
    """The whole ``productos`` table after the log, with ``added_by``: the request that added a unit, null for stored ones.

    ``last_id`` is the largest id ever given, if it is no longer in stock.
    """
    edits, created, applied = judged.edits, judged.created, judged.actions.where("applied")
    turn_of = applied.where("adds").select("request_id", "turn")
    added = trade_ins(write_requests).join(turn_of, "request_id").select("turn", F.col("request_id").alias("added_by"), *trade_in_unit()).unionByName(
        created.join(turn_of, "request_id").select("turn", F.col("request_id").alias("added_by"), *created_unit()))
    last_id = max_id(productos).first()[0] if last_id is None else last_id
    added = assign_ids(added, [F.col("turn")], last_id, "id").checkpoint()
    whole = productos.unionByName(added.select(*productos.columns))

    emptied = F.transform_values("patch", lambda k, v: F.when(k.isin("imei_1", "imei_2") & (F.trim(v) == ""), "").otherwise(v))
    patches = edits.join(applied.where("kind = 'edit'").select("request_id", "turn"), "request_id").withColumn("patch", emptied)
    patched = apply_patches(patches, patches.select("request_id", F.lit("applied").alias("status")), whole, "turn")
    # A sold unit stays sold unless a later edit set its status again.
    status = (applied.where("kind = 'sale' or status is not null").where("kind in ('sale', 'edit')")
              .select(F.explode("units").alias("id"), "turn", "kind", "request_id").groupBy("id")
              .agg(F.max_by(F.struct("kind", "request_id"), "turn").alias("_last")).where("_last.kind = 'sale'")
              .select("id", F.col("_last.request_id").alias("request_id")))
    times = write_requests.where(F.col("endpoint") == SALE_ENDPOINT).select("request_id", "request_ts").dropDuplicates(["request_id"])
    sold = status.join(times, "request_id").select("id", F.col("request_ts").alias("_sold_at"))
    gone = applied.where("kind = 'delete'").select(F.explode("units").alias("id"))
    return (patched.join(gone, "id", "left_anti").join(sold, "id", "left")
            .withColumn("status_stock", F.when(F.col("_sold_at").isNotNull(), SOLD).otherwise(F.col("status_stock")))
            .withColumn("updated_at", F.greatest("updated_at", "_sold_at"))
            .join(added.select("id", "added_by"), "id", "left").select(*productos.columns, "added_by"))


def stock_after_write_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unit in stock after the whole write log; added ones are named by the request that added them."""
    log, productos = read_table(spark, data_dir, "write_requests"), read_table(spark, data_dir, "productos")
    after = stock_after(log, productos, judge(log, productos))
    return after.select(F.when(F.col("added_by").isNull(), F.col("id")).alias("producto_id"), F.col("added_by").alias("nuevo_por"),
                        "status_stock", "imei_1", "imei_2")
