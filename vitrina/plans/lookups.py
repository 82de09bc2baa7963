"""Answers to single-record read requests: sale detail and product by id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.numbers import leading_int
from vitrina.plans.catalog import primary_image
from vitrina.sources.requests import param
from vitrina.sources.tables import read_table

SALES_ENDPOINT = "api/ventas/index.php"
PRODUCT_ENDPOINT = "api/productos/index.php"


def _id_param(encoded):
    text = param(encoded, "id")
    return F.when(text.isNotNull(), leading_int(text)).otherwise(F.lit(0)).cast("bigint")


def sale_lookups(read_requests: DataFrame, ventas: DataFrame, venta_items: DataFrame,
                 productos: DataFrame) -> DataFrame:
    r = read_requests.where(F.col("endpoint") == SALES_ENDPOINT)
    r = r.where(F.coalesce(param(F.col("query_string"), "accion") == "ver", F.lit(False)))
    r = r.select("request_id", _id_param(F.col("query_string")).alias("venta_id"))
    visible = (venta_items.join(productos.select(F.col("id").alias("producto_id")), "producto_id", "left_semi")
               .groupBy("venta_id").agg(F.count(F.lit(1)).alias("_n")))
    sales = ventas.select(F.col("id").alias("venta_id"), F.lit(True).alias("_found"), "total")
    j = r.join(sales, "venta_id", "left").join(visible, "venta_id", "left")
    found = F.coalesce(F.col("_found"), F.lit(False)) & (F.col("venta_id") > 0)
    return j.select("request_id", "venta_id", found.alias("found"),
                    F.when(found, F.coalesce("_n", F.lit(0))).cast("bigint").alias("n_lines"),
                    F.when(found, F.col("total")).alias("total"))


def product_lookups(read_requests: DataFrame, productos: DataFrame, imagenes: DataFrame) -> DataFrame:
    r = read_requests.where(F.col("endpoint") == PRODUCT_ENDPOINT)
    r = r.select("request_id", _id_param(F.col("query_string")).alias("producto_id"))
    units = productos.select(F.col("id").alias("producto_id"), F.lit(True).alias("_found"))
    counts = imagenes.groupBy("producto_id").agg(F.count(F.lit(1)).alias("_n"))
    first = primary_image(imagenes).select("producto_id", "imagen_url")
    j = r.join(units, "producto_id", "left").join(counts, "producto_id", "left").join(first, "producto_id", "left")
    found = F.coalesce(F.col("_found"), F.lit(False)) & (F.col("producto_id") > 0)
    return j.select("request_id", "producto_id", found.alias("found"),
                    F.when(found, F.coalesce("_n", F.lit(0))).otherwise(F.lit(0)).cast("int").alias("n_images"),
                    F.when(found, F.col("imagen_url")).alias("imagen_url"))


def sale_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged sale-detail request: found, visible line count and total."""
    return sale_lookups(*[read_table(spark, data_dir, n) for n in ("read_requests", "ventas", "venta_items",
                                                                   "productos")])


def product_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged single-product request: found, image count and first image."""
    return product_lookups(*[read_table(spark, data_dir, n) for n in ("read_requests", "productos",
                                                                      "productos_imagenes")])


# ---------------------------------------------------------------- DuckDB statements

def _duck_param(name: str) -> str:
    """DuckDB text of the last ``name`` parameter's decoded value (NULL when absent)."""
    present = f"regexp_matches(coalesce(query_string, ''), '^(?:.*&)?{name}(=[^&]*)?(?:&.*)?$')"
    raw = f"regexp_replace(regexp_extract(query_string, '^(?:.*&)?{name}(=[^&]*)?(?:&.*)?$', 1), '^=', '')"
    return f"CASE WHEN {present} THEN url_decode(replace({raw}, '+', ' ')) END"


def _duck_int(text: str) -> str:
    return f"coalesce(TRY_CAST(nullif(regexp_extract({text}, '^\\s*([+-]?[0-9]+)', 1), '') AS BIGINT), 0)"


PRODUCT_LOOKUP_REQUESTS_SQL = (
    "WITH p AS (SELECT request_id, CAST(CASE WHEN " + _duck_param("id") + " IS NULL THEN 0 ELSE "
    + _duck_int(_duck_param("id")) + " END AS BIGINT) AS producto_id FROM read_requests "
    "WHERE endpoint = 'api/productos/index.php') "
    "SELECT p.request_id, p.producto_id, (u.id IS NOT NULL AND p.producto_id > 0) AS found, "
    "CAST(CASE WHEN u.id IS NOT NULL AND p.producto_id > 0 THEN (SELECT count(*) FROM productos_imagenes i "
    "WHERE i.producto_id = p.producto_id) ELSE 0 END AS INTEGER) AS n_images, "
    "CASE WHEN u.id IS NOT NULL AND p.producto_id > 0 THEN (SELECT i.url FROM productos_imagenes i "
    "WHERE i.producto_id = p.producto_id ORDER BY i.es_principal DESC NULLS LAST, i.id LIMIT 1) END AS imagen_url "
    "FROM p LEFT JOIN productos u ON u.id = p.producto_id"
)

SALE_LOOKUP_REQUESTS_SQL = (
    "WITH p AS (SELECT request_id, CAST(CASE WHEN " + _duck_param("id") + " IS NULL THEN 0 ELSE "
    + _duck_int(_duck_param("id")) + " END AS BIGINT) AS venta_id FROM read_requests "
    "WHERE endpoint = 'api/ventas/index.php' AND " + _duck_param("accion") + " = 'ver') "
    "SELECT p.request_id, p.venta_id, (v.id IS NOT NULL AND p.venta_id > 0) AS found, "
    "CASE WHEN v.id IS NOT NULL AND p.venta_id > 0 THEN CAST((SELECT count(*) FROM venta_items i "
    "JOIN productos u ON u.id = i.producto_id WHERE i.venta_id = p.venta_id) AS BIGINT) END AS n_lines, "
    "CASE WHEN v.id IS NOT NULL AND p.venta_id > 0 THEN v.total END AS total "
    "FROM p LEFT JOIN ventas v ON v.id = p.venta_id"
)
