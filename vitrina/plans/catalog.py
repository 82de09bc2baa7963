"""Inventory reads over units, images and the stock ledger.

Image picks, galleries, trade-in provenance, the detail and listing
enrichments, stock valuation, IMEI conflicts, primary-image repair and the
JSON export of units.  Per-unit picks are ``min_by``/``max_by`` aggregates
(map-side combined), joined back to the units on their unique id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.operators.firsts import Sort, first_per_group
from vitrina.sources.tables import read_table

_WIDE_MONEY = T.DecimalType(28, 2)

# Display order of a unit's images: primary first, then upload order.
PRIMARY_ORDER = [Sort("es_principal", descending=True), Sort("id")]
# Point-of-sale order: display position (unset first), then upload order.
POS_ORDER = [Sort("orden", nulls_first=True), Sort("id")]


def _unit_ids(productos: DataFrame) -> DataFrame:
    return productos.select(F.col("id").alias("producto_id"))


# ---------------------------------------------------------------- image picks

def primary_image(imagenes: DataFrame) -> DataFrame:
    """(producto_id, imagen_id, imagen_url) of each unit's display image."""
    picked = first_per_group(imagenes.where(F.col("producto_id").isNotNull()), "producto_id",
                             PRIMARY_ORDER, ["id", "url"])
    return picked.select("producto_id", F.col("id").alias("imagen_id"), F.col("url").alias("imagen_url"))


def latest_image(imagenes: DataFrame) -> DataFrame:
    """(producto_id, imagen_url) of each unit's highest-id image."""
    return (imagenes.where(F.col("producto_id").isNotNull()).groupBy("producto_id")
            .agg(F.max_by("url", "id").alias("imagen_url")))


def ordered_image(imagenes: DataFrame) -> DataFrame:
    picked = first_per_group(imagenes.where(F.col("producto_id").isNotNull()), "producto_id", POS_ORDER, ["url"])
    return picked.select("producto_id", F.col("url").alias("imagen_url"))


def product_primary_images(productos: DataFrame, imagenes: DataFrame) -> DataFrame:
    return _unit_ids(productos).join(primary_image(imagenes), "producto_id", "left")


def product_latest_images(productos: DataFrame, imagenes: DataFrame) -> DataFrame:
    return (_unit_ids(productos).join(latest_image(imagenes), "producto_id", "left")
            .select("producto_id", F.coalesce("imagen_url", F.lit("")).alias("imagen_url")))


def product_ordered_images(productos: DataFrame, imagenes: DataFrame) -> DataFrame:
    return _unit_ids(productos).join(ordered_image(imagenes), "producto_id", "left")


IMAGE_TYPE = T.ArrayType(T.StructType([
    T.StructField("id", T.LongType()), T.StructField("url", T.StringType()),
    T.StructField("es_principal", T.IntegerType()),
]))


def image_lists(imagenes: DataFrame) -> DataFrame:
    """(producto_id, imagenes) with each unit's images in display order."""
    keyed = F.struct(
        F.col("es_principal").isNull().alias("k0"), (-F.col("es_principal")).alias("k1"), F.col("id").alias("k2"),
        F.struct("id", "url", "es_principal").alias("img"))
    lists = (imagenes.where(F.col("producto_id").isNotNull()).groupBy("producto_id")
             .agg(F.array_sort(F.collect_list(keyed)).alias("_sorted")))
    return lists.select("producto_id", F.transform("_sorted", lambda e: e["img"]).alias("imagenes"))


def galleries(productos: DataFrame, imagenes: DataFrame) -> DataFrame:
    empty = F.array().cast(IMAGE_TYPE)
    joined = _unit_ids(productos).join(image_lists(imagenes), "producto_id", "left")
    imgs = F.coalesce(F.col("imagenes"), empty)
    return joined.select("producto_id", imgs.alias("imagenes"),
                         F.try_element_at(imgs, F.lit(1))["url"].alias("imagen_url"))


def primary_flags(productos: DataFrame, imagenes: DataFrame) -> DataFrame:
    counts = (imagenes.where(F.col("es_principal") == 1).groupBy("producto_id")
              .agg(F.count(F.lit(1)).cast("int").alias("n")))
    joined = _unit_ids(productos).join(counts, "producto_id", "left")
    n = F.coalesce("n", F.lit(0))
    return joined.select("producto_id", (n > 0).alias("has_primary"), n.cast("int").alias("n_primary"))


def repair_primaries(imagenes: DataFrame) -> DataFrame:
    """Promote the lowest-id image of every unit that has images but no primary.

    The units to repair are found by one aggregate per unit; the promoted
    rows are then matched on the image id (a unique key), so a unit with
    very many images never becomes a skewed join key.
    """
    per_unit = (imagenes.where(F.col("producto_id").isNotNull()).groupBy("producto_id")
                .agg(F.max((F.col("es_principal") == 1).cast("int")).alias("has"),
                     F.min("id").alias("first_id")))
    promote = per_unit.where(F.coalesce("has", F.lit(0)) == 0).select(F.col("first_id").alias("id"),
                                                                       F.lit(True).alias("_promote"))
    joined = imagenes.join(promote, "id", "left")
    changed = F.coalesce("_promote", F.lit(False))
    return joined.select("id", "producto_id", "url",
                         F.when(changed, F.lit(1)).otherwise(F.col("es_principal")).cast("int").alias("es_principal"),
                         "orden", changed.alias("changed"))


# ---------------------------------------------------------------- trade-in provenance

def provenance(productos: DataFrame, movimientos: DataFrame, ventas: DataFrame, clientes: DataFrame) -> DataFrame:
    """Trade-in origin of each unit with at least one intake movement.

    Value and date come from the lowest-id intake; the sale and buyer from
    the lowest-id intake whose sale exists, which may be another movement.
    One aggregate computes both picks in a single pass over the intakes.
    """
    intakes = (movimientos.where(F.col("tipo") == "permuta_ingreso")
               .join(_unit_ids(productos), "producto_id", "left_semi")
               .select("id", "producto_id", "costo_unit", "fecha", "venta_id"))
    sales = ventas.select(F.col("id").alias("venta_id"), F.lit(True).alias("_sale"), "cliente_id",
                          "comprador_snapshot")
    with_sale = intakes.join(sales, "venta_id", "left")
    sale_rank = F.when(F.col("_sale"), F.col("id"))
    picks = with_sale.groupBy("producto_id").agg(
        F.min_by(F.struct("costo_unit", "fecha"), "id").alias("first"),
        F.min_by(F.struct("venta_id", "cliente_id", "comprador_snapshot"), sale_rank).alias("sold"),
    )
    names = clientes.select(F.col("id").alias("_cid"), F.col("nombre").alias("_cnombre"))
    joined = picks.join(names, picks["sold.cliente_id"] == names["_cid"], "left")
    buyer = F.coalesce(F.col("_cnombre"), F.get_json_object(F.col("sold.comprador_snapshot"), "$.nombre"))
    return joined.select(
        "producto_id", F.col("first.costo_unit").alias("recibido_valor"), F.col("first.fecha").alias("recibido_fecha"),
        F.col("sold.venta_id").alias("recibido_venta_id"),
        F.when(F.col("sold.venta_id").isNotNull(), buyer).alias("recibido_cliente"))


_PROV_COLS = ["recibido_valor", "recibido_fecha", "recibido_venta_id", "recibido_cliente"]


def item_details(productos, imagenes, movimientos, ventas, clientes) -> DataFrame:
    base = productos.select(F.col("id").alias("producto_id"), "status_stock")
    return (base.join(primary_image(imagenes).select("producto_id", "imagen_url"), "producto_id", "left")
            .join(provenance(productos, movimientos, ventas, clientes), "producto_id", "left")
            .select("producto_id", "status_stock", "imagen_url", *_PROV_COLS))


def listing_rows(productos, imagenes, movimientos, ventas, clientes) -> DataFrame:
    base = productos.select(F.col("id").alias("producto_id"), "costo", "precio_lista")
    return (base.join(latest_image(imagenes), "producto_id", "left")
            .join(provenance(productos, movimientos, ventas, clientes), "producto_id", "left")
            .select("producto_id", "costo", "precio_lista", F.coalesce("imagen_url", F.lit("")).alias("imagen_url"),
                    *_PROV_COLS))


# ---------------------------------------------------------------- valuation, IMEIs, export

def valuation(units: DataFrame) -> DataFrame:
    """Count, cost and list-price totals and new/used counts of ``units`` (zeros when empty)."""
    estado = F.lower(F.col("estado"))
    return units.agg(
        F.count(F.lit(1)).alias("total"),
        F.coalesce(F.sum("costo"), F.lit(0)).cast(_WIDE_MONEY).alias("valor_costo"),
        F.coalesce(F.sum("precio_lista"), F.lit(0)).cast(_WIDE_MONEY).alias("valor_venta"),
        F.count_if(estado == "nuevo").alias("nuevos"),
        F.count_if(estado == "usado").alias("usados"),
    )


def available_valuation(productos: DataFrame) -> DataFrame:
    return valuation(productos.where(F.lower(F.col("status_stock")) == "disponible"))


def unit_imeis(productos: DataFrame, id_col: str = "id") -> DataFrame:
    """Distinct (id, imei) of every unit's non-empty IMEI slots."""
    slots = productos.select(F.col(id_col).alias("id"), F.explode(F.array("imei_1", "imei_2")).alias("imei"))
    return slots.where(F.col("imei").isNotNull() & (F.col("imei") != "")).distinct()


def imei_pairs(productos: DataFrame) -> DataFrame:
    """Pairs of distinct units sharing a stored IMEI (as an equi-join on the value)."""
    a = unit_imeis(productos).select(F.col("id").alias("id_a"), "imei")
    b = unit_imeis(productos).select(F.col("id").alias("id_b"), "imei")
    return a.join(b, "imei").where(F.col("id_a") < F.col("id_b")).select("id_a", "id_b", "imei")


def product_documents(productos: DataFrame, imagenes: DataFrame) -> DataFrame:
    """(producto_id, doc): every unit as a JSON object with NULLs kept and its image list."""
    gal = galleries(productos, imagenes)
    joined = productos.join(gal, productos["id"] == gal["producto_id"], "left")
    fields = [F.col(f"{c}") for c in productos.columns] + [F.col("imagenes"), F.col("imagen_url")]
    doc = F.to_json(F.struct(*fields), {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
    return joined.select(F.col("id").alias("producto_id"), doc.alias("doc"))


def write_documents(documents: DataFrame, path: str) -> None:
    """Write one JSON object per line per unit (text files, UTF-8) into a new folder ``path``."""
    documents.select("doc").write.text(path)


# ---------------------------------------------------------------- jobs

def _t(spark, d, n):
    return read_table(spark, d, n)


def product_primary_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's display image: primary first, then oldest."""
    return product_primary_images(_t(spark, data_dir, "productos"), _t(spark, data_dir, "productos_imagenes"))


def product_latest_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's most recently added image, '' when none."""
    return product_latest_images(_t(spark, data_dir, "productos"), _t(spark, data_dir, "productos_imagenes"))


def product_ordered_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's point-of-sale image: lowest display order, then oldest."""
    return product_ordered_images(_t(spark, data_dir, "productos"), _t(spark, data_dir, "productos_imagenes"))


def product_gallery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's images in display order and its main picture."""
    return galleries(_t(spark, data_dir, "productos"), _t(spark, data_dir, "productos_imagenes"))


def products_with_primary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each unit has a primary image, and how many."""
    return primary_flags(_t(spark, data_dir, "productos"), _t(spark, data_dir, "productos_imagenes"))


def image_primary_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The image table after giving every unit without a primary its lowest-id image."""
    return repair_primaries(_t(spark, data_dir, "productos_imagenes")).select("id", "producto_id", "es_principal",
                                                                              "changed")


def trade_in_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intake value, date, sale and buyer of every traded-in unit."""
    return provenance(_t(spark, data_dir, "productos"), _t(spark, data_dir, "inventario_movimientos"),
                      _t(spark, data_dir, "ventas"), _t(spark, data_dir, "clientes"))


def inventory_item_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail record of every unit: primary image and trade-in provenance."""
    return item_details(*[_t(spark, data_dir, n) for n in
                          ("productos", "productos_imagenes", "inventario_movimientos", "ventas", "clientes")])


def inventory_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unit with the listing's extra fields: latest image and provenance."""
    return listing_rows(*[_t(spark, data_dir, n) for n in
                          ("productos", "productos_imagenes", "inventario_movimientos", "ventas", "clientes")])


def inventory_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valuation of the available stock."""
    return available_valuation(_t(spark, data_dir, "productos"))


def imei_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of distinct units that share an IMEI in either slot."""
    return imei_pairs(_t(spark, data_dir, "productos"))


def product_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unit as one JSON document with NULLs kept and its image list."""
    return product_documents(_t(spark, data_dir, "productos"), _t(spark, data_dir, "productos_imagenes"))


# ---------------------------------------------------------------- DuckDB statements

_FIRST_PRIMARY = ("(SELECT {col} FROM productos_imagenes i WHERE i.producto_id = p.id "
                  "ORDER BY i.es_principal DESC NULLS LAST, i.id ASC LIMIT 1)")

PRODUCT_PRIMARY_IMAGE_SQL = (
    f"SELECT p.id AS producto_id, {_FIRST_PRIMARY.format(col='i.id')} AS imagen_id, "
    f"{_FIRST_PRIMARY.format(col='i.url')} AS imagen_url FROM productos p"
)

PRODUCT_LATEST_IMAGE_SQL = (
    "SELECT p.id AS producto_id, coalesce((SELECT i.url FROM productos_imagenes i WHERE i.producto_id = p.id "
    "ORDER BY i.id DESC LIMIT 1), '') AS imagen_url FROM productos p"
)

PRODUCT_ORDERED_IMAGE_SQL = (
    "SELECT p.id AS producto_id, (SELECT i.url FROM productos_imagenes i WHERE i.producto_id = p.id "
    "ORDER BY i.orden ASC NULLS FIRST, i.id ASC LIMIT 1) AS imagen_url FROM productos p"
)

PRODUCTS_WITH_PRIMARY_SQL = (
    "SELECT p.id AS producto_id, count(i.id) > 0 AS has_primary, CAST(count(i.id) AS INTEGER) AS n_primary "
    "FROM productos p LEFT JOIN productos_imagenes i ON i.producto_id = p.id AND i.es_principal = 1 GROUP BY p.id"
)

IMAGE_PRIMARY_REPAIR_SQL = (
    "WITH g AS (SELECT producto_id, min(id) AS first_id FROM productos_imagenes WHERE producto_id IS NOT NULL "
    "GROUP BY producto_id HAVING coalesce(max(CASE WHEN es_principal = 1 THEN 1 ELSE 0 END), 0) = 0) "
    "SELECT i.id, i.producto_id, CAST(CASE WHEN g.first_id IS NOT NULL THEN 1 ELSE i.es_principal END AS INTEGER) "
    "AS es_principal, g.first_id IS NOT NULL AS changed FROM productos_imagenes i LEFT JOIN g ON g.first_id = i.id"
)

_PROVENANCE_CTE = (
    "WITH m AS (SELECT m.* FROM inventario_movimientos m WHERE m.tipo = 'permuta_ingreso' "
    "AND m.producto_id IN (SELECT id FROM productos)), "
    "f AS (SELECT producto_id, arg_min(costo_unit, id) AS recibido_valor, arg_min(fecha, id) AS recibido_fecha "
    "FROM m GROUP BY producto_id), "
    "s AS (SELECT m.producto_id, arg_min(m.venta_id, m.id) AS venta_id FROM m JOIN ventas v ON v.id = m.venta_id "
    "GROUP BY m.producto_id), "
    "prov AS (SELECT f.producto_id, f.recibido_valor, f.recibido_fecha, s.venta_id AS recibido_venta_id, "
    "CASE WHEN s.venta_id IS NOT NULL THEN coalesce(c.nombre, json_extract_string(v.comprador_snapshot, '$.nombre')) "
    "END AS recibido_cliente FROM f LEFT JOIN s USING (producto_id) LEFT JOIN ventas v ON v.id = s.venta_id "
    "LEFT JOIN clientes c ON c.id = v.cliente_id) "
)

TRADE_IN_PROVENANCE_SQL = _PROVENANCE_CTE + "SELECT * FROM prov"

INVENTORY_ITEM_DETAIL_SQL = (
    _PROVENANCE_CTE + f"SELECT p.id AS producto_id, p.status_stock, {_FIRST_PRIMARY.format(col='i.url')} AS imagen_url, "
    "prov.recibido_valor, prov.recibido_fecha, prov.recibido_venta_id, prov.recibido_cliente "
    "FROM productos p LEFT JOIN prov ON prov.producto_id = p.id"
)

INVENTORY_LISTING_ROWS_SQL = (
    _PROVENANCE_CTE + "SELECT p.id AS producto_id, p.costo, p.precio_lista, "
    "coalesce((SELECT i.url FROM productos_imagenes i WHERE i.producto_id = p.id ORDER BY i.id DESC LIMIT 1), '') "
    "AS imagen_url, prov.recibido_valor, prov.recibido_fecha, prov.recibido_venta_id, prov.recibido_cliente "
    "FROM productos p LEFT JOIN prov ON prov.producto_id = p.id"
)

INVENTORY_KPIS_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS total, CAST(coalesce(sum(costo), 0) AS DECIMAL(28,2)) AS valor_costo, "
    "CAST(coalesce(sum(precio_lista), 0) AS DECIMAL(28,2)) AS valor_venta, "
    "CAST(count(*) FILTER (WHERE lower(estado) = 'nuevo') AS BIGINT) AS nuevos, "
    "CAST(count(*) FILTER (WHERE lower(estado) = 'usado') AS BIGINT) AS usados "
    "FROM productos WHERE lower(status_stock) = 'disponible'"
)

IMEI_CONFLICTS_SQL = (
    "WITH s AS (SELECT DISTINCT id, imei FROM (SELECT id, imei_1 AS imei FROM productos UNION ALL "
    "SELECT id, imei_2 FROM productos) WHERE imei IS NOT NULL AND imei <> '') "
    "SELECT a.id AS id_a, b.id AS id_b, a.imei FROM s a JOIN s b ON a.imei = b.imei AND a.id < b.id"
)

PRODUCT_GALLERY_SQL = (
    "SELECT p.id AS producto_id, coalesce((SELECT list({'id': i.id, 'url': i.url, 'es_principal': i.es_principal} "
    "ORDER BY i.es_principal DESC NULLS LAST, i.id) FROM productos_imagenes i WHERE i.producto_id = p.id), []) "
    f"AS imagenes, {_FIRST_PRIMARY.format(col='i.url')} AS imagen_url FROM productos p"
)
