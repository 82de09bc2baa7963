import datetime as dt
import json
from decimal import Decimal

import pytest

from vitrina.plans import catalog
from vitrina.sources.schemas import INVENTARIO_MOVIMIENTOS, PRODUCTOS, PRODUCTOS_IMAGENES, VENTAS, CLIENTES


def _images(spark, rows):
    return spark.createDataFrame(rows, PRODUCTOS_IMAGENES)


def _units(spark, ids):
    return spark.createDataFrame([(i,) + (None,) * 19 for i in ids], PRODUCTOS)


def test_three_image_orders(spark):
    imgs = _images(spark, [(1, 7, "a", 0, 1), (2, 7, "b", 1, 2), (3, 7, "c", 0, 3)])
    units = _units(spark, [7, 8])
    assert {r[0]: r[2] for r in catalog.product_primary_images(units, imgs).collect()} == {7: "b", 8: None}
    assert {r[0]: r[1] for r in catalog.product_latest_images(units, imgs).collect()} == {7: "c", 8: ""}
    assert {r[0]: r[1] for r in catalog.product_ordered_images(units, imgs).collect()} == {7: "a", 8: None}


def test_repair_is_idempotent(spark):
    imgs = _images(spark, [(5, 1, "x", 0, None), (3, 1, "y", 0, None), (9, 2, "z", 1, None),
                           (10, 2, "w", 1, None), (11, None, "n", 0, None)])
    once = catalog.repair_primaries(imgs)
    got = {r["id"]: (r["es_principal"], r["changed"]) for r in once.collect()}
    assert got == {5: (0, False), 3: (1, True), 9: (1, False), 10: (1, False), 11: (0, False)}
    twice = catalog.repair_primaries(once.drop("changed"))
    assert not any(r["changed"] for r in twice.collect())


def test_provenance_picks_two_movements(spark):
    units = _units(spark, [1])
    ts = dt.datetime(2025, 1, 2)
    movs = spark.createDataFrame([
        (1, 1, "permuta_ingreso", 1, Decimal("100.00"), 1, None, None, None, ts),
        (2, 1, "permuta_ingreso", 1, Decimal("200.00"), 1, None, 50, None, ts),
        (3, 1, "venta", 1, Decimal("0.00"), 1, None, 50, None, ts),
    ], INVENTARIO_MOVIMIENTOS)
    ventas = spark.createDataFrame([(50, 9, 1, None, None, None, None, '{"nombre": "Ana"}', ts, ts, ts)], VENTAS)
    clientes = spark.createDataFrame([], CLIENTES)
    r = catalog.provenance(units, movs, ventas, clientes).collect()[0]
    assert (r["recibido_valor"], r["recibido_venta_id"], r["recibido_cliente"]) == (Decimal("100.00"), 50, "Ana")


def test_json_export_keeps_nulls_and_accents(spark, sf001):
    docs = catalog.product_json_export(spark, sf001)
    row = docs.orderBy("producto_id").first()
    doc = json.loads(row["doc"])
    assert set(doc) >= {"id", "sku", "notas", "updated_at", "imagenes", "imagen_url"}
    assert doc["id"] == row["producto_id"]
    units = spark.createDataFrame([(1, None, "Motorola", "Edge Pacífico") + (None,) * 16], PRODUCTOS)
    d = json.loads(catalog.product_documents(units, _images(spark, [])).first()["doc"])
    assert d["modelo"] == "Edge Pacífico" and d["sku"] is None and d["imagenes"] == [] and d["imagen_url"] is None
