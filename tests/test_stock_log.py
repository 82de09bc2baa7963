"""The whole write log against a model that applies one request at a time.

All requests made here are made up for the tests.
"""

import datetime as dt
import json
import random
import urllib.parse

import pytest

from vitrina.plans import stock_log
from vitrina.plans.product_edits import edit_requests
from vitrina.plans.sale_requests import typed_sales
from vitrina.sources.schemas import PRODUCTOS, WRITE_REQUESTS

T0 = dt.datetime(2025, 11, 3, 9, 0, 0)


def usable(*imeis):
    return {v for v in imeis if v is not None and v.strip() not in ("", "0")}


def result(after):
    return {("new", r.added_by) if r.added_by else r.id: (r.status_stock, r.imei_1, r.imei_2) for r in after.collect()}


def contested(seed, n):
    """A log whose requests fight over a few units and IMEIs, units added earlier included."""
    rng = random.Random(seed)
    imeis = [str(35 * 10 ** 13 + i) for i in range(5)] + ["", "0", " "]

    def imei_fields():
        return {k: rng.choice(imeis) for k in ("imei_1", "imei_2") if rng.random() < 0.6}

    rows = []
    for i in range(1, n + 1):
        kind = rng.choice(["sale", "sale", "sale", "create", "edit", "edit", "edit", "delete"])
        unit, json_type = rng.randint(1, 12), "application/json"
        method, query, content = "POST", None, json_type
        endpoint = "api/productos/index.php"
        if kind == "sale":
            endpoint = "api/ventas/index.php"
            body = {"accion": "crear", "items": [{"producto_id": rng.randint(1, 12)} for _ in range(rng.choice([0, 1, 1, 2]))]}
            if rng.random() < 0.5:
                body["trade_in"] = {"modelo": "X", **imei_fields()}
            body = json.dumps(body)
        elif kind == "create":
            content = "application/x-www-form-urlencoded"
            body = urllib.parse.urlencode({"accion": "guardar", "marca": rng.choice(["A", "A", ""]), "modelo": "M", **imei_fields()})
        elif kind == "edit":
            method, query = "PUT", f"id={unit}"
            body = json.dumps({**imei_fields(), **({"status_stock": rng.choice(["disponible", "vendido", None])} if rng.random() < 0.6 else {})})
        else:
            method, query, body = "DELETE", f"id={unit}", None
        rows.append({"request_id": i, "request_ts": T0, "received_at": T0, "usuario_id": 1, "metodo": method, "endpoint": endpoint,
                     "query_string": query, "content_type": content, "body": body, "uploads": None})
    rows += rows[::7]  # deliveries that came twice
    rng.shuffle(rows)
    return rows, imeis


def test_empty_log_and_empty_stock(spark):
    log, units = spark.createDataFrame([], WRITE_REQUESTS), spark.createDataFrame([], PRODUCTOS)
    assert stock_log.stock_after(log, units, stock_log.judge(log, units)).count() == 0
