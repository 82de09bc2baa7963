"""Amounts are added, compared and divided as sent; only results are rounded to cents."""

import json
from decimal import Decimal

from vitrina.plans import sale_requests
from vitrina.sources.schemas import WRITE_REQUESTS


def _requests(spark, *bodies):
    """Sale requests made up for these tests."""
    rows = []
    for i, body in enumerate(bodies, 1):
        known = {"request_id": i, "metodo": "POST", "endpoint": sale_requests.SALE_ENDPOINT,
                 "body": json.dumps({"accion": "crear", **body})}
        rows.append(tuple(known.get(f.name) for f in WRITE_REQUESTS))
    return spark.createDataFrame(rows, WRITE_REQUESTS)


def test_totals_round_the_sum_and_not_its_parts(spark):
    reqs = _requests(spark,
                     {"items": [{"producto_id": 1, "precio_unit": "0.004"}] * 3, "impuestos": 0.004},
                     {"items": [{"producto_id": 1, "precio_unit": 10}, {"producto_id": 2}], "descuento": 11},
                     {"items": [{"producto_id": 1, "precio_unit": "1e17"}, {"producto_id": 2, "precio_unit": 5}]},
                     {"items": [{"producto_id": 1, "precio_unit": "9999999999999999.99"}] * 2})
    got = {r["request_id"]: (r["n_items"], r["subtotal"], r["total"])
           for r in sale_requests.request_totals(sale_requests.typed_sales(reqs)).collect()}
    assert got == {1: (3, Decimal("0.01"), Decimal("0.02")), 2: (2, Decimal("10.00"), Decimal("0.00")),
                   3: (2, Decimal("5.00"), Decimal("5.00")), 4: (2, None, None)}


def test_small_payments_and_rates_count(spark):
    reqs = _requests(spark, {"pagos": [
        {"monto": "0.004"}, {"monto": 0}, {"monto": 1, "moneda": "ARS", "tasa": "0.0000004"},
        {"monto": "1000000000000", "moneda": "ARS", "tasa": "0.0000001"}, {"monto": 100, "moneda": "ARS", "tasa": -5}]})
    got = [(r["pos"], r["monto_usd"], r["referencia"]) for r in sale_requests.payments(reqs).orderBy("pos").collect()]
    assert got == [(1, Decimal("0.00"), None), (3, Decimal("2500000.00"), "ARS 1.00 @ 0.00 -> USD 2500000.00"),
                   (4, None, None), (5, Decimal("0.00"), "ARS 100.00 @ -5.00 -> USD 0.00")]
