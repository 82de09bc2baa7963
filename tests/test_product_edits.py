import datetime as dt
import json
from decimal import Decimal

import pytest

from vitrina.plans import product_edits
from vitrina.sources.schemas import PRODUCTOS, WRITE_REQUESTS

T0 = dt.datetime(2025, 11, 3, 9, 0, 0)


def sequential_edits(events, units):
    """Edits and deletes one at a time against the evolving IMEIs (linear scans)."""
    imeis = {u["id"]: [u["imei_1"], u["imei_2"]] for u in units}
    out = {}

    def usable(v):
        return v is not None and v.strip() not in ("", "0")

    for ev in sorted(events, key=lambda e: e["request_id"]):
        u = ev["unit"]
        if u not in imeis:
            out[ev["request_id"]] = "unknown_unit" if ev["kind"] == "edit" else "missing"
            continue
        if ev["kind"] == "delete":
            del imeis[u]
            out[ev["request_id"]] = "deleted"
            continue
        patch = ev["patch"]
        new = [(patch.get(k) or None) if k in patch else imeis[u][i] for i, k in enumerate(("imei_1", "imei_2"))]
        clash = any(usable(v) and any(w != u and v in pair for w, pair in imeis.items()) for v in new)
        if clash:
            out[ev["request_id"]] = "imei_exists"
        elif not patch and not ev["has_uploads"]:
            out[ev["request_id"]] = "no_change"
        else:
            imeis[u] = new
            out[ev["request_id"]] = "applied"
    return out


def _put(rid, unit, patch):
    # An edit request made up for the test.
    return (rid, T0 + dt.timedelta(minutes=rid), T0, 5, "PUT", "api/productos/index.php", f"id={unit}",
            "application/json", json.dumps(patch), None)


def test_patch_values(spark):
    units = spark.createDataFrame([
        (1, "SKU-1", "Apple", "iPhone 12", 64, "Negro", "350000000000001", None, 80, 100, "usado", "compra",
         Decimal("100.00"), Decimal("150.00"), None, 3, "", "disponible", T0, T0),
        (2, "SKU-2", "Apple", "iPhone 13", 128, "Azul", "350000000000002", None, 90, 50, "usado", "compra",
         Decimal("200.00"), Decimal("250.00"), None, 3, "", "disponible", T0, T0)], PRODUCTOS)
    wr = spark.createDataFrame([
        _put(1, 1, {}), _put(2, 1, {"costo": ""}), _put(3, 1, {"bateria_salud": 150, "color": "Rojo"}),
        _put(4, 2, {"imei_1": "350000000000001"}), _put(5, 1, {"imei_1": ""}), _put(6, 2, {"imei_1": "350000000000001"}),
        _put(7, 9, {"color": "x"}), _put(8, 2, {"almacenamiento_gb": "12.7"}),
    ], WRITE_REQUESTS)
    res = {r["request_id"]: r["status"] for r in product_edits.patch_results(wr, units).collect()}
    assert res == {1: "no_change", 2: "applied", 3: "applied", 4: "imei_exists", 5: "applied", 6: "applied",
                   7: "unknown_unit", 8: "applied"}
    edits = product_edits.edit_requests(wr)
    after = {r["id"]: r for r in product_edits.apply_patches(
        edits, product_edits.edit_outcomes(edits, units), units).collect()}
    assert after[1]["costo"] is None and after[1]["bateria_salud"] == 150 and after[1]["color"] == "Rojo"
    assert after[1]["imei_1"] is None and after[2]["imei_1"] == "350000000000001"
    assert after[2]["almacenamiento_gb"] == 12 and after[1]["precio_lista"] == Decimal("150.00")
    assert after[1]["updated_at"] == T0 + dt.timedelta(minutes=5)
