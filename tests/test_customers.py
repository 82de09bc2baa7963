import datetime as dt
import random

import pytest

from vitrina.plans import customers
from vitrina.plans.sale_requests import buyers
from vitrina.sources.tables import read_table


def sequential_upsert(reqs, stored, booked=None):
    """Linear-scan statement of in-order matching and updating, no indexes; ``booked`` takes each request's customer."""
    rows = {c["id"]: {**{f: c[f] for f in customers.FIELDS}, "origin": None} for c in stored}
    next_id = max(rows, default=0) + 1

    def blank(v):
        return None if v in (None, "") else v

    for r in sorted(reqs, key=lambda r: r["request_id"]):
        doc, email, tel = blank(r["documento"]), blank(r["email"]), blank(r["telefono"])
        match = None
        for val, field in ((doc, "dni_cuit"), (email, "email"), (tel, "telefono")):
            if val is None:
                continue
            ids = [i for i, c in rows.items() if c[field] is not None and c[field].lower() == val.lower()]
            if ids:
                match = min(ids)
                break
        if booked is not None:
            booked[r["request_id"]] = next_id if match is None else match
        if match is None:
            rows[next_id] = {"nombre": blank(r["nombre"]), "dni_cuit": doc, "telefono": tel, "email": email,
                             "direccion": blank(r["direccion"]), "origin": r["request_id"]}
            next_id += 1
        else:
            for f in ("nombre", "telefono", "email", "direccion"):
                if blank(r[f]) is not None:
                    rows[match][f] = r[f]
    return {(i, c["origin"], *[c[f] for f in customers.FIELDS]) for i, c in rows.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_upsert_matches_sequential_model(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    wr, cl = read_table(spark, d, "write_requests"), read_table(spark, d, "clientes")
    reqs = [r.asDict() for r in buyers(wr).collect()]
    stored = [r.asDict() for r in cl.collect()]
    if folder == "odd":
        # Repeated customer ids make "the stored row" ambiguous; keep the first copy of each id.
        seen, uniq = set(), []
        for c in stored:
            if c["id"] not in seen:
                seen.add(c["id"])
                uniq.append(c)
        stored = uniq
        cl = cl.dropDuplicates(["id"])
    want = sequential_upsert(reqs, stored)
    got = {tuple(r) for r in customers.upsert_customers(buyers(wr), cl).collect()}
    assert got == want


@pytest.mark.parametrize("seed, span", [(1, 200_000), (2, 5), (3, 1)])
def test_shared_phone_and_moving_addresses(spark, seed, span):
    """Made-up buyers, most of them with one placeholder phone, whose customers exchange phones and e-mails."""
    rng = random.Random(seed)
    phones, emails, documents = ["0000000000"] * 5 + ["11", "12", "13", ""], ["a@x", "B@x", "b@X", "c@x", "", ""], ["", "", "", "1", "2", "3", "4"]
    stored = [{"id": i, "nombre": f"n{i}", "dni_cuit": rng.choice(documents) or None, "telefono": rng.choice(phones) or None,
               "email": rng.choice(emails) or None, "direccion": None} for i in range(1, 9)]
    reqs = [{"request_id": i, "nombre": rng.choice(["", f"r{i}"]), "documento": rng.choice(documents), "telefono": rng.choice(phones),
             "email": rng.choice(emails), "direccion": rng.choice(["", "street"])} for i in range(1, 61)]
    clientes = spark.createDataFrame([tuple(c.values()) for c in stored], "id bigint, nombre string, dni_cuit string, telefono string, email string, direccion string")
    rows = spark.createDataFrame([(*r.values(), dt.datetime(2025, 11, 3)) for r in reqs],
                                 "request_id bigint, nombre string, documento string, telefono string, email string, direccion string, request_ts timestamp_ntz")
    booked = {}
    want = sequential_upsert(reqs, stored, booked)
    bought = customers.apply_buyer_rows(rows, clientes, span)
    after = customers.whole_table(bought, clientes).collect()
    assert {tuple(r)[:-1] for r in after} == want
    assert {r.id: r.n_requests for r in after} == {i: list(booked.values()).count(i) for i, *_ in want}
    assert {r.request_id: r.buyer_id for r in bought.requests.collect()} == booked
