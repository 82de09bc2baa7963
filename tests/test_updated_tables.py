"""Whole tables after a batch of requests, compared with one-request-at-a-time Python."""

import json
from collections import Counter

from vitrina.plans import accounts, product_edits
from vitrina.sources.schemas import USUARIOS, WRITE_REQUESTS
from vitrina.sources.tables import read_table


def test_role_changes_keep_every_account_and_column(spark):
    # Accounts and requests are made up for this test.
    people = [(1, "Ana", "A", "a@example.com", "user", None, 1, None), (2, "Bo", "B", "b@example.com", "admin", "bo", 0, "t"),
              (3, "Cy", "C", "c@example.com", None, None, None, None)]
    changes = [(2, accounts.ROLES[0]), (1, accounts.ROLES[1]), (2, accounts.ROLES[1]), (3, "no such role"), (9, accounts.ROLES[0])]
    rows = []
    for i, (who, role) in enumerate(changes, 1):
        known = {"request_id": i, "metodo": "POST", "endpoint": accounts.ROLE_ENDPOINT,
                 "body": json.dumps({"id_usuario": who, "rol": role})}
        rows.append(tuple(known.get(f.name) for f in WRITE_REQUESTS))
    usuarios = spark.createDataFrame(people, USUARIOS)
    want = {p[0]: list(p) for p in people}
    for who, role in changes:
        if who in want and role in accounts.ROLES:
            want[who][4] = role
    got = accounts.updated_accounts(usuarios, accounts.apply_roles(spark.createDataFrame(rows, WRITE_REQUESTS), usuarios))
    assert got.columns == usuarios.columns
    assert sorted(map(list, got.collect())) == sorted(want.values())


def test_history_gains_one_row_for_each_audited_request(spark, sf001):
    historial = read_table(spark, sf001, "historial")
    audit = product_edits.audit_rows(read_table(spark, sf001, "write_requests"), read_table(spark, sf001, "productos")).checkpoint()
    got = product_edits.updated_history(historial, audit)
    want = Counter(map(tuple, historial.collect()))
    want.update((r["usuario_id"], r["accion"], r["producto_id"], r["detalles"], r["created_at"]) for r in audit.collect())
    assert audit.count() > 0 and Counter(map(tuple, got.collect())) == want
