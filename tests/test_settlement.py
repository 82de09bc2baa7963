"""Records, balances and rates of sales, strict creations and account changes, against one-at-a-time models."""

import json
from decimal import Decimal

import pytest

from vitrina.plans import accounts
from vitrina.plans.sale_requests import payments
from vitrina.sources.schemas import USUARIOS

CENT = Decimal("0.01")


def test_accounts_after_the_log(spark):
    """Accounts, addresses and tokens are made up for this test."""
    stored = [(1, "Ana", None, "ana@example.org", "user", "ana", 0, "AbC"), (2, "Eva", "Paz", "eva@example.org", "admin", None, 0, "abc"), (3, "Leo", None, None, "user", None, 1, None)]
    role, sign_in = accounts.ROLE_ENDPOINT, accounts.SIGN_IN_ENDPOINT
    log = [(10, role, {"id_usuario": 4, "rol": "admin"}), (11, sign_in, {"nombre": "New", "correo": "New@example.org"}),
           (12, sign_in, {"nombre": "Again", "correo": "new@EXAMPLE.org"}), (13, sign_in, {"nombre": "Ana", "correo": "ANA@example.org"}),
           (14, sign_in, {"nombre": "Second", "correo": "second@example.org"}), (15, role, {"id_usuario": "5", "rol": "admin"}),
           (16, role, {"id_usuario": 2, "rol": "user"}), (17, role, {"id_usuario": 1, "rol": "owner"}), (18, sign_in, {"correo": "x@example.org"})]
    requests = spark.createDataFrame([(i, "POST", e, json.dumps(b)) for i, e, b in log + log[:2]], "request_id bigint, metodo string, endpoint string, body string")
    reads = spark.createDataFrame([(1, accounts.VERIFY_ENDPOINT, "token=ABC"), (2, accounts.VERIFY_ENDPOINT, "token=none")], "request_id bigint, endpoint string, query_string string")
    got = accounts.refreshed_accounts(spark.createDataFrame(stored, USUARIOS), requests, reads).collect()
    assert sorted(tuple(r) for r in got) == [
        (1, "Ana", None, "ana@example.org", "user", "ana", 1, "AbC"), (2, "Eva", "Paz", "eva@example.org", "user", None, 0, "abc"), stored[2],
        (4, "New", None, "New@example.org", "user", None, 1, None), (5, "Second", None, "second@example.org", "admin", None, 1, None)]
