import pytest

from vitrina.plans import accounts, lookups
from tests.oracle import assert_same

CASES = [
    ("product_lookup_requests", lookups.product_lookup_requests, lookups.PRODUCT_LOOKUP_REQUESTS_SQL),
    ("sale_lookup_requests", lookups.sale_lookup_requests, lookups.SALE_LOOKUP_REQUESTS_SQL),
    ("account_verification", accounts.account_verification, accounts.ACCOUNT_VERIFICATION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_lookups_match_duckdb(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,job,sql", [
    ("login_account_status", accounts.login_account_status, accounts.LOGIN_ACCOUNT_STATUS_SQL),
    ("user_role_update", accounts.user_role_update, accounts.USER_ROLE_UPDATE_SQL),
], ids=["login_account_status", "user_role_update"])
def test_accounts_match_duckdb(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_sign_in_matches_duckdb(spark, sf001):
    assert_same(accounts.google_sign_in(spark, sf001), sf001, accounts.GOOGLE_SIGN_IN_SQL)


def test_sale_totals_match_duckdb(spark, sf001):
    from vitrina.plans import sale_requests
    assert_same(sale_requests.sale_request_totals(spark, sf001), sf001, sale_requests.SALE_REQUEST_TOTALS_SQL)


def test_availability_matches_duckdb(spark, sf001):
    from vitrina.plans import sale_requests
    assert_same(sale_requests.sale_request_availability(spark, sf001), sf001,
                sale_requests.SALE_REQUEST_AVAILABILITY_SQL)


def test_customer_match_matches_duckdb(spark, sf001):
    from vitrina.plans import sale_requests
    assert_same(sale_requests.sale_request_customer_match(spark, sf001), sf001,
                sale_requests.SALE_REQUEST_CUSTOMER_MATCH_SQL)


def test_trade_in_check_matches_duckdb(spark, sf001):
    from vitrina.plans import sale_requests
    assert_same(sale_requests.trade_in_intake_check(spark, sf001), sf001, sale_requests.TRADE_IN_INTAKE_CHECK_SQL)
