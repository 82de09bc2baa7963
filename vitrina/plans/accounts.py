"""Staff accounts: listing support, sign-in resolution, login status, role
changes and e-mail verification, each applied to the whole request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators.ids import assign_ids, max_id, with_base
from vitrina.sources.requests import (is_json_object, json_present, json_text, param, parse_body,
                                      write_requests_for)
from vitrina.sources.tables import read_table

LOGIN_ENDPOINT = "auth/login.php"
ROLE_ENDPOINT = "api/usuarios/actualizar_rol.php"
SIGN_IN_ENDPOINT = "api/usuarios/google-login.php"
VERIFY_ENDPOINT = "auth/verificar.php"
ROLES = ["user", "admin"]


def first_account_by_address(usuarios: DataFrame) -> DataFrame:
    """Lowest-id account per lower-cased address."""
    return (usuarios.where(F.col("correo").isNotNull()).groupBy(F.lower("correo").alias("_addr"))
            .agg(F.min_by(F.struct("id", "nombre", "rol", "verificado"), "id").alias("acct")))


def login_status(write_requests: DataFrame, usuarios: DataFrame) -> DataFrame:
    reqs = write_requests_for(write_requests, "POST", LOGIN_ENDPOINT).withColumn("v", parse_body(F.col("body")))
    correo = F.when(is_json_object(F.col("v")), json_text(F.col("v"), "$.correo"))
    r = reqs.select("request_id", correo.alias("correo"))
    r = r.withColumn("_addr", F.when(F.coalesce(F.col("correo"), F.lit("")) != "", F.lower("correo")))
    j = r.join(first_account_by_address(usuarios), "_addr", "left")
    status = (F.when(F.col("_addr").isNull(), "missing").when(F.col("acct").isNull(), "unknown")
              .when(F.coalesce(F.col("acct.verificado"), F.lit(0)) == 0, "unverified").otherwise("verified"))
    return j.select("request_id", status.alias("status"), F.col("acct.id").alias("usuario_id"),
                    F.col("acct.nombre").alias("nombre"), F.col("acct.rol").alias("rol"))


def role_requests(write_requests: DataFrame) -> DataFrame:
    reqs = write_requests_for(write_requests, "POST", ROLE_ENDPOINT).withColumn("v", parse_body(F.col("body")))
    v = F.col("v")
    rol = json_text(v, "$.rol")
    ok = is_json_object(v) & json_present(v, "$.id_usuario") & json_present(v, "$.rol") & rol.isin(*ROLES)
    reason = (F.when(~is_json_object(v), "bad_body")
              .when(~(json_present(v, "$.id_usuario") & json_present(v, "$.rol")), "missing_field")
              .when(~F.coalesce(rol.isin(*ROLES), F.lit(False)), "invalid_role"))
    id_text = json_text(v, "$.id_usuario")
    uid = F.regexp_extract(id_text, r"^\s*([+-]?[0-9]+)", 1)
    return reqs.select("request_id", F.when(uid != "", uid).try_cast("bigint").alias("id_usuario"),
                       rol.alias("rol"), F.coalesce(ok, F.lit(False)).alias("accepted"), reason.alias("reason"))


def apply_roles(write_requests: DataFrame, usuarios: DataFrame) -> DataFrame:
    """Every account with its final role after the accepted requests, applied in order."""
    acc = role_requests(write_requests).where("accepted")
    last = acc.groupBy(F.col("id_usuario").alias("id")).agg(
        F.max_by("rol", "request_id").alias("_new_rol"), F.max("request_id").alias("last_request_id"))
    j = usuarios.join(last, "id", "left")
    final = F.coalesce(F.col("_new_rol"), F.col("rol"))
    return j.select("id", final.alias("rol"), "last_request_id",
                    (~F.col("rol").eqNullSafe(final)).alias("changed"))


def updated_accounts(usuarios: DataFrame, roles: DataFrame) -> DataFrame:
    """The whole ``usuarios`` table with the final roles that ``apply_roles`` gives."""
    final = roles.where("changed").select("id", F.col("rol").alias("_rol"))
    return usuarios.join(final, "id", "left").withColumn("rol", F.coalesce("_rol", "rol")).select(usuarios.columns)


def sign_ins(write_requests: DataFrame, usuarios: DataFrame) -> DataFrame:
    """Resolve each sign-in to an account, creating one per new address.

    Each address is settled once: a stored account wins; otherwise the
    address's first request creates the account and later ones return it.
    New ids follow the first request of each new address.
    """
    reqs = write_requests_for(write_requests, "POST", SIGN_IN_ENDPOINT).withColumn("v", parse_body(F.col("body")))
    v = F.col("v")
    r = reqs.where(is_json_object(v) & json_present(v, "$.nombre") & json_present(v, "$.correo")).select(
        "request_id", json_text(v, "$.nombre").alias("nombre"), json_text(v, "$.correo").alias("correo"))
    r = r.withColumn("_addr", F.lower("correo"))
    stored = first_account_by_address(usuarios).select("_addr", F.col("acct.id").alias("stored_id"))
    j = r.join(stored, "_addr", "left")
    new_addrs = (j.where(F.col("stored_id").isNull()).groupBy("_addr")
                 .agg(F.min("request_id").alias("first_request"),
                      F.min_by(F.struct("nombre", "correo"), "request_id").alias("who")))
    new_ids = assign_ids(with_base(new_addrs, max_id(usuarios)), [F.col("first_request")],
                         F.col("_max_id"), "new_id").select("_addr", "first_request", "new_id", "who")
    out = j.join(new_ids, "_addr", "left")
    created = F.col("stored_id").isNull() & (F.col("request_id") == F.col("first_request"))
    matched = F.when(~created, F.coalesce("stored_id", "new_id"))
    return out.select("request_id", matched.alias("matched_id"), created.alias("created"),
                      F.coalesce("stored_id", "new_id").alias("usuario_id"), "new_id", "who")


def new_accounts(sign_in_rows: DataFrame) -> DataFrame:
    """Accounts a sign-in batch appends: verified users."""
    return sign_in_rows.where("created").select(
        F.col("new_id").alias("id"), F.col("who.nombre").alias("nombre"), F.lit(None).cast("string").alias("apellido"),
        F.col("who.correo").alias("correo"), F.lit("user").alias("rol"), F.lit(None).cast("string").alias("username"),
        F.lit(1).alias("verificado"), F.lit(None).cast("string").alias("token_verificacion"))


def verifications(read_requests: DataFrame, usuarios: DataFrame) -> DataFrame:
    reqs = read_requests.where(F.col("endpoint") == VERIFY_ENDPOINT)
    r = reqs.select("request_id", param(F.col("query_string"), "token").alias("token"))
    holders = (usuarios.where(F.col("token_verificacion").isNotNull())
               .groupBy(F.lower("token_verificacion").alias("_tok")).agg(F.min("id").alias("usuario_id")))
    j = r.join(holders, F.lower(F.col("token")) == holders["_tok"], "left")
    return j.select("request_id", "usuario_id", F.col("usuario_id").isNotNull().alias("verified"))


def apply_verifications(usuarios: DataFrame, results: DataFrame) -> DataFrame:
    """``usuarios`` with verificado 1 for every verified account."""
    ids = results.where("verified").select(F.col("usuario_id").alias("id")).distinct() \
        .withColumn("_v", F.lit(True))
    j = usuarios.join(ids, "id", "left")
    return j.withColumn("verificado", F.when(F.col("_v"), F.lit(1)).otherwise(F.col("verificado"))).drop("_v")


def refreshed_accounts(usuarios: DataFrame, write_requests: DataFrame, read_requests: DataFrame) -> DataFrame:
    """The whole ``usuarios`` table after all sign-ins, role changes and verifications of the logs.

    A role change reaches an account that a sign-in added only if it came after that sign-in.
    """
    added = sign_ins(write_requests, usuarios).where("created").select("request_id", "new_id", "who", "created").checkpoint()
    since = added.select(F.col("new_id").alias("id"), F.col("request_id").alias("_since"))
    accounts = usuarios.unionByName(new_accounts(added)).join(since, "id", "left")
    changes = role_requests(write_requests).where("accepted").select(F.col("id_usuario").alias("id"), F.col("rol").alias("_rol"), "request_id")
    last = (changes.join(since, "id", "left").where(F.col("_since").isNull() | (F.col("request_id") > F.col("_since")))
            .groupBy("id").agg(F.max_by("_rol", "request_id").alias("_rol")))
    final = accounts.join(last, "id", "left").withColumn("rol", F.coalesce("_rol", "rol")).select(usuarios.columns)
    return apply_verifications(final, verifications(read_requests, usuarios))


# ---------------------------------------------------------------- jobs

def login_account_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each login attempt's address classed as missing, unknown, unverified or verified."""
    return login_status(read_table(spark, data_dir, "write_requests"), read_table(spark, data_dir, "usuarios"))


def staff_accounts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staff account after all logged sign-ins, role changes and verifications, without its token."""
    return refreshed_accounts(*[read_table(spark, data_dir, t) for t in ("usuarios", "write_requests", "read_requests")]).drop(
        "token_verificacion")


def user_role_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's role after the valid role-change requests."""
    return apply_roles(read_table(spark, data_dir, "write_requests"), read_table(spark, data_dir, "usuarios"))


def google_sign_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Third-party sign-ins resolved to accounts, new addresses creating verified users."""
    return sign_ins(read_table(spark, data_dir, "write_requests"), read_table(spark, data_dir, "usuarios")).select(
        "request_id", "matched_id", "created", "usuario_id")


def account_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail verification links applied: the account holding each token, if any."""
    return verifications(read_table(spark, data_dir, "read_requests"), read_table(spark, data_dir, "usuarios"))


# ---------------------------------------------------------------- DuckDB statements

ACCOUNT_VERIFICATION_SQL = (
    "WITH r AS (SELECT request_id, CASE WHEN regexp_matches(coalesce(query_string, ''), "
    "'^(?:.*&)?token(=[^&]*)?(?:&.*)?$') THEN url_decode(replace(regexp_replace(regexp_extract(query_string, "
    "'^(?:.*&)?token(=[^&]*)?(?:&.*)?$', 1), '^=', ''), '+', ' ')) END AS token FROM read_requests "
    "WHERE endpoint = 'auth/verificar.php'), "
    "h AS (SELECT lower(token_verificacion) AS tok, min(id) AS usuario_id FROM usuarios "
    "WHERE token_verificacion IS NOT NULL GROUP BY 1) "
    "SELECT r.request_id, h.usuario_id, h.usuario_id IS NOT NULL AS verified FROM r LEFT JOIN h ON h.tok = lower(r.token)"
)

_DUCK_FIRST_ACCOUNT = (
    "a AS (SELECT lower(correo) AS addr, id, nombre, rol, verificado FROM usuarios WHERE correo IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY lower(correo) ORDER BY id) = 1)"
)

LOGIN_ACCOUNT_STATUS_SQL = (
    "WITH r AS (SELECT DISTINCT ON (request_id) request_id, body FROM write_requests "
    "WHERE metodo = 'POST' AND endpoint = 'auth/login.php'), "
    "c AS (SELECT request_id, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' "
    "THEN json_extract_string(body, '$.correo') END AS correo FROM r), " + _DUCK_FIRST_ACCOUNT + " "
    "SELECT c.request_id, CASE WHEN coalesce(c.correo, '') = '' THEN 'missing' WHEN a.id IS NULL THEN 'unknown' "
    "WHEN coalesce(a.verificado, 0) = 0 THEN 'unverified' ELSE 'verified' END AS status, "
    "CASE WHEN coalesce(c.correo, '') <> '' THEN a.id END AS usuario_id, "
    "CASE WHEN coalesce(c.correo, '') <> '' THEN a.nombre END AS nombre, "
    "CASE WHEN coalesce(c.correo, '') <> '' THEN a.rol END AS rol "
    "FROM c LEFT JOIN a ON a.addr = lower(c.correo)"
)

USER_ROLE_UPDATE_SQL = (
    "WITH r AS (SELECT DISTINCT ON (request_id) request_id, body FROM write_requests "
    "WHERE metodo = 'POST' AND endpoint = 'api/usuarios/actualizar_rol.php'), "
    "ok AS (SELECT request_id, TRY_CAST(nullif(regexp_extract(json_extract_string(body, '$.id_usuario'), "
    "'^\\s*([+-]?[0-9]+)', 1), '') AS BIGINT) AS id_usuario, json_extract_string(body, '$.rol') AS rol FROM r "
    "WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_extract_string(body, '$.id_usuario') IS NOT NULL "
    "AND json_extract_string(body, '$.rol') IN ('user', 'admin')), "
    "last AS (SELECT id_usuario AS id, rol, request_id FROM ok "
    "QUALIFY row_number() OVER (PARTITION BY id_usuario ORDER BY request_id DESC) = 1) "
    "SELECT u.id, coalesce(l.rol, u.rol) AS rol, l.request_id AS last_request_id, "
    "coalesce(l.rol, u.rol) IS DISTINCT FROM u.rol AS changed FROM usuarios u LEFT JOIN last l ON l.id = u.id"
)

GOOGLE_SIGN_IN_SQL = (
    "WITH r AS (SELECT DISTINCT ON (request_id) request_id, body FROM write_requests "
    "WHERE metodo = 'POST' AND endpoint = 'api/usuarios/google-login.php'), "
    "s AS (SELECT request_id, lower(json_extract_string(body, '$.correo')) AS addr FROM r "
    "WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_extract_string(body, '$.nombre') IS NOT NULL "
    "AND json_extract_string(body, '$.correo') IS NOT NULL), " + _DUCK_FIRST_ACCOUNT + ", "
    "j AS (SELECT s.request_id, s.addr, a.id AS stored_id FROM s LEFT JOIN a ON a.addr = s.addr), "
    "n AS (SELECT addr, min(request_id) AS first_req FROM j WHERE stored_id IS NULL GROUP BY addr), "
    "ids AS (SELECT addr, first_req, (SELECT coalesce(max(id), 0) FROM usuarios) "
    "+ row_number() OVER (ORDER BY first_req) AS new_id FROM n) "
    "SELECT j.request_id, CASE WHEN j.stored_id IS NULL AND j.request_id = ids.first_req THEN NULL "
    "ELSE coalesce(j.stored_id, ids.new_id) END AS matched_id, "
    "(j.stored_id IS NULL AND j.request_id = ids.first_req) AS created, "
    "CAST(coalesce(j.stored_id, ids.new_id) AS BIGINT) AS usuario_id FROM j LEFT JOIN ids ON ids.addr = j.addr"
)
