"""Sale requests from the write log: parsing, totals, payments, line
availability, buyer matching, buyer snapshots and trade-in checks.

A sale request is a POST to the sales endpoint whose JSON body carries
``accion = 'crear'``.  Replayed deliveries repeat a ``request_id`` and are
counted once.  Every job here judges requests against the stored tables
alone; ``plans.posting`` applies them in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.functions.money import payment_reference, payment_to_usd
from vitrina.functions.numbers import clamp_0_100, leading_int, leading_number
from vitrina.functions.text import falsy_text, trim_ws, trimmed_or_null
from vitrina.plans.catalog import unit_imeis
from vitrina.plans.duck import trim_sql
from vitrina.sources.requests import (is_json_object, json_member, json_nonempty_object, json_present, json_text,
                                      parse_body, write_requests_for)
from vitrina.sources.tables import read_table

SALE_ENDPOINT = "api/ventas/index.php"
MONEY = T.DecimalType(18, 2)
#: Amounts as sent.  Only results are rounded to cents.
EXACT = T.DecimalType(26, 10)


def _item_type(amount: T.DataType) -> T.ArrayType:
    return T.ArrayType(T.StructType([T.StructField("producto_id", T.LongType()), T.StructField("precio_unit", amount)]))


def sale_requests(write_requests: DataFrame) -> DataFrame:
    """Distinct sale requests with their parsed body ``v`` (VARIANT)."""
    reqs = write_requests_for(write_requests, "POST", SALE_ENDPOINT)
    return reqs.withColumn("v", parse_body(F.col("body")))


def _is_creation(v: Column) -> Column:
    return is_json_object(v) & F.coalesce(json_text(v, "$.accion") == "crear", F.lit(False))


def creations(write_requests: DataFrame) -> DataFrame:
    """Sale requests whose body is a JSON object with accion 'crear'."""
    return sale_requests(write_requests).where(_is_creation(F.col("v")))


def _money_member(v: Column, path: str) -> Column:
    """A money member read like a float cast: leading number, 0 when absent or null."""
    return leading_number(F.coalesce(json_text(v, path), F.lit("0")), EXACT.scale, EXACT.precision)


def _items(v: Column) -> Column:
    arr = F.coalesce(F.try_variant_get(v, "$.items", "array<variant>"), F.array().cast("array<variant>"))

    def item(e: Column) -> Column:
        pid_text = json_text(e, "$.producto_id")
        return F.struct(F.when(pid_text.isNotNull(), leading_int(pid_text)).alias("producto_id"),
                        _money_member(e, "$.precio_unit").alias("precio_unit"))

    return F.transform(arr, item).cast(_item_type(EXACT))


def typed_sales(write_requests: DataFrame) -> DataFrame:
    """One typed row per distinct sale request, with ok/reason for unreadable ones; amounts aren't rounded yet."""
    reqs = sale_requests(write_requests)
    v = F.col("v")
    ok = _is_creation(v)
    reason = F.when(~is_json_object(v), F.lit("bad_json")).when(~ok, F.lit("bad_action"))
    cid = leading_int(json_text(v, "$.cliente_id"))
    n_pagos = F.coalesce(F.size(F.try_variant_get(v, "$.pagos", "array<variant>")), F.lit(0))
    return reqs.select(
        "request_id", "request_ts", "usuario_id", ok.alias("ok"), reason.alias("reason"),
        F.when(ok, F.when(cid > 0, cid)).alias("cliente_id"),
        F.when(ok, _money_member(v, "$.descuento")).alias("descuento"),
        F.when(ok, _money_member(v, "$.impuestos")).alias("impuestos"),
        F.when(ok, _items(v)).alias("items"),
        F.when(ok, F.greatest(n_pagos, F.lit(0))).cast("int").alias("n_pagos"),
        F.when(ok, json_nonempty_object(json_member(v, "$.trade_in"))).alias("has_trade_in"),
    )


def request_totals(typed: DataFrame) -> DataFrame:
    """Subtotal, discount, tax and total of each readable request with items."""
    t = typed.where(F.col("ok") & (F.size("items") > 0))
    wide = T.DecimalType(36, EXACT.scale)
    subtotal = F.aggregate("items", F.lit(0).cast(wide), lambda acc, e: (acc + e["precio_unit"]).cast(wide))
    total = F.greatest(F.lit(0), F.col("subtotal") - F.col("descuento") + F.col("impuestos"))
    return (t.select("request_id", F.size("items").cast("int").alias("n_items"), subtotal.alias("subtotal"),
                     "descuento", "impuestos").withColumn("total", total)
            .select("request_id", "n_items", *[F.col(c).try_cast(MONEY).alias(c)
                                               for c in ("subtotal", "descuento", "impuestos", "total")]))


def payments(write_requests: DataFrame) -> DataFrame:
    """Positive payments of every sale creation, converted to USD with their reference text."""
    c = creations(write_requests)
    arr = F.try_variant_get(F.col("v"), "$.pagos", "array<variant>")
    exploded = c.select("request_id", F.posexplode_outer(arr).alias("i", "p")).where(F.col("p").isNotNull())
    p = F.col("p")
    tasa_given = json_present(p, "$.tasa")
    rows = exploded.select(
        "request_id", (F.col("i") + 1).cast("int").alias("pos"),
        F.coalesce(json_text(p, "$.metodo"), F.lit("efectivo")).alias("metodo"),
        F.coalesce(json_text(p, "$.moneda"), F.lit("USD")).alias("moneda"),
        _money_member(p, "$.monto").alias("monto"),
        F.when(tasa_given, leading_number(json_text(p, "$.tasa"), EXACT.scale, EXACT.precision)).alias("tasa"),
    ).where(F.col("monto") > 0)
    usd = payment_to_usd(F.col("moneda"), F.col("monto"), F.col("tasa"))
    return (rows.withColumn("monto_usd", usd)
            .withColumn("referencia", payment_reference(F.col("moneda"), F.col("monto"), F.col("tasa"),
                                                        F.col("monto_usd")))
            .select("request_id", "pos", "metodo", "moneda", "monto_usd", "referencia", "monto", "tasa"))


def line_availability(write_requests: DataFrame, productos: DataFrame) -> DataFrame:
    typed = typed_sales(write_requests).where("ok")
    lines = typed.select("request_id", F.posexplode("items").alias("i", "it")).select(
        "request_id", (F.col("i") + 1).cast("int").alias("pos"), F.col("it.producto_id").alias("producto_id"))
    units = productos.select(F.col("id").alias("producto_id"), F.lit(True).alias("_exists"), "status_stock")
    j = lines.join(units, "producto_id", "left")
    estado = (F.when(F.col("_exists").isNull() | (F.coalesce(F.col("producto_id"), F.lit(0)) <= 0), "missing")
              .when(F.coalesce(F.col("status_stock") == "disponible", F.lit(False)), "sellable")
              .otherwise("unavailable"))
    return j.select("request_id", "pos", "producto_id", estado.alias("estado_item"))


# ---------------------------------------------------------------- buyers

def buyer_fields(v: Column) -> dict[str, Column]:
    """Trimmed buyer fields of a request's ``cliente`` object ('' when absent)."""
    def f(name):
        return trim_ws(F.coalesce(json_text(v, f"$.cliente.{name}"), F.lit("")))

    return {"nombre": f("nombre"), "documento": f("documento"), "telefono": f("telefono"), "email": f("email"),
            "direccion": f("direccion")}


def has_buyer(v: Column) -> Column:
    return json_nonempty_object(json_member(v, "$.cliente"))


def buyers(write_requests: DataFrame) -> DataFrame:
    """(request_id, request_ts, nombre, documento, telefono, email, direccion) of creations naming a buyer."""
    c = creations(write_requests).where(has_buyer(F.col("v")))
    fields = buyer_fields(F.col("v"))
    return c.select("request_id", "request_ts", "usuario_id", *[col.alias(n) for n, col in fields.items()])


def snapshots(write_requests: DataFrame) -> DataFrame:
    c = creations(write_requests)
    fields = buyer_fields(F.col("v"))
    doc = F.to_json(F.struct(fields["nombre"].alias("nombre"), fields["documento"].alias("dni_cuit"),
                             fields["telefono"].alias("telefono"), fields["email"].alias("email"),
                             fields["direccion"].alias("direccion")))
    return c.select("request_id", F.when(has_buyer(F.col("v")), doc).alias("snapshot"))


MATCH_KEYS = [("documento", "dni_cuit"), ("email", "email"), ("telefono", "telefono")]


def customer_keys(clientes: DataFrame) -> dict[str, DataFrame]:
    """Lowest customer id per lower-cased key value, one lookup table per key."""
    out = {}
    for _, col in MATCH_KEYS:
        out[col] = (clientes.where(F.col(col).isNotNull()).groupBy(F.lower(F.col(col)).alias("_key"))
                    .agg(F.min("id").alias(f"_id_{col}")))
    return out


def match_buyers(buyer_rows: DataFrame, clientes: DataFrame) -> DataFrame:
    """(request_id, cliente_id, matched_on) by document, else email, else phone."""
    keys = customer_keys(clientes)
    j = buyer_rows
    for req_col, col in MATCH_KEYS:
        probe = F.when(F.col(req_col) != "", F.lower(F.col(req_col)))
        j = j.withColumn(f"_k_{col}", probe).join(keys[col], F.col(f"_k_{col}") == keys[col]["_key"], "left") \
            .drop("_key")
    cid = F.coalesce(*[F.col(f"_id_{c}") for _, c in MATCH_KEYS])
    on = F.when(F.col("_id_dni_cuit").isNotNull(), "dni_cuit").when(F.col("_id_email").isNotNull(), "email") \
        .when(F.col("_id_telefono").isNotNull(), "telefono")
    return j.select("request_id", cid.alias("cliente_id"), on.alias("matched_on"))


# ---------------------------------------------------------------- trade-ins

def trade_ins(write_requests: DataFrame) -> DataFrame:
    """The unit each creation's trade-in would add, before any stock check."""
    c = creations(write_requests).where(json_nonempty_object(json_member(F.col("v"), "$.trade_in")))
    t = json_member(F.col("v"), "$.trade_in")

    def text(name):
        return json_text(t, f"$.{name}")

    def imei(name):
        s = trim_ws(text(name))
        return F.when(~falsy_text(s), s)

    alm = F.when(json_present(t, "$.almacenamiento_gb"), leading_int(text("almacenamiento_gb")))
    bat_text = text("bateria_salud")
    bat = F.when(bat_text.isNotNull() & (bat_text != ""), clamp_0_100(leading_int(bat_text)))
    condicion = text("condicion")
    valor = _money_member(t, "$.valor_toma")
    cols = {
        "modelo": trimmed_or_null(text("modelo")),
        "almacenamiento_gb": F.when(alm != 0, alm).try_cast("int"),
        "color": trimmed_or_null(text("color")),
        "estado": F.when(F.coalesce(condicion, F.lit("")) != "", condicion).otherwise(F.lit("usado")),
        "bateria_salud": bat.try_cast("int"),
        "costo": valor.try_cast(MONEY),
        "imei_1": imei("imei_1"),
        "imei_2": imei("imei_2"),
        "notas": trimmed_or_null(text("notas")),
    }
    out = c.select("request_id", "request_ts", "usuario_id", *[col.alias(n) for n, col in cols.items()],
                   (valor > 0).alias("_valued"))
    qualifies = F.col("modelo").isNotNull() | F.col("_valued") | F.col("imei_1").isNotNull() \
        | F.col("imei_2").isNotNull()
    return out.withColumn("qualifies", qualifies).drop("_valued")


def trade_in_checks(write_requests: DataFrame, productos: DataFrame) -> DataFrame:
    t = trade_ins(write_requests)
    stored = unit_imeis(productos).select("imei").distinct().withColumn("_hit", F.lit(True))
    probes = (t.select("request_id", F.explode(F.array("imei_1", "imei_2")).alias("imei"))
              .where(F.col("imei").isNotNull()).join(stored, "imei")
              .groupBy("request_id").agg(F.lit(True).alias("imei_conflict")))
    return (t.join(probes, "request_id", "left")
            .select("request_id", "qualifies", "modelo", "almacenamiento_gb", "color", "estado", "bateria_salud",
                    "costo", "imei_1", "imei_2", "notas",
                    F.coalesce("imei_conflict", F.lit(False)).alias("imei_conflict")))


# ---------------------------------------------------------------- jobs

def sale_request_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sale requests, one per distinct request, unreadable ones flagged."""
    typed = typed_sales(read_table(spark, data_dir, "write_requests"))
    items = F.transform("items", lambda e: F.struct(e["producto_id"].alias("producto_id"),
                                                    e["precio_unit"].try_cast(MONEY).alias("precio_unit")))
    return typed.withColumns({"descuento": F.col("descuento").try_cast(MONEY), "items": items.cast(_item_type(MONEY)),
                              "impuestos": F.col("impuestos").try_cast(MONEY)})


def sale_request_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtotal and total of each sale request from its own items, discount and tax."""
    return request_totals(typed_sales(read_table(spark, data_dir, "write_requests")))


def sale_request_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every positive payment of the sale requests in USD, with its stored reference text."""
    return payments(read_table(spark, data_dir, "write_requests")).drop("monto", "tasa")


def sale_request_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each requested sale line classed as missing, unavailable or sellable."""
    return line_availability(read_table(spark, data_dir, "write_requests"), read_table(spark, data_dir, "productos"))


def sale_request_customer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored customer each buyer matches by document, else email, else phone."""
    return match_buyers(buyers(read_table(spark, data_dir, "write_requests")), read_table(spark, data_dir, "clientes"))


def buyer_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The buyer JSON a posted sale would store, per sale request."""
    return snapshots(read_table(spark, data_dir, "write_requests"))


def trade_in_intake_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unit each trade-in would add and whether its IMEI is already stored."""
    return trade_in_checks(read_table(spark, data_dir, "write_requests"), read_table(spark, data_dir, "productos"))


# ---------------------------------------------------------------- DuckDB statements

def _duck_money(text: str, kind: str = "DECIMAL(18,2)") -> str:
    """DuckDB text of a money value read like a float cast: leading number, 0 when none, half up to cents."""
    num = f"nullif(regexp_extract({text}, '^\\s*([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?)', 1), '')"
    return f"CAST(coalesce(TRY_CAST({num} AS DECIMAL(38,10)), 0) AS {kind})"


def _member(doc: str, path: str) -> str:
    return f"coalesce(json_extract_string({doc}, '{path}'), '0')"


SALE_REQUEST_TOTALS_SQL = (
    "WITH r AS (SELECT DISTINCT ON (request_id) request_id, body FROM write_requests "
    "WHERE metodo = 'POST' AND endpoint = 'api/ventas/index.php'), "
    "c AS (SELECT request_id, body FROM r WHERE json_valid(body) AND json_type(body) = 'OBJECT' "
    "AND json_extract_string(body, '$.accion') = 'crear' AND json_type(body, '$.items') = 'ARRAY' "
    "AND json_array_length(body, '$.items') > 0), "
    "it AS (SELECT request_id, unnest(json_extract(body, '$.items[*]')) AS item FROM c), "
    "s AS (SELECT request_id, CAST(count(*) AS INTEGER) AS n_items, "
    f"sum({_duck_money(_member('item', '$.precio_unit'), 'DECIMAL(26,10)')}) AS subtotal FROM it GROUP BY request_id), "
    "a AS (SELECT s.*, "
    f"{_duck_money(_member('c.body', '$.descuento'), 'DECIMAL(26,10)')} AS descuento, "
    f"{_duck_money(_member('c.body', '$.impuestos'), 'DECIMAL(26,10)')} AS impuestos FROM s JOIN c USING (request_id)) "
    "SELECT request_id, n_items, CAST(subtotal AS DECIMAL(18,2)) AS subtotal, CAST(descuento AS DECIMAL(18,2)) AS descuento, "
    "CAST(impuestos AS DECIMAL(18,2)) AS impuestos, "
    "CAST(greatest(0, a.subtotal - a.descuento + a.impuestos) AS DECIMAL(18,2)) AS total FROM a"
)

SALE_REQUEST_AVAILABILITY_SQL = (
    "WITH r AS (SELECT DISTINCT ON (request_id) request_id, body FROM write_requests "
    "WHERE metodo = 'POST' AND endpoint = 'api/ventas/index.php'), "
    "c AS (SELECT request_id, CASE WHEN json_type(body, '$.items') = 'ARRAY' THEN json_extract(body, '$.items[*]') "
    "ELSE [] END AS items FROM r WHERE json_valid(body) AND json_type(body) = 'OBJECT' "
    "AND json_extract_string(body, '$.accion') = 'crear'), "
    "l AS (SELECT request_id, unnest(items) AS item, generate_subscripts(items, 1) AS pos FROM c), "
    "p AS (SELECT request_id, CAST(pos AS INTEGER) AS pos, CASE WHEN json_extract_string(item, '$.producto_id') "
    "IS NOT NULL THEN coalesce(TRY_CAST(nullif(regexp_extract(json_extract_string(item, '$.producto_id'), "
    "'^\\s*([+-]?[0-9]+)', 1), '') AS BIGINT), 0) END AS producto_id FROM l) "
    "SELECT p.request_id, p.pos, p.producto_id, CASE WHEN u.id IS NULL OR coalesce(p.producto_id, 0) <= 0 "
    "THEN 'missing' WHEN u.status_stock = 'disponible' THEN 'sellable' ELSE 'unavailable' END AS estado_item "
    "FROM p LEFT JOIN productos u ON u.id = p.producto_id"
)


def _customer_match_sql() -> str:
    def field(name):
        member = "json_extract_string(body, '$.cliente." + name + "')"
        return f"nullif({trim_sql(member)}, '')"

    keys = "".join(
        f", k_{col} AS (SELECT lower({col}) AS k, min(id) AS id FROM clientes WHERE {col} IS NOT NULL GROUP BY 1)"
        for col in ("dni_cuit", "email", "telefono"))
    return (
        "WITH r AS (SELECT DISTINCT ON (request_id) request_id, body FROM write_requests "
        "WHERE metodo = 'POST' AND endpoint = 'api/ventas/index.php'), "
        "b AS (SELECT request_id, " + field("documento") + " AS doc, " + field("email") + " AS email, "
        + field("telefono") + " AS tel FROM r WHERE json_valid(body) AND json_type(body) = 'OBJECT' "
        "AND json_extract_string(body, '$.accion') = 'crear' AND json_type(body, '$.cliente') = 'OBJECT' "
        "AND json_extract(body, '$.cliente') <> '{}'::JSON)" + keys + " "
        "SELECT b.request_id, coalesce(d.id, e.id, t.id) AS cliente_id, CASE WHEN d.id IS NOT NULL THEN 'dni_cuit' "
        "WHEN e.id IS NOT NULL THEN 'email' WHEN t.id IS NOT NULL THEN 'telefono' END AS matched_on FROM b "
        "LEFT JOIN k_dni_cuit d ON d.k = lower(b.doc) LEFT JOIN k_email e ON e.k = lower(b.email) "
        "LEFT JOIN k_telefono t ON t.k = lower(b.tel)")


SALE_REQUEST_CUSTOMER_MATCH_SQL = _customer_match_sql()


def _trade_in_sql() -> str:
    def text(name):
        return "json_extract_string(body, '$.trade_in." + name + "')"

    def trimmed(name):
        return f"nullif({trim_sql(text(name))}, '')"

    def imei(name):
        return f"CASE WHEN coalesce({trim_sql(text(name))}, '') NOT IN ('', '0') THEN {trim_sql(text(name))} END"

    def lead(t):
        return f"coalesce(TRY_CAST(nullif(regexp_extract({t}, '^\\s*([+-]?[0-9]+)', 1), '') AS BIGINT), 0)"

    alm = f"CASE WHEN {text('almacenamiento_gb')} IS NOT NULL THEN {lead(text('almacenamiento_gb'))} END"
    bat = (f"CASE WHEN {text('bateria_salud')} IS NOT NULL AND {text('bateria_salud')} <> '' "
           f"THEN greatest(0, least(100, {lead(text('bateria_salud'))})) END")
    return (
        "WITH r AS (SELECT DISTINCT ON (request_id) request_id, body FROM write_requests "
        "WHERE metodo = 'POST' AND endpoint = 'api/ventas/index.php'), "
        "t AS (SELECT request_id, " + trimmed("modelo") + " AS modelo, CAST(nullif(" + alm + ", 0) AS INTEGER) "
        "AS almacenamiento_gb, " + trimmed("color") + " AS color, CASE WHEN coalesce(" + text("condicion")
        + ", '') <> '' THEN " + text("condicion") + " ELSE 'usado' END AS estado, CAST(" + bat
        + " AS INTEGER) AS bateria_salud, " + _duck_money(_member("body", "$.trade_in.valor_toma")) + " AS costo, "
        + imei("imei_1") + " AS imei_1, " + imei("imei_2") + " AS imei_2, " + trimmed("notas") + " AS notas "
        "FROM r WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_extract_string(body, '$.accion') = "
        "'crear' AND json_type(body, '$.trade_in') = 'OBJECT' AND json_extract(body, '$.trade_in') <> '{}'::JSON), "
        "s AS (SELECT DISTINCT imei FROM (SELECT imei_1 AS imei FROM productos UNION ALL SELECT imei_2 FROM productos) "
        "WHERE imei IS NOT NULL AND imei <> '') "
        "SELECT request_id, (modelo IS NOT NULL OR costo > 0 OR imei_1 IS NOT NULL OR imei_2 IS NOT NULL) AS qualifies, "
        "modelo, almacenamiento_gb, color, estado, bateria_salud, costo, imei_1, imei_2, notas, "
        "(imei_1 IN (SELECT imei FROM s) OR imei_2 IN (SELECT imei FROM s)) IS TRUE AS imei_conflict FROM t")


TRADE_IN_INTAKE_CHECK_SQL = _trade_in_sql()
