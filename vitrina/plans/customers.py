"""Buyer data of all sale requests applied to the customer table in order.

Each request matches a customer by document, else e-mail, else phone (the
lowest id holding the value, ignoring case); a match takes the request's
non-blank name, phone, e-mail and address (the document never changes),
otherwise a new customer is inserted.  Matching depends on earlier
requests, because they insert customers and move e-mails and phones.

``buyer_customers`` finds all matches from timelines of who held a value when
(``operators.holders``).  A phone or a customer that a large share of requests
share is cut by turns, so no group grows with the log.  The final customers
are then a grouped "last value given per customer and field".
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators.holders import SPAN, lowest_holders
from vitrina.operators.ids import assign_ids, max_id, with_base
from vitrina.operators.timelines import with_earlier
from vitrina.plans.sale_requests import buyers
from vitrina.sources.tables import read_table

FIELDS = ["nombre", "dni_cuit", "telefono", "email", "direccion"]
#: Added customers are numbered above every stored id by the turn that added them.
NEW = 1 << 62


def _request_rows(buyer_rows: DataFrame) -> DataFrame:
    def blank_null(c):
        return F.when(F.col(c) != "", F.col(c))

    turn = F.col("turn") if "turn" in buyer_rows.columns else F.col("request_id")
    return buyer_rows.select(
        "request_id", "request_ts", turn.alias("turn"), *[blank_null(c).alias(c) for c in ("nombre", "documento", "telefono", "email", "direccion")])


def _keys(documento: str, email: str, telefono: str) -> Column:
    """The values that a buyer or customer can be found by, each marked with its kind, in the order of matching."""
    return F.array(*[F.concat(F.lit(k), F.lower(F.col(c))) for k, c in (("d", documento), ("e", email), ("t", telefono))])


def _without_zeros(booked: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with the ``columns`` of a request that adds a customer emptied where they are '0'."""
    adds = F.col("who") == F.col("turn") + NEW
    return booked.withColumns({c: F.when(~adds | (F.col(c) != "0"), F.col(c)) for c in columns})


def buyer_customers(reqs: DataFrame, clientes: DataFrame, span: int = SPAN, zero_is_blank: bool = False) -> DataFrame:
    """(turn, who) of every request: a stored customer's id, or ``NEW`` plus the turn of the request that added them.

    Assumes a customer for each request, follows from it who held which
    e-mail and phone when, looks every request up again, and repeats until
    nothing changes.  A request depends on earlier turns alone, so only the
    true answer agrees with itself.
    """
    turns = reqs.agg(F.max("turn")).first()[0] or 0
    probes = reqs.select("turn", F.explode(_keys("documento", "email", "telefono")).alias("key")).where("key is not null")
    stored = (clientes.select(F.col("id").alias("who"), F.explode(_keys("dni_cuit", "email", "telefono")).alias("key"))
              .join(probes.select("key").distinct(), "key", "left_semi").checkpoint())
    # A key is held by those who store it or write it in a request, so this many rows at most are worked off for it.
    crowded = [r[0] for r in probes.select("key").unionByName(stored.select("key")).groupBy("key").count().where(F.col("count") > span).collect()]
    mine = reqs.select("turn", *[F.col(c).alias(f"_{c}") for c in ("documento", "email", "telefono")])
    values = ["email", "telefono"]

    def ids(rows: DataFrame) -> DataFrame:
        """Documents first, then e-mails, then phones; without any, the request adds a customer."""
        best = rows.groupBy("turn").agg(F.min_by("who", F.substring("key", 1, 1)).alias("who"))
        return reqs.select("turn").join(best, "turn", "left").withColumn("who", F.coalesce("who", F.lit(NEW) + F.col("turn")))

    assumed = ids(probes.join(stored.groupBy("key").agg(F.min("who").alias("who")), "key")).checkpoint()
    while True:
        matched = assumed.where(F.col("who") < NEW).select("who").distinct()
        unchanged = stored.join(matched, "who", "left_anti").unionByName(stored.where(F.col("key").startswith("d"))).groupBy("key").agg(
            F.min("who").alias("who")).select("key", "who", F.lit(0).cast("bigint").alias("since"), F.lit(None).cast("bigint").alias("until"))
        known = mine.join(assumed, "turn")
        if zero_is_blank:
            known = _without_zeros(known, ["_documento", "_email", "_telefono"])
        added = known.where(F.col("who") == F.col("turn") + NEW).where("_documento is not null").select(
            F.concat(F.lit("d"), F.lower("_documento")).alias("key"), "who", F.col("turn").alias("since"), F.lit(None).cast("bigint").alias("until"))

        def written(value: str, kind: str) -> Column:
            return F.when(F.col(value).isNotNull(), F.struct(F.concat(F.lit(kind), F.lower(value)).alias("key"), F.col("turn").alias("since")))

        start = clientes.join(matched, clientes["id"] == matched["who"]).select("who", F.lit(0).cast("bigint").alias("turn"), *values)
        writes = start.unionByName(known.select("who", "turn", *[F.col(f"_{c}").alias(c) for c in values])).select(
            "who", "turn", *[written(c, c[0]).alias(c) for c in values])
        ended = with_earlier(writes, "who", lasts=values, turns=turns, span=span)
        lasting = writes.groupBy("who").agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("turn"))).alias(c) for c in values])
        forever = F.lit(None).cast("bigint")
        past = F.array(*[F.when(F.col(c).isNotNull(), F.struct(f"{c}_before.key", f"{c}_before.since", F.col("turn").alias("until"))) for c in values])
        present = F.array(*[F.struct(f"{c}.key", f"{c}.since", forever.alias("until")) for c in values])
        holds = unchanged.unionByName(added)
        for rows in (ended.select("who", F.explode(past).alias("hold")), lasting.select("who", F.explode(present).alias("hold"))):
            holds = holds.unionByName(rows.where("hold.key is not null").select("hold.key", "who", "hold.since", "hold.until"))
        found = ids(lowest_holders(holds, probes, turns, span, crowded)).join(assumed.select("turn", F.col("who").alias("_assumed")), "turn").checkpoint()
        assumed = found.select("turn", "who")
        if not found.where("who <> _assumed").take(1):
            return assumed


class BoughtBy(NamedTuple):
    """``customers``: each matched or added customer as all requests leave them.  ``requests``: request_id, buyer_id, added_by."""

    customers: DataFrame
    requests: DataFrame


def apply_buyer_rows(buyer_rows: DataFrame, clientes: DataFrame, span: int = SPAN, zero_is_blank: bool = False) -> BoughtBy:
    """Match, update and add customers for buyers in order (by ``turn`` where there is one, else by request_id).

    The customers have id, origin_request_id (the adding request, null for
    stored ones), the fields, n_requests and created_at (of added ones).
    With ``zero_is_blank`` an added customer has no field that is just '0'.
    """
    reqs = _request_rows(buyer_rows).checkpoint()
    booked = reqs.join(buyer_customers(reqs, clientes, span, zero_is_blank), "turn")
    fields = ["nombre", "telefono", "email", "direccion"]
    if zero_is_blank:
        booked = _without_zeros(booked, ["documento", *fields])
    merged = booked.groupBy("who").agg(
        F.count(F.lit(1)).alias("n_requests"), F.min_by(F.struct("turn", "request_id", "documento", "request_ts"), "turn").alias("first"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("turn"))).alias(c) for c in fields]).checkpoint()
    new = assign_ids(with_base(merged.where(F.col("who") >= NEW), max_id(clientes)), [F.col("who")], F.col("_max_id"), "id").select(
        "who", "id", F.col("first.request_id").alias("origin_request_id"), F.col("first.documento").alias("dni_cuit"), *fields,
        "n_requests", F.col("first.request_ts").alias("created_at")).checkpoint()
    old = merged.where(F.col("who") < NEW).join(clientes.select(F.col("id").alias("who"), "dni_cuit", *[F.col(c).alias(f"_{c}") for c in fields]), "who")
    old = old.select(F.col("who").alias("id"), "dni_cuit", *[F.coalesce(c, f"_{c}").alias(c) for c in fields], "n_requests")
    added_by = booked.join(new.select("who", "id", F.col("origin_request_id").alias("added_by")), "who", "left")
    order = ["id", "origin_request_id", *FIELDS, "n_requests", "created_at"]
    return BoughtBy(new.select(order).unionByName(old, allowMissingColumns=True).checkpoint(),
                    added_by.select("request_id", F.coalesce("id", "who").alias("buyer_id"), "added_by").checkpoint())


def whole_table(bought: BoughtBy, clientes: DataFrame) -> DataFrame:
    """Every customer, matched or not, with the columns of ``BoughtBy.customers``; n_requests is 0 where none matched."""
    untouched = clientes.join(bought.customers.select("id"), "id", "left_anti").select(
        "id", F.lit(None).cast("long").alias("origin_request_id"), *FIELDS, F.lit(0).cast("bigint").alias("n_requests"))
    return untouched.unionByName(bought.customers.drop("created_at"))


def upsert_customers(buyer_rows: DataFrame, clientes: DataFrame) -> DataFrame:
    """(id, origin_request_id, nombre, dni_cuit, telefono, email, direccion) of every resulting customer."""
    return whole_table(apply_buyer_rows(buyer_rows, clientes), clientes).drop("n_requests")


def changed_customer_rows(changed: DataFrame, clientes: DataFrame) -> DataFrame:
    """``changed`` as rows of the customer table; columns that requests do not touch stay as stored."""
    others = [c for c in clientes.columns if c not in FIELDS]
    edited = changed.where(F.col("origin_request_id").isNull()).select("id", *FIELDS).join(clientes.select(*others), "id")
    added = changed.where(F.col("origin_request_id").isNotNull()).select("id", *FIELDS, "created_at")
    return edited.unionByName(added, allowMissingColumns=True).select(*clientes.columns)


def updated_customer_table(changed: DataFrame, clientes: DataFrame) -> DataFrame:
    """The whole customer table after ``apply_buyer_rows``, given its customers."""
    return clientes.join(changed.select("id"), "id", "left_anti").select(*clientes.columns).unionByName(
        changed_customer_rows(changed, clientes))


def customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer table after applying every sale request's buyer data in order."""
    return upsert_customers(buyers(read_table(spark, data_dir, "write_requests")),
                            read_table(spark, data_dir, "clientes"))
