"""Outcomes of requests that depend on each other through units and IMEIs.

Every request is judged by the shop as it stands at its turn: a sale needs
its units available, a new or changed IMEI must be on no other unit, an edit
or deletion needs its unit.  So a request's outcome depends on the outcomes of
earlier requests, through the units and IMEIs that they share.

``replay`` finds all outcomes without going through the log one by one:

1. Assume an outcome for every request (at first: each valid one applies).
2. Under that assumption every unit has a timeline of writes and every IMEI
   one of units that take and leave it.  ``operators.timelines`` tells each
   request what came before its turn, and so whether it would apply.
3. Take these as the new assumption, until nothing changes.

An outcome rests on earlier turns alone, so each pass settles at least the
next request of every chain of conflicts, and only the true outcomes agree
with themselves.  Passes follow the longest such chain, not the log's length,
and no group of rows grows with the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.operators.ids import max_id
from vitrina.operators.timelines import SPAN, with_earlier

AVAILABLE, SOLD = "disponible", "vendido"


def creation_actions(created: DataFrame) -> DataFrame:
    """Creations as actions; ``created`` has request_id, static_reason, both IMEIs and status_stock."""
    return created.select("request_id", F.lit("create").alias("kind"), F.col("static_reason").isNull().alias("valid"),
                          F.array().cast("array<bigint>").alias("units"), F.lit(True).alias("adds"), F.struct("imei_1").alias("one"),
                          F.struct("imei_2").alias("two"), F.struct("status_stock").alias("status"))


def edit_actions(edits: DataFrame) -> DataFrame:
    """Edits as actions; a field that the edit leaves alone is null, one that it empties a struct of null."""
    def sent(key: str, blank_is_null: bool = True) -> Column:
        v = F.element_at("patch", F.lit(key))
        return F.when(F.map_contains_key("patch", key), F.struct(F.when(F.trim(v) != "", v) if blank_is_null else v))

    return edits.select("request_id", F.lit("edit").alias("kind"), F.lit(True).alias("valid"), F.array("producto_id").alias("units"),
                        F.lit(False).alias("adds"), sent("imei_1").alias("one"), sent("imei_2").alias("two"),
                        sent("status_stock", False).alias("status"))


def deletion_actions(deletes: DataFrame) -> DataFrame:
    nothing = F.lit(None).cast("struct<v:string>")
    return deletes.select("request_id", F.lit("delete").alias("kind"), F.lit(True).alias("valid"), F.array("producto_id").alias("units"),
                          F.lit(False).alias("adds"), nothing.alias("one"), nothing.alias("two"), nothing.alias("status"))


def log_actions(turns: DataFrame, parts: list[DataFrame]) -> DataFrame:
    """All actions with their turns, stored once."""
    value = "struct<v:string>"
    every = None
    for part in parts:
        part = part.select("request_id", "kind", "valid", "units", "adds", *[F.col(c).cast(value).alias(c) for c in ("one", "two", "status")])
        every = part if every is None else every.unionByName(part)
    return every.join(turns, "request_id").checkpoint()


def _imeis(one: Column, two: Column) -> Column:
    """The distinct IMEIs of a unit that must be its own: not blank, not '0'."""
    return F.array_distinct(F.filter(F.array(one, two), lambda v: F.coalesce(~F.trim(v).isin("", "0"), F.lit(False))))


def _taken(moves: DataFrame, probes: DataFrame, turns: int, span: int) -> DataFrame:
    """(turn, taken_1, taken_2): whether another unit holds the IMEI that a request wants in that slot."""
    rows = moves.select("imei", "turn", "change", F.lit(None).cast("int").alias("slot"), F.lit(0).alias("own")).unionByName(
        probes.select("imei", "turn", F.lit(0).cast("bigint").alias("change"), "slot", "own"))
    seen = with_earlier(rows, "imei", sums=["change"], turns=turns, span=span).where(F.col("slot").isNotNull())
    held = F.col("change_before") > F.col("own")
    return seen.groupBy("turn").agg(*[F.bool_or(held & (F.col("slot") == i)).alias(f"taken_{i}") for i in (1, 2)])


def replay(actions: DataFrame, productos: DataFrame, span: int = SPAN, last_id: int | None = None) -> DataFrame:
    """(turn, applied, missing, unavailable, taken_1, taken_2) of every action, as if applied one by one.

    Added units get the next ids above ``last_id``, by default the largest
    stored one, and later actions may name them.
    """
    numbers = actions.agg(F.max("turn").alias("turns"), F.max(F.array_max("units")).alias("unit")).first()
    top = max_id(productos).first()[0] if last_id is None else last_id
    turns, names_new = numbers["turns"] or 0, (numbers["unit"] or 0) > top
    asked = actions.select("turn", "kind", "one", "two", "status", F.explode("units").alias("unit"))

    stored = productos.select(F.col("id").alias("unit"), F.struct("imei_1").cast("struct<v:string>").alias("one"),
                              F.struct("imei_2").cast("struct<v:string>").alias("two"),
                              F.struct("status_stock").cast("struct<v:string>").alias("status"))
    start = stored.join(asked.select("unit").distinct(), "unit", "left_semi").select(
        "unit", F.lit(0).cast("bigint").alias("turn"), F.lit(True).alias("there"), "one", "two", "status").checkpoint()
    imeis = _imeis(F.col("one.v"), F.col("two.v"))
    wanted = actions.select(F.explode(imeis).alias("imei")).unionByName(start.select(F.explode(imeis).alias("imei"))).distinct()
    holders = (stored.select(F.explode(imeis).alias("imei")).join(wanted, "imei", "left_semi").groupBy("imei")
               .agg(F.count(F.lit(1)).alias("change")).select("imei", F.lit(0).cast("bigint").alias("turn"), "change").checkpoint())
    added = actions.where("adds").select("turn", F.explode(F.transform(imeis, lambda v: F.struct(
        v.alias("imei"), F.lit(1).cast("bigint").alias("change")))).alias("_m"))
    new_probes = actions.where("valid").where(F.col("kind").isin("sale", "create")).select(
        "turn", F.posexplode(F.array("one.v", "two.v")).alias("_i", "imei")).where(F.col("imei").isNotNull())
    new_probes = new_probes.where(~F.trim("imei").isin("", "0")).select("imei", "turn", (F.col("_i") + 1).alias("slot"), F.lit(0).alias("own"))

    assumed = actions.select("turn", F.col("valid").alias("applied"))
    while True:
        does = asked.join(assumed, "turn")

        def written(value: Column) -> Column:
            return F.when(F.col("applied"), value)

        writes = does.select(
            "unit", "turn", written(F.when(F.col("kind") == "delete", False)).alias("there"),
            *[written(F.when(F.col("kind") == "edit", F.col(c))).alias(c) for c in ("one", "two")],
            written(F.when(F.col("kind") == "sale", F.struct(F.lit(SOLD).alias("v"))).otherwise(F.col("status"))).alias("status"),
            "kind", "applied", *[F.col(c).alias(f"sent_{c}") for c in ("one", "two")])
        begun = start
        if names_new:
            births = with_earlier(actions.where("adds").join(assumed.where("applied"), "turn").select(
                "turn", F.lit(1).alias("n"), F.lit(0).alias("all"), "one", "two", "status"), "all", sums=["n"], turns=turns, span=span)
            begun = start.unionByName(births.select((F.col("n_before") + 1 + top).alias("unit"), "turn", F.lit(True).alias("there"),
                                                    "one", "two", "status"))
        state = with_earlier(writes.unionByName(begun, allowMissingColumns=True), "unit", lasts=["there", "one", "two", "status"],
                             turns=turns, span=span).where(F.col("kind").isNotNull())
        there = F.coalesce("there_before", F.lit(False))
        state = state.withColumn("there", there).withColumn("held", _imeis(F.col("one_before.v"), F.col("two_before.v")))
        wants = F.array(*[F.when(F.col(f"sent_{c}").isNotNull(), F.col(f"sent_{c}.v")).otherwise(F.col(f"{c}_before.v")) for c in ("one", "two")])
        changed = state.where(F.col("kind").isin("edit", "delete") & F.col("there")).select(
            "turn", "applied", "held", F.when(F.col("kind") == "edit", wants).otherwise(F.array().cast("array<string>")).alias("wants"))
        after = F.when(F.size("wants") > 0, _imeis(F.try_element_at("wants", F.lit(1)), F.try_element_at("wants", F.lit(2)))).otherwise(F.col("wants"))

        def moved(imeis: Column, change: int) -> Column:
            return F.transform(imeis, lambda v: F.struct(v.alias("imei"), F.lit(change).cast("bigint").alias("change")))

        moves = (holders
                 .unionByName(changed.where("applied").withColumn("after", after).select("turn", F.explode(F.concat(
                     moved(F.array_except("after", "held"), 1), moved(F.array_except("held", "after"), -1))).alias("_m")).select("turn", "_m.*"))
                 .unionByName(added.join(assumed.where("applied"), "turn").select("turn", "_m.*")))
        edit_probes = (changed.select("turn", "held", F.posexplode("wants").alias("_i", "imei")).where(~F.trim("imei").isin("", "0"))
                       .select("imei", "turn", (F.col("_i") + 1).alias("slot"), F.array_contains("held", F.col("imei")).cast("int").alias("own")))
        units = state.groupBy("turn").agg(
            F.bool_or(~F.col("there")).alias("missing"),
            F.bool_or(~F.coalesce(F.col("status_before.v") == AVAILABLE, F.lit(False))).alias("unavailable"))
        judged = actions.select("turn", "kind", "valid").join(units, "turn", "left").join(
            _taken(moves, new_probes.unionByName(edit_probes), turns, span), "turn", "left")
        flags = ["missing", "unavailable", "taken_1", "taken_2"]
        judged = judged.withColumns({c: F.coalesce(c, F.lit(False)) for c in flags})
        applies = F.col("valid") & ~F.col("missing") & ~(F.col("unavailable") & (F.col("kind") == "sale")) & ~F.col("taken_1") & ~F.col("taken_2")
        judged = judged.select("turn", applies.alias("applied"), *flags).join(
            assumed.select("turn", F.col("applied").alias("_assumed")), "turn").checkpoint()
        assumed = judged.select("turn", "applied")
        if not judged.where("applied <> _assumed").take(1):
            return judged.drop("_assumed")
