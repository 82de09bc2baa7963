"""Persons behind the customer records, and what they spent.

A person may have been entered several times.  Records that share a document
number, an e-mail address or a phone are one person, directly or through
other records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators.components import connected_components
from vitrina.operators.running import sum_before
from vitrina.sources.tables import read_table

#: What identifies a person.
IDENTIFYING = ["dni_cuit", "email", "telefono"]


def identifying_value(c: Column) -> Column:
    """``c`` as it is compared: trimmed, in lower case; NULL for blank values and placeholders of zeros."""
    value = F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    return F.when(~value.rlike("^0*$"), value)


def persons(clientes: DataFrame) -> DataFrame:
    """(id, persona_id): each customer record with the lowest id among its person's records."""
    values = clientes.select("id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("kind"), identifying_value(F.col(c)).alias("value")) for c in IDENTIFYING])).alias("v")).select(
        "id", "v.*").where(F.col("value").isNotNull())
    # Every record is tied to the first one with its value: one link a record, however many share the value.
    first = values.groupBy("kind", "value").agg(F.min("id").alias("first"))
    links = values.join(first, ["kind", "value"]).where("id != first")
    found = connected_components(links, "id", "first")
    return clientes.select("id").join(found.withColumnRenamed("vertex", "id"), "id", "left").select(
        "id", F.coalesce("component", "id").alias("persona_id"))


def spending(clientes: DataFrame, ventas: DataFrame) -> DataFrame:
    """One row per person with their records, sales, total spent, last purchase and rank; equal totals share a rank."""
    sales = ventas.groupBy(F.col("cliente_id").alias("id")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("total").alias("spent"), F.max("fecha_venta").alias("last"))
    each = persons(clientes).join(sales, "id", "left").groupBy("persona_id").agg(
        F.count(F.lit(1)).alias("n_registros"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_ventas"),
        F.coalesce(F.sum("spent"), F.lit(0)).cast("decimal(28,2)").alias("total"), F.max("last").alias("ultima_compra")).checkpoint()
    per_total = each.groupBy("total").agg(F.count(F.lit(1)).alias("n"))
    places = sum_before(per_total, [F.col("total").desc()], "n", "higher").select("total", (F.col("higher") + 1).alias("puesto"))
    return each.join(places, "total").select("persona_id", "n_registros", "n_ventas", "total", "ultima_compra", "puesto")


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shop's buyers ranked by what they spent, each person counted once."""
    return spending(read_table(spark, data_dir, "clientes"), read_table(spark, data_dir, "ventas"))
