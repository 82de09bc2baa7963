"""Where stock, sale lines and the movement ledger disagree, and what models earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.sources.tables import read_table

PROBLEMS = ["unit_missing", "sold_twice", "sold_without_line", "line_not_sold", "movement_missing", "movement_extra", "intake_missing"]


def disagreements(productos: DataFrame, venta_items: DataFrame, movimientos: DataFrame) -> DataFrame:
    """(producto_id, problema, n_lineas, n_movimientos): one row for each problem of a unit.

    Lines and sale movements are compared as multisets: counted by unit and
    sale first, so that a unit with many rows is summed before it is moved.
    """
    one = F.lit(1).cast("bigint")
    rows = venta_items.select("producto_id", "venta_id", one.alias("line"), (one * 0).alias("moved"), (one * 0).alias("sold"), (one * 0).alias("taken_in")).unionByName(
        movimientos.select("producto_id", "venta_id", (one * 0).alias("line"), one.alias("moved"), F.coalesce(F.col("tipo") == "venta", F.lit(False)).cast("bigint").alias("sold"),
                           F.coalesce(F.col("tipo") == "permuta_ingreso", F.lit(False)).cast("bigint").alias("taken_in")))
    per_sale = rows.where("producto_id is not null").groupBy("producto_id", "venta_id").agg(*[F.sum(c).alias(c) for c in ("line", "moved", "sold", "taken_in")])
    per_unit = per_sale.groupBy("producto_id").agg(
        F.sum("line").alias("n_lineas"), F.sum("moved").alias("n_movimientos"), F.sum("taken_in").alias("taken_in"),
        F.bool_or(F.col("sold") < F.col("line")).alias("fewer"), F.bool_or(F.col("sold") > F.col("line")).alias("more"))
    units = productos.select(F.col("id").alias("producto_id"), F.lit(True).alias("there"), "status_stock", "origen")
    u = per_unit.join(units, "producto_id", "full")
    u = u.withColumns({c: F.coalesce(c, F.lit(0)) for c in ("n_lineas", "n_movimientos", "taken_in")})
    there, sold = F.coalesce("there", F.lit(False)), F.coalesce(F.col("status_stock") == "vendido", F.lit(False))
    holds = [~there, F.col("n_lineas") > 1, sold & (F.col("n_lineas") == 0), there & ~sold & (F.col("n_lineas") > 0), F.col("fewer"), F.col("more"),
             (F.col("origen") == "permuta") & (F.col("taken_in") == 0)]
    found = F.filter(F.array(*[F.when(h, F.lit(p)) for h, p in zip(holds, PROBLEMS)]), lambda p: p.isNotNull())
    return u.select("producto_id", F.explode(found).alias("problema"), "n_lineas", "n_movimientos")


def model_margins(ventas: DataFrame, venta_items: DataFrame, productos: DataFrame) -> DataFrame:
    """(mes, modelo, unidades, ingresos, costo, margen, sin_datos); sums take lines whose price and cost are both known."""
    lines = venta_items.join(ventas.select(F.col("id").alias("venta_id"), "fecha_venta"), "venta_id").join(
        productos.select(F.col("id").alias("producto_id"), F.nullif(F.lower(F.trim("modelo")), F.lit("")).alias("modelo"), F.col("costo").alias("_cost")), "producto_id", "left")
    known = F.col("precio_unit").isNotNull() & F.col("_cost").isNotNull()

    def total(c: str):
        return F.coalesce(F.sum(F.when(known, F.col(c))), F.lit(0)).cast("decimal(28,2)")

    sums = lines.groupBy(F.trunc("fecha_venta", "month").alias("mes"), "modelo").agg(
        F.count(F.lit(1)).alias("unidades"), total("precio_unit").alias("ingresos"), total("_cost").alias("costo"), F.count_if(~known).alias("sin_datos"))
    return sums.select("mes", "modelo", "unidades", "ingresos", "costo", (F.col("ingresos") - F.col("costo")).cast("decimal(28,2)").alias("margen"), "sin_datos")


def stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unit whose stock status, sale lines and movements disagree, with each problem it has."""
    return disagreements(*[read_table(spark, data_dir, t) for t in ("productos", "venta_items", "inventario_movimientos")])


def monthly_model_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold, revenue, cost and margin of each phone model by month of sale."""
    return model_margins(*[read_table(spark, data_dir, t) for t in ("ventas", "venta_items", "productos")])


MONTHLY_MODEL_MARGIN_SQL = """
WITH l AS (SELECT date_trunc('month', v.fecha_venta)::DATE AS mes, nullif(lower(trim(p.modelo)), '') AS modelo, i.precio_unit AS price, p.costo AS cost,
                  i.precio_unit IS NOT NULL AND p.costo IS NOT NULL AS known
           FROM venta_items i JOIN ventas v ON v.id = i.venta_id LEFT JOIN productos p ON p.id = i.producto_id)
SELECT mes, modelo, count(*) AS unidades, coalesce(sum(price) FILTER (known), 0)::DECIMAL(28,2) AS ingresos,
       coalesce(sum(cost) FILTER (known), 0)::DECIMAL(28,2) AS costo,
       (coalesce(sum(price) FILTER (known), 0) - coalesce(sum(cost) FILTER (known), 0))::DECIMAL(28,2) AS margen,
       count(*) FILTER (NOT known) AS sin_datos
FROM l GROUP BY ALL"""
