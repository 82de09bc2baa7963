"""Disagreements between stock, lines and movements; all rows of the first test are made up for it."""

import pytest

from tests.oracle import assert_same
from vitrina.plans import reconciliation


def test_each_problem_is_found(spark):
    units = [(1, "vendido", "compra"), (2, "vendido", "compra"), (3, None, "compra"), (4, "vendido", "permuta"), (5, "vendido", "compra"),
             (6, "disponible", None), (7, "vendido", "permuta")]
    lines = [(1, 10), (1, 11), (3, 12), (4, 13), (5, None), (9, 14), (None, 15), (7, 16)]
    moves = [(1, 10, "venta"), (1, 11, "venta"), (3, 12, "venta"), (3, 12, "venta"), (4, 99, "venta"), (5, None, "venta"), (9, 14, "venta"),
             (7, 16, "venta"), (7, None, "permuta_ingreso"), (6, 1, None)]
    got = reconciliation.disagreements(
        spark.createDataFrame(units, "id bigint, status_stock string, origen string"),
        spark.createDataFrame(lines, "producto_id bigint, venta_id bigint"),
        spark.createDataFrame(moves, "producto_id bigint, venta_id bigint, tipo string")).collect()
    assert {tuple(r) for r in got} == {
        (1, "sold_twice", 2, 2), (2, "sold_without_line", 0, 0), (3, "line_not_sold", 1, 2), (3, "movement_extra", 1, 2),
        (4, "movement_missing", 1, 1), (4, "movement_extra", 1, 1), (4, "intake_missing", 1, 1), (9, "unit_missing", 1, 1)}
    assert len(got) == 8


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_model_margins(spark, data_root, folder):
    assert_same(reconciliation.monthly_model_margin(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", reconciliation.MONTHLY_MODEL_MARGIN_SQL)
