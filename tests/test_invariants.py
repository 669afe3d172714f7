"""Relations that must hold between reports, and across input layouts."""

from __future__ import annotations
from storelens.sources.tables import apply_defaults


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_apply_defaults_fills_only_missing_columns(spark):
    lines = spark.createDataFrame([(1, 10, 7, None, 5.0, 5.0, 5.0)],
                                  "order_item_id long, order_id long, product_id long, discount_percent int, "
                                  "unit_price double, sale_price double, line_total double")
    row = apply_defaults(lines, "order_items").first()
    assert row.quantity == 1 and row.discount_percent is None
