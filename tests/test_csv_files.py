"""Headered CSV files: exact round trip of a store table, and malformed rows kept aside."""

from __future__ import annotations

from storelens.sources.csv_files import read_csv_table, write_csv_table


import pytest


@pytest.mark.parametrize("entity", ["customers", "products", "orders", "order_items"])
def test_round_trip_is_exact(spark, store_odd, tmp_path, entity):
    path = str(tmp_path / entity)
    write_csv_table(store_odd.table(entity), path)
    loaded = read_csv_table(spark, path, entity)
    assert loaded.malformed.count() == 0
    got = sorted(map(tuple, loaded.rows.collect()), key=str)
    assert got == sorted(map(tuple, store_odd.table(entity).collect()), key=str)


def test_malformed_rows_are_kept_aside(spark, tmp_path):
    # Made-up file content for the test, with CRLF line ends and a quoted name.
    text = (
        "product_id,product_name,category,unit_price,cost_price\r\n"
        '1,"Lamp, desk",Home,10.50,4.00\r\n'
        "2,Mug,Home,not-a-price,1.00\r\n"
        "3,Mug,Home\r\n"
        "4,Cup,Home,2.00,1.00\r\n"
    )
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "products.csv").write_bytes(text.encode())
    loaded = read_csv_table(spark, str(folder), "products")
    assert sorted(r.product_id for r in loaded.rows.collect()) == [1, 4]
    assert {r.product_name for r in loaded.rows.collect()} == {"Lamp, desk", "Cup"}
    assert loaded.malformed.count() == 2
