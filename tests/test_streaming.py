"""Streaming jobs: results equal the batch answer, also across a stop and restart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import sf_dir
from storelens.functions import is_live
from storelens.sources.tables import read_table
from storelens.streaming import daily_revenue, drops_stream


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_daily_revenue_survives_restart(spark, tmp_path):
    orders = read_table(spark, sf_dir("sf0.01"), "orders")
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    # Land the orders in three parts, newest keys first, so old days keep changing.
    parts = [orders.where(F.col("order_id") % 3 == k) for k in (2, 1, 0)]
    _land(parts[0], landing, "part0")
    daily_revenue.start_daily_revenue_stream(spark, f"{landing}/*", out, ckpt).awaitTermination()
    _land(parts[1], landing, "part1")
    _land(parts[2], landing, "part2")
    daily_revenue.start_daily_revenue_stream(spark, f"{landing}/*", out, ckpt).awaitTermination()
    got = {tuple(r) for r in daily_revenue.current_daily_revenue(spark, out).collect()}
    want = {
        tuple(r)
        for r in orders.where(is_live("status") & F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(F.count(F.lit(1)), F.sum("total_amount").cast("decimal(22,2)"))
        .collect()
    }
    assert got == want


def test_drop_stream_does_not_depend_on_landing_order(spark, tmp_path):
    """Made-up deliveries: a header that lands after its lines, and a first delivery that lands second."""
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    early, late = dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 9)
    header = "product_id,product_name,category,unit_price,cost_price"
    books, toys, lost = (f"products_2024010{n}_b1.csv" for n in (1, 2, 3))
    parts = [
        [(books, 2, "1,Atlas,Books,100.00,50.00", early), (toys, 1, header, late), (toys, 2, "2,Kite,Toys,50.00,20.00", late)],
        [(lost, 2, "4,Globe,Books,90.00,40.00", early), (books, 3, "3,Novel,Books,many,5.00", early)],
        [(books, 1, header, early), (toys, 1, header, early), (toys, 2, "2,Kite,Toys,60.00,20.00", early)],
        [(books, 4, "5,Primer,Books,70.00,30.00", early)],
    ]
    for number, part in enumerate(parts):
        _land(spark.createDataFrame(part, drops_stream.CSV_DROPS_SCHEMA), landing, f"part{number}")
        drops_stream.start_drops_stream(spark, f"{landing}/*", out, ckpt).awaitTermination()
    assert {tuple(r) for r in drops_stream.delivery_summary(spark, out).collect()} == {
        (books, "products", early, 1, 2, 1),
        (toys, "products", early, 2, 1, 0),
        (lost, "products", early, 1, 0, 1),
    }
    rows = drops_stream.delivered_rows(spark, out, "products").select("product_id", F.col("unit_price").cast("int"))
    assert sorted(tuple(r) for r in rows.collect()) == [(1, 100), (2, 60), (5, 70)]
    assert [r.line_no for r in drops_stream.delivered_rows(spark, out, "quarantine").collect()] == [3]
