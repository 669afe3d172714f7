"""Published tables show the latest run, whatever was published before."""

from __future__ import annotations

import os

from storelens import jobs
from storelens.plans import suites
from storelens.sources.tables import load_store
from conftest import sf_dir


def test_catalog_follows_the_store_published_last(spark, scratch_dir):
    for sf in ("sf0.001", "odd"):
        out = os.path.join(scratch_dir, f"clean-{sf}")
        suites.publish_clean_store(load_store(spark, sf_dir(sf)), out, database="followed").collect()
        for table in ("customers", "products", "orders", "order_items"):
            assert spark.table(f"followed.{table}").count() == spark.read.parquet(f"{out}/{table}").count()


def test_upsert_replaces_the_current_table(spark):
    for _ in range(2):
        rows = jobs.upsert_products_from_drops(spark, sf_dir("sf0.001")).count()
        assert spark.table("current_store.products").count() == rows
