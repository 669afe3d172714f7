"""Where jobs write their tables, on one machine and on a cluster."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal
from types import SimpleNamespace

import pytest

from storelens import jobs
from storelens.operators.ranking import ensure_checkpoint_dir
from storelens.sources import schemas
from storelens.sources.tables import CSV_DROPS, TABLE_FILES


def session(master: str, warehouse: str, output: str | None = None):
    """A stand-in for a session of a cluster, with the settings that the folder depends on."""
    conf = {"spark.sql.warehouse.dir": warehouse, "storelens.output.dir": output}
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: "hdfs://shared/checkpoints/0a1b")
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: conf[key] or default), sparkContext=context)


DEFAULT = f"file:{os.getcwd()}/spark-warehouse"


@pytest.mark.parametrize("master", ["spark://host:7077", "yarn", "local-cluster[3,2,1024]"])
def test_cluster_with_default_warehouse_writes_beside_the_checkpoints(master):
    assert jobs.output_root(session(master, DEFAULT)) == "hdfs://shared/checkpoints/storelens"


def test_named_folders_come_first():
    assert jobs.output_root(session("yarn", "hdfs://shared/tables")) == "hdfs://shared/tables/storelens"
    assert jobs.output_root(session("yarn", DEFAULT, "hdfs://shared/out/")) == "hdfs://shared/out"
    assert jobs.output_root(session("local[4]", DEFAULT)) == f"{DEFAULT}/storelens"


@pytest.fixture(scope="module")
def small_store(spark, scratch_dir):
    """A store folder with one sale and one delivered order, made up for the test."""
    day, price = dt.date(2023, 6, 15), Decimal("10.00")
    values = {
        "order_id": 1, "customer_id": 1, "product_id": 1, "order_item_id": 1, "quantity": 1, "age": 30,
        "order_date": day, "registration_date": day, "status": "Delivered", "payment_method": "UPI", "gender": "Female",
        "discount_percent": 0,
    }
    root = f"{scratch_dir}/small_store"
    for entity, schema in schemas.SCHEMAS.items():
        row = [values.get(f.name, price if f.dataType.typeName() == "decimal" else "x") for f in schema.fields]
        spark.createDataFrame([row], schema).write.parquet(f"{root}/{TABLE_FILES[entity]}.parquet")
    lines = ["order_id,customer_id,order_date,status,payment_method", "2,1,2023-07-01,Delivered,UPI"]
    arrived = dt.datetime(2023, 7, 2)
    drops = [("orders_20230702_b1.csv", n, line, arrived) for n, line in enumerate(lines, 1)]
    spark.createDataFrame(drops, CSV_DROPS).write.parquet(f"{root}/csv_drops.parquet")
    return root


@pytest.mark.parametrize(
    "job",
    [
        "append_orders_from_drops",
        "canonical_cities",
        "cascade_delete_customers",
        "assign_surrogate_keys",
        "incremental_monthly_refresh",
        "load_csv_drops",
        "nightly_store_refresh",
        "merge_duplicate_customers",
        "publish_clean_store",
        "published_orders_on_date",
        "report_suite_run",
        "quality_audit_run",
        "restricted_delete_products",
        "stream_csv_drops",
        "stream_daily_revenue",
        "upsert_customers_from_drops",
        "upsert_products_from_drops",
    ],
)
def test_job_on_a_cluster_with_default_warehouse(spark, small_store, monkeypatch, job):
    ensure_checkpoint_dir(spark)
    cluster = session("spark://host:7077", DEFAULT)
    cluster.sparkContext.getCheckpointDir = spark.sparkContext.getCheckpointDir
    place, folders = jobs.output_dir, []

    def on_cluster(_, root, name):
        folders.append(place(cluster, root, name))
        return folders[-1]

    monkeypatch.setattr(jobs, "output_dir", on_cluster)
    getattr(jobs, job)(spark, small_store).collect()
    assert folders and all(glob.glob(f"{f.removeprefix('file:')}/**/*.parquet", recursive=True) for f in folders)
