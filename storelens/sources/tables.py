"""Reading the store's tables.

A :class:`Store` bundles the four tables as lazy DataFrames.  Every report in
``storelens.plans`` takes a Store and returns a DataFrame, so the same report
runs over Parquet folders, catalog tables or in-memory test rows.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.sources import schemas

# File (or table) names of the raw tables inside a store folder.  The order
# header table is stored as ``shop_orders``.
TABLE_FILES = {
    "customers": "customers",
    "products": "products",
    "orders": "shop_orders",
    "order_items": "order_items",
}


@dataclass(frozen=True)
class Store:
    """The four store tables: customers, products, orders and order lines."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame
    stored_items: DataFrame | None = None  # the lines as first read: quick to count, where order_items are derived

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_tables(self, **tables: DataFrame) -> "Store":
        stored = self.order_items if self.stored_items is None else self.stored_items
        return replace(self, stored_items=stored, **tables)


def _conform(df: DataFrame, entity: str) -> DataFrame:
    """Select the declared columns, in declared order and with declared types."""
    schema = schemas.SCHEMAS[entity]
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def apply_defaults(df: DataFrame, entity: str) -> DataFrame:
    """Add declared columns that ``df`` lacks, with their defaults (else null).

    A column that is present keeps its values, nulls included: only an
    omitted column is defaulted (orders.total_amount 0.00,
    order_items.quantity 1, order_items.discount_percent 0).
    """
    defaults = schemas.DEFAULTS.get(entity, {})
    columns = []
    for f in schemas.SCHEMAS[entity].fields:
        if f.name in df.columns:
            columns.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            columns.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*columns)


def read_table(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """Read one raw table (Parquet) from a store folder with its declared schema.

    The schema is given, not inferred, so no file footers are read to plan
    the query; Parquet column types must match the declared ones.
    """
    path = f"{root.rstrip('/')}/{TABLE_FILES[entity]}.parquet"
    return spark.read.schema(schemas.SCHEMAS[entity]).parquet(path)


def load_store(spark: SparkSession, root: str) -> Store:
    """Lazily read the four raw tables from ``root/<table>.parquet``.

    Nothing is scanned here; Catalyst later prunes each scan to the columns
    and rows a report needs.
    """
    return Store(**{entity: read_table(spark, root, entity) for entity in schemas.SCHEMAS})


def store_from_frames(
    customers: DataFrame, products: DataFrame, orders: DataFrame, order_items: DataFrame
) -> Store:
    """Build a Store from existing DataFrames, conforming them to the schemas."""
    return Store(
        customers=_conform(customers, "customers"),
        products=_conform(products, "products"),
        orders=_conform(orders, "orders"),
        order_items=_conform(order_items, "order_items"),
    )


# Delivered CSV text lines: file name, 1-based line number, raw line, arrival time.
CSV_DROPS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]
)


def read_csv_drops(spark: SparkSession, root: str) -> DataFrame:
    """Read the table of delivered CSV lines (one row per raw text line)."""
    return spark.read.schema(CSV_DROPS).parquet(f"{root.rstrip('/')}/csv_drops.parquet")
