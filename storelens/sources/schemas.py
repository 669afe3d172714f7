"""Fixed schemas and declared column rules of the four store tables.

The store is four normalised tables: customers 1-N orders 1-N order lines N-1
products.  Schemas are declared up front and never inferred.  The rules below
are the constraints the store declares for each column; Spark does not enforce
them on write, so the enforcement jobs in ``storelens.operators.constraints``
apply them as batch operators.
"""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("registration_date", T.DateType()),
        T.StructField("age", T.ShortType()),
        T.StructField("gender", T.StringType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("cost_price", T.DecimalType(10, 2)),
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("total_amount", T.DecimalType(12, 2)),
        T.StructField("shipping_city", T.StringType()),
        T.StructField("shipping_state", T.StringType()),
    ]
)

ORDER_ITEMS = T.StructType(
    [
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("discount_percent", T.IntegerType()),
        T.StructField("sale_price", T.DecimalType(10, 2)),
        T.StructField("line_total", T.DecimalType(12, 2)),
    ]
)

# Entity name (as used in table names, reports and CSV file names) -> schema.
SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "orders": ORDERS,
    "order_items": ORDER_ITEMS,
}

# Primary key of each table: its first column.
PRIMARY_KEYS = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

# Order statuses that do not count as revenue: an order is "live" unless its
# status is one of these (exact text; a null status is not live either).
NOT_LIVE_STATUSES = ("Cancelled", "Returned")

# Declared NOT NULL columns per table.
NOT_NULL = {
    "customers": ("customer_id", "customer_name", "email"),
    "products": ("product_id", "product_name", "category", "unit_price", "cost_price"),
    "orders": ("order_id", "customer_id", "order_date", "status", "total_amount"),
    "order_items": (
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "sale_price",
        "line_total",
    ),
}

# Declared allowed values (exact text) of the enumerated columns.
ENUMS = {
    "customers": {"gender": ("Male", "Female", "Other")},
    "orders": {"status": ("Delivered", "Shipped", "Cancelled", "Returned", "Processing")},
}

# Declared maximum text lengths, in characters.
MAX_LENGTHS = {
    "customers": {
        "customer_name": 100,
        "email": 150,
        "phone": 15,
        "city": 60,
        "state": 60,
    },
    "products": {"product_name": 150, "category": 80},
    "orders": {"payment_method": 50, "shipping_city": 60, "shipping_state": 60},
}

# Declared integer ranges: age is an unsigned tiny integer, quantity and
# discount are signed tiny integers.
INT_RANGES = {
    "customers": {"age": (0, 255)},
    "order_items": {"quantity": (-128, 127), "discount_percent": (-128, 127)},
}

# Declared column defaults, used when a delivered file omits the column.
DEFAULTS = {
    "orders": {"total_amount": "0.00"},
    "order_items": {"quantity": 1, "discount_percent": 0},
}
