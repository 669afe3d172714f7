"""Data-quality audits over the raw tables.

Audits run before any cleaning so that they can find something: they apply
no status filter and count repeated rows.  Listings (rows that fail a check)
are returned unsorted, since at scale they can be large; summaries are one
row or a handful of rows.  Orphan checks are anti-joins against the distinct
parent keys.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.sources import schemas
from storelens.sources.tables import Store


def _duplicates(df: DataFrame, keys: list, out_names: list[str]) -> DataFrame:
    return (
        df.groupBy(*[k.alias(n) if not isinstance(k, str) else F.col(k) for k, n in zip(keys, out_names)])
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def duplicate_emails(store: Store) -> DataFrame:
    """E-mail addresses on more than one customers row, compared lower-cased.

    White space is kept; null e-mails form one group.
    """
    return _duplicates(store.customers, [F.lower("email")], ["email"]).orderBy(
        F.desc("occurrences"), F.asc_nulls_first("email")
    )


DUPLICATE_EMAILS_SQL = """
SELECT lower(email) AS email, count(*) AS occurrences FROM customers GROUP BY 1 HAVING count(*) > 1
"""


def duplicate_order_ids(store: Store) -> DataFrame:
    """Order ids found on more than one order row (exact repeats included)."""
    return _duplicates(store.orders, ["order_id"], ["order_id"])


DUPLICATE_ORDER_IDS_SQL = """
SELECT order_id, count(*) AS occurrences FROM shop_orders GROUP BY order_id HAVING count(*) > 1
"""


def duplicate_order_lines(store: Store) -> DataFrame:
    """(order, product) pairs that appear on several lines of the same order."""
    return _duplicates(
        store.order_items, ["order_id", "product_id"], ["order_id", "product_id"]
    )


DUPLICATE_ORDER_LINES_SQL = """
SELECT order_id, product_id, count(*) AS occurrences FROM order_items
GROUP BY order_id, product_id HAVING count(*) > 1
"""

# Profiled customer columns -> output column of the null profile.
CUSTOMER_NULL_COLUMNS = {
    "customer_name": "null_names",
    "email": "null_emails",
    "city": "null_cities",
    "state": "null_states",
    "registration_date": "null_reg_dates",
    "age": "null_ages",
    "gender": "null_genders",
}
# Profiled order columns -> output column of the null profile.
ORDER_NULL_COLUMNS = {
    "order_date": "null_dates",
    "total_amount": "null_amounts",
    "payment_method": "null_payment",
    "status": "null_status",
    "shipping_state": "null_state",
}


def _null_profile(df: DataFrame, total_name: str, columns: dict[str, str]) -> DataFrame:
    total = F.count(F.lit(1))
    return df.agg(
        total.alias(total_name),
        *[(total - F.count(c)).alias(out) for c, out in columns.items()],
    )


def customer_null_profile(store: Store) -> DataFrame:
    """One row: customers rows and nulls per profiled column (phone is not profiled)."""
    return _null_profile(store.customers, "total_customers", CUSTOMER_NULL_COLUMNS)


CUSTOMER_NULL_PROFILE_SQL = "SELECT count(*) AS total_customers, " + ", ".join(
    f"count(*) - count({c}) AS {o}" for c, o in CUSTOMER_NULL_COLUMNS.items()
) + " FROM customers"


def order_null_profile(store: Store) -> DataFrame:
    """One row: order rows and nulls per profiled column."""
    return _null_profile(store.orders, "total_orders", ORDER_NULL_COLUMNS)


ORDER_NULL_PROFILE_SQL = "SELECT count(*) AS total_orders, " + ", ".join(
    f"count(*) - count({c}) AS {o}" for c, o in ORDER_NULL_COLUMNS.items()
) + " FROM shop_orders"


def nonpositive_orders(store: Store) -> DataFrame:
    """Orders whose billed total is zero or negative (a null total is not listed)."""
    return store.orders.where(F.col("total_amount") <= 0).select(
        "order_id", "customer_id", "order_date", "total_amount", "status"
    )


NONPOSITIVE_ORDERS_SQL = """
SELECT order_id, customer_id, order_date, total_amount, status FROM shop_orders WHERE total_amount <= 0
"""


def invalid_ages(store: Store, low: int = 10, high: int = 100) -> DataFrame:
    """Customers whose age is below ``low`` or above ``high`` (both bounds valid)."""
    return store.customers.where(~F.col("age").between(low, high)).select(
        "customer_id", "customer_name", "age"
    )


INVALID_AGES_SQL = """
SELECT customer_id, customer_name, age FROM customers WHERE age NOT BETWEEN 10 AND 100
"""


def future_orders(store: Store, today: str | None = None) -> DataFrame:
    """Orders dated strictly after ``today`` (default: the run's current date)."""
    day = F.current_date() if today is None else F.lit(today).cast("date")
    return store.orders.where(F.col("order_date") > day).select("order_id", "order_date")


FUTURE_ORDERS_SQL = "SELECT order_id, order_date FROM shop_orders WHERE order_date > DATE '2024-04-01'"


def invalid_line_values(store: Store) -> DataFrame:
    """Lines with quantity <= 0 or a negative unit price, sale price or total."""
    i = store.order_items
    bad = (i.quantity <= 0) | (i.unit_price < 0) | (i.sale_price < 0) | (i.line_total < 0)
    return i.where(bad).select(
        "order_item_id", "order_id", "quantity", "unit_price", "sale_price", "line_total"
    )


INVALID_LINE_VALUES_SQL = """
SELECT order_item_id, order_id, quantity, unit_price, sale_price, line_total FROM order_items
WHERE quantity <= 0 OR unit_price < 0 OR sale_price < 0 OR line_total < 0
"""


def invalid_discounts(store: Store, low: int = 0, high: int = 100) -> DataFrame:
    """Lines whose discount percent lies outside ``low``..``high`` (null not listed)."""
    return store.order_items.where(~F.col("discount_percent").between(low, high)).select(
        "order_item_id", "discount_percent"
    )


INVALID_DISCOUNTS_SQL = """
SELECT order_item_id, discount_percent FROM order_items WHERE discount_percent NOT BETWEEN 0 AND 100
"""


def line_total_mismatches(store: Store, tolerance: float = 0.01) -> DataFrame:
    """Lines whose stored total is off from round(sale_price * quantity, 2) by more than ``tolerance``.

    ``difference`` is measured against the unrounded product.  Every
    mismatch is returned (no display cap).
    """
    i = store.order_items
    product = i.sale_price * i.quantity
    calculated = F.round(product, 2)
    return i.where(F.abs(i.line_total - calculated) > F.lit(Decimal(str(tolerance)))).select(
        "order_item_id",
        "quantity",
        "sale_price",
        i.line_total.alias("stored_total"),
        calculated.cast("decimal(22,2)").alias("calculated_total"),
        F.abs(i.line_total - product).cast("decimal(22,2)").alias("difference"),
    )


LINE_TOTAL_MISMATCHES_SQL = """
SELECT order_item_id, quantity, sale_price, line_total AS stored_total,
       CAST(round(sale_price * quantity, 2) AS DECIMAL(22,2)) AS calculated_total,
       CAST(abs(line_total - sale_price * quantity) AS DECIMAL(22,2)) AS difference
FROM order_items WHERE abs(line_total - round(sale_price * quantity, 2)) > 0.01
"""


def lines_without_order(store: Store) -> DataFrame:
    """Order lines whose order_id matches no order row."""
    return store.order_items.join(
        store.orders.select("order_id"), "order_id", "left_anti"
    ).select("order_item_id", "order_id")


LINES_WITHOUT_ORDER_SQL = """
SELECT order_item_id, order_id FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
"""


def orders_without_customer(store: Store) -> DataFrame:
    """Orders whose customer_id matches no customers row."""
    return store.orders.join(
        store.customers.select("customer_id"), "customer_id", "left_anti"
    ).select("order_id", "customer_id")


ORDERS_WITHOUT_CUSTOMER_SQL = """
SELECT order_id, customer_id FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
"""


def lines_without_product(store: Store) -> DataFrame:
    """Order lines whose product_id matches no products row."""
    return store.order_items.join(
        store.products.select("product_id"), "product_id", "left_anti"
    ).select("order_item_id", "product_id")


LINES_WITHOUT_PRODUCT_SQL = """
SELECT order_item_id, product_id FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
"""


def distinct_cities(store: Store) -> DataFrame:
    """Every distinct customer city spelling, compared exactly (null included)."""
    return store.customers.select("city").distinct().orderBy(F.asc_nulls_first("city"))


DISTINCT_CITIES_SQL = "SELECT DISTINCT city FROM customers"


def standardize_cities(store: Store) -> DataFrame:
    """Customers with city rewritten as first character upper-cased, rest lower-cased.

    Only the first character of the whole value is capitalised ('new
    kanakpur' becomes 'New kanakpur'); nothing is trimmed.
    """
    city = F.col("city")
    fixed = F.concat(F.upper(F.substring(city, 1, 1)), F.lower(F.expr("substring(city, 2)")))
    return store.customers.withColumn("city", fixed)


def distinct_statuses(store: Store) -> DataFrame:
    """Order status values in use, compared exactly (null included)."""
    return store.orders.select("status").distinct().orderBy(F.asc_nulls_first("status"))


DISTINCT_STATUSES_SQL = "SELECT DISTINCT status FROM shop_orders"


def distinct_payment_methods(store: Store) -> DataFrame:
    """Payment method values in use, compared exactly (null included)."""
    return store.orders.select("payment_method").distinct().orderBy(
        F.asc_nulls_first("payment_method")
    )


DISTINCT_PAYMENT_METHODS_SQL = "SELECT DISTINCT payment_method FROM shop_orders"


def quality_scorecard(store: Store) -> DataFrame:
    """Per table: rows (repeats counted) against distinct primary keys."""
    parts = []
    for entity, key in schemas.PRIMARY_KEYS.items():
        parts.append(
            store.table(entity).agg(
                F.lit(entity).alias("table_name"),
                F.count(F.lit(1)).alias("total_rows"),
                F.count_distinct(key).alias("unique_records"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


QUALITY_SCORECARD_SQL = """
SELECT 'customers' AS table_name, count(*) AS total_rows, count(DISTINCT customer_id) AS unique_records FROM customers
UNION ALL SELECT 'products', count(*), count(DISTINCT product_id) FROM products
UNION ALL SELECT 'orders', count(*), count(DISTINCT order_id) FROM shop_orders
UNION ALL SELECT 'order_items', count(*), count(DISTINCT order_item_id) FROM order_items
"""


def order_total_reconciliation(store: Store) -> DataFrame:
    """Orders whose billed total differs from the sum of their line totals.

    Lines are summed per order first; each distinct (order_id, total_amount)
    is compared with that sum (0 for an order without lines).
    """
    per_order = store.order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("line_total").alias("lines_total")
    )
    totals = (
        store.orders.where(F.col("total_amount").isNotNull())
        .select("order_id", "total_amount")
        .distinct()
    )
    lines_total = F.coalesce(F.col("lines_total"), F.lit(Decimal("0.00"))).cast("decimal(22,2)")
    return (
        totals.join(per_order, "order_id", "left")
        .select(
            "order_id",
            "total_amount",
            lines_total.alias("lines_total"),
            F.coalesce(F.col("line_count"), F.lit(0)).cast("long").alias("line_count"),
        )
        .where(F.col("total_amount") != F.col("lines_total"))
        .withColumn(
            "difference", (F.col("total_amount") - F.col("lines_total")).cast("decimal(23,2)")
        )
    )


ORDER_TOTAL_RECONCILIATION_SQL = """
WITH t AS (SELECT DISTINCT order_id, total_amount FROM shop_orders WHERE total_amount IS NOT NULL),
l AS (SELECT order_id, count(*) AS n, sum(line_total) AS s FROM order_items GROUP BY order_id)
SELECT t.order_id, t.total_amount, CAST(coalesce(l.s, 0) AS DECIMAL(22,2)) AS lines_total,
       coalesce(l.n, 0) AS line_count, CAST(t.total_amount - coalesce(l.s, 0) AS DECIMAL(23,2)) AS difference
FROM t LEFT JOIN l ON t.order_id = l.order_id
WHERE t.total_amount <> coalesce(l.s, 0)
"""


def orders_before_registration(store: Store) -> DataFrame:
    """Orders dated before their customer registered (bad dates or merged accounts)."""
    c = store.customers.select("customer_id", "registration_date").where(
        F.col("registration_date").isNotNull()
    )
    return (
        store.orders.select("order_id", "customer_id", "order_date")
        .where(F.col("order_date").isNotNull())
        .join(c, "customer_id")
        .where(F.col("order_date") < F.col("registration_date"))
        .select(
            "order_id",
            "customer_id",
            "order_date",
            "registration_date",
            F.datediff("registration_date", "order_date").cast("int").alias("days_early"),
        )
    )


ORDERS_BEFORE_REGISTRATION_SQL = """
SELECT o.order_id, o.customer_id, o.order_date, c.registration_date,
       CAST(c.registration_date - o.order_date AS INTEGER) AS days_early
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
WHERE o.order_date < c.registration_date
"""
