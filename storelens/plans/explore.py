"""Exploration reports: sizes, spreads and first looks at the store's data.

Each function takes a :class:`~storelens.sources.tables.Store` and returns a
lazy DataFrame.  Percent shares use a window total over the already grouped
rows (a handful of statuses, states or methods), never over raw rows.  Each
report has a ``*_SQL`` statement beside it that states the same result over
tables named customers, products, shop_orders and order_items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import div_round, is_live, month_key, pct
from storelens.functions import sqltext as sq
from storelens.plans.sales import dealt_by_order, live_orders, sold_products
from storelens.sources.tables import Store


def _all() -> Window:
    """A window over all rows of an (already small, grouped) frame."""
    return Window.partitionBy()


def row_counts(store: Store) -> DataFrame:
    """Number of rows of each table, repeats counted."""
    parts = [
        store.table(t).agg(F.count(F.lit(1)).alias("total")).select(F.lit(t).alias("entity"), "total")
        for t in ("customers", "products", "orders", "order_items")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ROW_COUNTS_SQL = """
SELECT 'customers' AS entity, count(*) AS total FROM customers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'orders', count(*) FROM shop_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
"""


def order_date_range(store: Store) -> DataFrame:
    """First and last order dates over all orders and the days between them."""
    return store.orders.agg(
        F.min("order_date").alias("earliest_order"), F.max("order_date").alias("latest_order")
    ).withColumn("days_of_data", F.datediff("latest_order", "earliest_order").cast("int"))


ORDER_DATE_RANGE_SQL = """
SELECT min(order_date) AS earliest_order, max(order_date) AS latest_order,
       CAST(max(order_date) - min(order_date) AS INTEGER) AS days_of_data
FROM shop_orders
"""


def _share_of_rows(df: DataFrame, key: str, count_name: str, pct_name: str) -> DataFrame:
    grouped = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return grouped.withColumn(
        pct_name, pct(count_name, F.sum(count_name).over(_all()))
    ).orderBy(F.desc(count_name), F.asc_nulls_first(key))


def status_distribution(store: Store) -> DataFrame:
    """Orders per exact status text, with each status's percent of all orders."""
    return _share_of_rows(store.orders, "status", "order_count", "percentage")


STATUS_DISTRIBUTION_SQL = f"""
SELECT status, count(*) AS order_count,
       {sq.pct('count(*)', 'sum(count(*)) OVER ()')} AS percentage
FROM shop_orders GROUP BY status
"""


def customers_by_state(store: Store) -> DataFrame:
    """Distinct customers per home state (exact text; null is a group)."""
    return (
        store.customers.groupBy("state")
        .agg(F.count_distinct("customer_id").alias("customer_count"))
        .orderBy(F.desc("customer_count"), F.asc_nulls_first("state"))
    )


CUSTOMERS_BY_STATE_SQL = """
SELECT state, count(DISTINCT customer_id) AS customer_count FROM customers GROUP BY state
"""


def gender_distribution(store: Store) -> DataFrame:
    """Customer rows per exact gender text with the percent of all rows."""
    return _share_of_rows(store.customers, "gender", "count", "pct")


GENDER_DISTRIBUTION_SQL = f"""
SELECT gender, count(*) AS count, {sq.pct('count(*)', 'sum(count(*)) OVER ()')} AS pct
FROM customers GROUP BY gender
"""

# Age bands: (lowest age, highest age, label), bounds inclusive.  Every other
# age, null included, falls in the last band.
AGE_BANDS = (
    (18, 24, "18-24 (Gen Z)"),
    (25, 34, "25-34 (Millennials)"),
    (35, 44, "35-44 (Gen X)"),
    (45, 54, "45-54 (Older Gen X)"),
)
OTHER_AGE_BAND = "55+ (Boomers)"


def _age_band(age: str = "age"):
    expr = None
    for low, high, label in AGE_BANDS:
        cond = F.col(age).between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(OTHER_AGE_BAND)


def age_groups(store: Store) -> DataFrame:
    """Customer rows per age band with the exact mean age (1 place) of each band."""
    return (
        store.customers.groupBy(_age_band().alias("age_group"))
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            div_round(F.sum("age"), F.count("age"), 1, "decimal(6,1)").alias("avg_age"),
            F.min("age").alias("_min_age"),
        )
        .orderBy(F.asc_nulls_first("_min_age"), "age_group")
        .drop("_min_age")
    )


_AGE_CASE = (
    "CASE "
    + " ".join(f"WHEN age BETWEEN {lo} AND {hi} THEN '{label}'" for lo, hi, label in AGE_BANDS)
    + f" ELSE '{OTHER_AGE_BAND}' END"
)
AGE_GROUPS_SQL = f"""
SELECT {_AGE_CASE} AS age_group, count(*) AS customer_count,
       {sq.div_round('sum(age)', 'count(age)', 1, 'DECIMAL(6,1)')} AS avg_age
FROM customers GROUP BY 1
"""


def monthly_registrations(store: Store) -> DataFrame:
    """Customer sign-ups per 'yyyy-MM' month; rows without a date are left out."""
    return (
        store.customers.where(F.col("registration_date").isNotNull())
        .groupBy(month_key("registration_date").alias("reg_month"))
        .agg(F.count(F.lit(1)).alias("new_customers"))
        .orderBy("reg_month")
    )


MONTHLY_REGISTRATIONS_SQL = f"""
SELECT {sq.month('registration_date')} AS reg_month, count(*) AS new_customers
FROM customers WHERE registration_date IS NOT NULL GROUP BY 1
"""


def category_price_profile(store: Store) -> DataFrame:
    """List-price profile per exact category: count, min, max and mean."""
    return (
        store.products.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("product_count"),
            F.min("unit_price").alias("cheapest"),
            F.max("unit_price").alias("most_expensive"),
            div_round(F.sum("unit_price"), F.count("unit_price"), 0, "decimal(14,0)").alias(
                "avg_price"
            ),
        )
        .orderBy(F.desc("avg_price"), "category")
    )


CATEGORY_PRICE_PROFILE_SQL = f"""
SELECT category, count(*) AS product_count, min(unit_price) AS cheapest,
       max(unit_price) AS most_expensive,
       {sq.div_round('sum(unit_price)', 'count(unit_price)', 0, 'DECIMAL(14,0)')} AS avg_price
FROM products GROUP BY category
"""

# Per-product list margins are kept to this many fraction digits before they
# are averaged; the mean is then rounded once to one place.
_MARGIN_SCALE = 13


def category_list_margin(store: Store) -> DataFrame:
    """Unweighted mean list-price margin percent per category (sales ignored).

    A product's margin is (unit_price - cost_price) / unit_price * 100, null
    for a zero price.  Margins are kept to 13 fraction digits, so the mean is
    exact well beyond the one place it is rounded to.
    """
    p = store.products
    margin = F.when(
        p.unit_price != 0,
        F.round((p.unit_price - p.cost_price) * F.lit(100) / p.unit_price, _MARGIN_SCALE),
    )
    return (
        p.groupBy("category")
        .agg(
            div_round(F.sum(margin), F.count(margin), 1, "decimal(8,1)", scale=_MARGIN_SCALE).alias(
                "avg_margin_pct"
            )
        )
        .orderBy(F.desc_nulls_last("avg_margin_pct"), "category")
    )


_S = 10**_MARGIN_SCALE
CATEGORY_LIST_MARGIN_SQL = f"""
WITH m AS (
  SELECT category,
         CASE WHEN unit_price <> 0 THEN
           CAST((CASE WHEN unit_price < cost_price THEN -1 ELSE 1 END) *
                ((2 * abs(CAST((unit_price - cost_price) * 100 AS HUGEINT)) * 100 * {_S}
                  + CAST(unit_price * 100 AS HUGEINT)) // (2 * CAST(unit_price * 100 AS HUGEINT)))
                AS HUGEINT) END AS margin_units
  FROM products)
SELECT category,
       {sq.div_round('sum(margin_units)', f'count(margin_units) * {_S}', 1, 'DECIMAL(8,1)', scale=0)}
         AS avg_margin_pct
FROM m GROUP BY category
"""


def sales_overview(store: Store) -> DataFrame:
    """Headline figures over live orders inner-joined to their lines.

    The mean order value is taken over joined rows, so an order weighs by its
    number of lines and orders without lines do not count.  Lines are first
    rolled up per order, so the join sees one row per order on each side.
    Orders are counted where they are joined, in as many tasks as the store
    asks for, and only sums per customer are shuffled again.
    """
    lines = store.order_items.select("order_id", "line_total", "quantity")
    per_order = dealt_by_order(lines, store).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("line_total").alias("lines_total"),
        F.sum("quantity").alias("units"),
    )
    joined = live_orders(store).select("order_id", "customer_id", "total_amount").join(
        per_order, "order_id"
    )
    row_of_order = F.row_number().over(Window.partitionBy("order_id").orderBy("order_id"))
    per_customer = joined.withColumn("row_of_order", row_of_order).groupBy("customer_id").agg(
        F.count(F.when(F.col("row_of_order") == 1, 1)).alias("orders"),
        F.sum("lines_total").alias("lines_total"),
        F.sum(F.col("total_amount") * F.col("n_lines")).alias("weighted_total"),
        F.sum(F.when(F.col("total_amount").isNotNull(), F.col("n_lines"))).alias("n_totals"),
        F.sum("units").alias("units"),
    )
    return per_customer.agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("total_orders"),
        F.count("customer_id").alias("customers_who_ordered"),
        F.sum("lines_total").cast("decimal(22,2)").alias("gross_revenue"),
        div_round(F.sum("weighted_total"), F.sum("n_totals"), 2, "decimal(16,2)").alias("avg_order_value"),
        F.sum("units").cast("long").alias("units_sold"),
    )


SALES_OVERVIEW_SQL = f"""
SELECT count(DISTINCT o.order_id) AS total_orders,
       count(DISTINCT o.customer_id) AS customers_who_ordered,
       CAST(sum(i.line_total) AS DECIMAL(22,2)) AS gross_revenue,
       {sq.div_round('sum(o.total_amount)', 'count(o.total_amount)', 2, 'DECIMAL(16,2)')} AS avg_order_value,
       CAST(sum(i.quantity) AS BIGINT) AS units_sold
FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id
WHERE o.{sq.LIVE}
"""


def monthly_order_volume(store: Store) -> DataFrame:
    """Live orders and their unrounded total per 'yyyy-MM' month (null month kept)."""
    return (
        live_orders(store)
        .groupBy(month_key("order_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("total_amount").cast("decimal(22,2)").alias("monthly_revenue"),
        )
        .orderBy(F.asc_nulls_first("month"))
    )


MONTHLY_ORDER_VOLUME_SQL = f"""
SELECT {sq.month()} AS month, count(*) AS total_orders,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS monthly_revenue
FROM shop_orders WHERE {sq.LIVE} GROUP BY 1
"""


def payment_method_mix(store: Store) -> DataFrame:
    """Orders of any status per payment method: count, rounded value, share."""
    grouped = store.orders.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.round(F.sum("total_amount"), 0).cast("decimal(22,0)").alias("total_value"),
    )
    return grouped.withColumn(
        "pct_of_orders", pct("order_count", F.sum("order_count").over(_all()))
    ).orderBy(F.desc("order_count"), F.asc_nulls_first("payment_method"))


PAYMENT_METHOD_MIX_SQL = f"""
SELECT payment_method, count(*) AS order_count,
       CAST(round(sum(total_amount), 0) AS DECIMAL(22,0)) AS total_value,
       {sq.pct('count(*)', 'sum(count(*)) OVER ()')} AS pct_of_orders
FROM shop_orders GROUP BY payment_method
"""


def top_customers_by_orders(store: Store, n: int = 5) -> DataFrame:
    """The ``n`` customers with the most orders of any status.

    Orders are counted per customer_id first (combined map-side, so a
    wholesale buyer with many orders is not a hot key), then joined to the
    customers rows; a repeated customers row repeats its orders.
    """
    per_customer = store.orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    c = store.customers.select("customer_id", "customer_name", "city")
    return (
        c.join(per_customer, "customer_id")
        .groupBy("customer_id", "customer_name", "city")
        .agg(F.sum("orders").alias("num_orders"))
        .orderBy(
            F.desc("num_orders"),
            F.asc_nulls_first("customer_id"),
            F.asc_nulls_first("customer_name"),
            F.asc_nulls_first("city"),
        )
        .limit(n)
    )


TOP_CUSTOMERS_BY_ORDERS_SQL = """
SELECT c.customer_id, c.customer_name, c.city, count(*) AS num_orders
FROM customers c JOIN shop_orders o ON c.customer_id = o.customer_id
GROUP BY c.customer_id, c.customer_name, c.city
ORDER BY num_orders DESC, c.customer_id NULLS FIRST, c.customer_name NULLS FIRST, c.city NULLS FIRST
LIMIT 5
"""


def top_products_by_units(store: Store, n: int = 5) -> DataFrame:
    """The ``n`` products with the most units sold on live orders."""
    return (
        sold_products(store)
        .groupBy("product_id", "product_name", "category")
        .agg(F.sum("units").cast("long").alias("units_sold"))
        .orderBy(F.desc("units_sold"), "product_id", "product_name", "category")
        .limit(n)
    )


TOP_PRODUCTS_BY_UNITS_SQL = f"""
SELECT p.product_id, p.product_name, p.category, CAST(sum(i.quantity) AS BIGINT) AS units_sold
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
JOIN products p ON i.product_id = p.product_id
WHERE o.{sq.LIVE}
GROUP BY p.product_id, p.product_name, p.category
ORDER BY units_sold DESC, p.product_id, p.product_name, p.category
LIMIT 5
"""


def basket_size_by_month(store: Store) -> DataFrame:
    """Lines and units per live order, per 'yyyy-MM' month (orders without lines count as 0).

    Lines are counted per order first and left-joined to live order rows, so
    each live order row contributes its own line and unit counts.  Columns:
    month, live_orders, lines_per_order and units_per_order (2 places).
    """
    per_order = store.order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units")
    )
    joined = live_orders(store).select("order_id", month_key("order_date").alias("month")).join(
        per_order, "order_id", "left"
    )
    return (
        joined.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("live_orders"),
            div_round(F.sum(F.coalesce("lines", F.lit(0))), F.count(F.lit(1)), 2, "decimal(10,2)").alias(
                "lines_per_order"
            ),
            div_round(F.sum(F.coalesce("units", F.lit(0))), F.count(F.lit(1)), 2, "decimal(10,2)").alias(
                "units_per_order"
            ),
        )
        .orderBy(F.asc_nulls_first("month"))
    )


BASKET_SIZE_BY_MONTH_SQL = f"""
WITH l AS (SELECT order_id, count(*) AS lines, sum(quantity) AS units FROM order_items GROUP BY order_id)
SELECT {sq.month('o.order_date')} AS month, count(*) AS live_orders,
       {sq.div_round('sum(coalesce(l.lines, 0))', 'count(*)', 2, 'DECIMAL(10,2)')} AS lines_per_order,
       {sq.div_round('sum(coalesce(l.units, 0))', 'count(*)', 2, 'DECIMAL(10,2)')} AS units_per_order
FROM shop_orders o LEFT JOIN l ON o.order_id = l.order_id
WHERE o.{sq.LIVE} GROUP BY 1
"""
