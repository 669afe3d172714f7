"""What buyers and products will do next, learned from the orders up to a given day.

Both predictions read nothing dated on or after ``as_of``: the past is cut there
first, and everything they learn comes from comparing earlier stretches of that past.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.operators.ranking import cut_lineage
from storelens.plans.sales import live_orders, sold_by_product
from storelens.sources.tables import Store

#: Days without an order after which a buyer counts as lost, and how many such spans the past is cut into.
CHURN_DAYS = 90
PAST_SPANS = 4
#: Units of an average product that are added to each product's own sales of the last year.
PRIOR_UNITS = 3


def churn_scores(store: Store, as_of: str | dt.date) -> DataFrame:
    """Recency, frequency, spend and the chance that each buyer places no live order in the next CHURN_DAYS days.

    A logistic regression learns from the same buyers as they were one to PAST_SPANS
    spans earlier, when it is known whether they came back.  Besides recency,
    frequency and spend it sees how long they have been buying, how many orders are
    recent, and how the time since the last order compares with their usual gap.
    With too short a past to learn from, the chance grows with recency alone.

    Returns customer_id, recency_days, frequency (order ids), monetary (whole amount,
    null if no order has one) and churn_probability.
    """
    day = dt.date.fromisoformat(str(as_of))
    orders = cut_lineage(
        live_orders(store)
        .where((F.col("order_date") < F.lit(day)) & F.col("customer_id").isNotNull())
        .groupBy("customer_id", "order_id")
        .agg(F.max("order_date").alias("on_day"), F.sum("total_amount").alias("amount"))
    )
    now = _buyers(orders, [day])
    past = cut_lineage(_buyers(orders, [day - dt.timedelta(CHURN_DAYS * k) for k in range(1, PAST_SPANS + 1)]))
    names = list(_signals())
    assembler = VectorAssembler(inputCols=names, outputCol="signals")
    outcomes = past.agg(F.min("lost").alias("low"), F.max("lost").alias("high")).first()
    if outcomes.low == outcomes.high:  # nobody, or all alike
        scored = now.withColumn("chance", F.col("recency_days") / (F.col("recency_days") + CHURN_DAYS))
    else:
        model = LogisticRegression(featuresCol="signals", labelCol="lost", regParam=1e-3).fit(
            assembler.transform(past.select("lost", *(c.alias(n) for n, c in _signals().items())))
        )
        signals = assembler.transform(now.select("*", *(c.alias(n) for n, c in _signals().items())))
        scored = model.transform(signals).withColumn("chance", vector_to_array("probability")[1])
    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        F.round("monetary", 0).cast("decimal(22,0)").alias("monetary"),
        F.round("chance", 9).alias("churn_probability"),  # the order of additions leaves traces further down
    )


def _buyers(orders: DataFrame, days: list[dt.date]) -> DataFrame:
    """Every buyer as known on each of ``days``, with ``lost`` = 1.0 if no order follows within CHURN_DAYS."""
    seen = orders.withColumn("as_of", F.explode(F.array(*[F.lit(d) for d in days])))
    age = F.datediff("as_of", "on_day")
    known = age > 0
    return (
        seen.where(age > -CHURN_DAYS)
        .groupBy("customer_id", "as_of")
        .agg(
            F.min(F.when(known, age)).alias("recency_days"),
            F.max(F.when(known, age)).alias("since"),
            F.count(F.when(known, 1)).alias("frequency"),
            F.count(F.when(known & (age <= CHURN_DAYS), 1)).alias("recent"),
            F.count(F.when(known & (age <= 2 * CHURN_DAYS), 1)).alias("half_year"),
            F.sum(F.when(known, F.col("amount"))).alias("monetary"),
            F.min(F.when(~known, 0.0).otherwise(1.0)).alias("lost"),
        )
        .where(F.col("frequency") > 0)
    )


def _signals() -> dict[str, Column]:
    """What the regression sees of a buyer."""
    usual_gap = (F.col("since") - F.col("recency_days") + CHURN_DAYS) / F.col("frequency")
    return {
        "log_recency": F.log1p("recency_days"),
        "log_frequency": F.log1p("frequency"),
        "log_since": F.log1p("since"),
        "log_recent": F.log1p("recent"),
        "log_half_year": F.log1p("half_year"),
        "log_spend": F.log1p(F.greatest(F.coalesce(F.col("monetary").cast("double"), F.lit(0.0)), F.lit(0.0))),
        "orders_per_day": F.col("frequency") / (F.col("since") + CHURN_DAYS),
        "overdue": F.log1p(F.col("recency_days") / usual_gap),
    }


def demand_forecast(store: Store, as_of: str | dt.date, months: int = 3) -> DataFrame:
    """Expected units per product for ``months`` calendar months, the month of ``as_of`` first.

    Three figures are multiplied: the store's mean monthly units of the last three
    months; how the month to come compared with the three months before the same day
    a year earlier (1 without such a year); and the product's share of the last
    twelve months, in which products that rarely sell lean towards the mean product.
    Season and level thus come from all products together, which a single product's
    few sales could not show.

    Returns product_id, month ('yyyy-MM') and expected_units for every product with a
    sold line before ``as_of``.  Orders without a date are left out.
    """
    day = dt.date.fromisoformat(str(as_of))
    past = store.orders.where(F.col("order_date") < F.lit(day))
    ago = day.year * 12 + day.month - F.year("order_date") * 12 - F.month("order_date")
    sold = sold_by_product(store.with_tables(orders=past), ago=ago)
    of_product = cut_lineage(
        sold.groupBy("product_id").agg(
            *[F.sum(F.when(F.col("ago") == m, F.col("units"))).alias(f"ago_{m}") for m in range(16)],
            F.sum(F.when(F.col("ago") <= 12, F.col("units"))).alias("year"),
        )
    )
    columns = [c for c in of_product.columns if c != "product_id"]
    row = of_product.agg(F.count(F.lit(1)).alias("products"), *[F.sum(c).alias(c) for c in columns]).first()
    total = {c: max(float(row[c] or 0), 0.0) for c in columns}
    level = sum(total[f"ago_{m}"] for m in (1, 2, 3)) / 3
    year_before = sum(total[f"ago_{m}"] for m in (13, 14, 15)) / 3

    forecasts = []
    for ahead in range(months):
        same_month = total[f"ago_{12 - ahead % 12}"]
        season = same_month / year_before if same_month and year_before else 1.0
        month = (day.year * 12 + day.month - 1 + ahead) // 12, (day.month - 1 + ahead) % 12 + 1
        forecasts.append(F.struct(F.lit("%04d-%02d" % month).alias("month"), F.lit(season * level).alias("all_units")))
    own = F.greatest(F.coalesce("year", F.lit(0)), F.lit(0)) + PRIOR_UNITS
    share = own / F.lit(total["year"] + PRIOR_UNITS * row.products)
    return of_product.select("product_id", share.alias("share"), F.inline(F.array(*forecasts))).select(
        "product_id", "month", (F.col("share") * F.col("all_units")).alias("expected_units")
    )
