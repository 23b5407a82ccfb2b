"""Reports over the star schema and the cleaned layer.

Each report is a pure function of DataFrames; the ``*_job`` functions build the
inputs from an export (a first load, each order in its latest source row) and
return the report.  Revenue always sums ``price``: ``payment_value`` repeats the
order's total on each of its lines, so it is taken once per order where needed.
Every report is one or two aggregations; dimension joins broadcast the dimension
only behind a checked size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions.dates import month_start
from stratum.operators.joins import sized_broadcast
from stratum.plans.schemas import MONEY_SUM
from stratum.plans.silver import customer_rows, latest_order_rows
from stratum.plans.sqltext import missing, number0, star_ctes, with_ctes
from stratum.plans.star import Star, first_load
from stratum.runtime import resolve_run_time


def _revenue(c: str = "price") -> Column:
    return F.sum(c).cast(MONEY_SUM)


def _dim(star: Star, name: str, *cols: str) -> DataFrame:
    df = getattr(star, name).select(*cols)
    return sized_broadcast(df, star.dims.count(name))


def fact_with_calendar(star: Star) -> DataFrame:
    cal = sized_broadcast(
        star.dim_date.select(F.col("date_key").alias("order_date_key"), "full_date", "year", "quarter",
                             "month", "is_weekend"),
        star.dims.count("dim_date"),
    )
    return star.fact.join(cal, "order_date_key", "inner")


# ------------------------------------------------------------------ revenue
def monthly_category_revenue(star: Star) -> DataFrame:
    """Lines and revenue by purchase year, month and English category."""
    lines = fact_with_calendar(star).join(_dim(star, "dim_products", "product_key", "category_english"),
                                          "product_key")
    return lines.groupBy("year", "month", "category_english").agg(
        F.count(F.lit(1)).alias("items"), _revenue().alias("revenue")
    )


def seller_monthly_revenue(star: Star) -> DataFrame:
    """Revenue, freight, lines and distinct orders per seller and purchase month."""
    lines = fact_with_calendar(star).join(_dim(star, "dim_sellers", "seller_key", "seller_id"), "seller_key")
    return lines.groupBy("seller_id", "year", "month").agg(
        _revenue().alias("revenue"),
        _revenue("freight_value").alias("freight"),
        F.count(F.lit(1)).alias("items"),
        F.countDistinct("order_id").alias("orders"),
    )


def state_revenue(star: Star) -> DataFrame:
    """Revenue, distinct orders and distinct persons per customer state and year."""
    lines = fact_with_calendar(star).join(
        _dim(star, "dim_customers", "customer_key", "state", "customer_unique_id"), "customer_key"
    )
    return lines.groupBy("state", "year").agg(
        _revenue().alias("revenue"),
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("customer_unique_id").alias("persons"),
    )


def order_totals(star: Star) -> DataFrame:
    """One row per order of the fact: its payment total (taken once) and purchase month."""
    return fact_with_calendar(star).groupBy("order_id").agg(
        F.first("payment_value").alias("payment_value"),
        F.first("year").alias("year"),
        F.first("month").alias("month"),
    )


def order_value_by_month(star: Star) -> DataFrame:
    """Orders, payments taken once per order, average order value, unpaid orders."""
    per_order = order_totals(star)
    return per_order.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        _revenue("payment_value").alias("paid"),
        (F.sum("payment_value").cast("double") / F.count(F.lit(1))).alias("avg_order_value"),
        F.count_if(F.col("payment_value") == 0).alias("unpaid_orders"),
    )


def weekend_vs_weekday_sales(star: Star) -> DataFrame:
    """Revenue and lines on weekend days against weekdays, per year."""
    agg = fact_with_calendar(star).groupBy("year", "is_weekend").agg(
        F.count(F.lit(1)).alias("items"),
        _revenue().alias("revenue"),
        F.countDistinct("order_date_key").alias("days"),
    )
    return agg.withColumn("revenue_per_day", F.col("revenue").cast("double") / F.col("days"))


def basket_size_distribution(star: Star) -> DataFrame:
    """Orders by number of fact lines, with the mean number of distinct products."""
    per_order = star.fact.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("product_key").alias("distinct_products")
    )
    return per_order.groupBy("lines").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.col("distinct_products").cast("double")).alias("mean_distinct_products"),
    )


def freight_share_by_category(star: Star) -> DataFrame:
    """Freight as a share of price and mean product weight per English category."""
    lines = star.fact.join(
        _dim(star, "dim_products", "product_key", "category_english", "weight_g"), "product_key"
    )
    agg = lines.groupBy("category_english").agg(
        _revenue().alias("revenue"),
        _revenue("freight_value").alias("freight"),
        F.avg(F.col("weight_g").cast("double")).alias("mean_weight_g"),
    )
    share = F.when(F.col("revenue") != 0, F.col("freight").cast("double") / F.col("revenue").cast("double"))
    return agg.select("category_english", "revenue", "freight", share.alias("freight_share"), "mean_weight_g")


def top_sellers_by_revenue(star: Star, top: int = 10) -> DataFrame:
    """The ``top`` sellers by revenue over all time (ties to the smaller seller id)."""
    lines = star.fact.join(_dim(star, "dim_sellers", "seller_key", "seller_id"), "seller_key")
    per_seller = lines.groupBy("seller_id").agg(
        _revenue().alias("revenue"), F.countDistinct("order_id").alias("orders")
    )
    best = per_seller.orderBy(F.col("revenue").desc(), F.col("seller_id").asc()).limit(top)
    w = Window.orderBy(F.col("revenue").desc(), F.col("seller_id").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "seller_id", "revenue", "orders")


def top_products_per_category(star: Star, top: int = 3) -> DataFrame:
    """Per category the ``top`` products by lines, then revenue, then smaller product id."""
    lines = star.fact.join(
        _dim(star, "dim_products", "product_key", "product_id", "category_english"), "product_key"
    )
    per_product = lines.groupBy("category_english", "product_id").agg(
        F.count(F.lit(1)).alias("items"), _revenue().alias("revenue")
    )
    w = Window.partitionBy("category_english").orderBy(
        F.col("items").desc(), F.col("revenue").desc(), F.col("product_id").asc()
    )
    ranked = per_product.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select("category_english", "rank", "product_id", "items", "revenue")


# ----------------------------------------------------------- place and reach
def _lines_with_places(star: Star) -> DataFrame:
    sellers = _dim(star, "dim_sellers", "seller_key", "seller_id", F.col("state").alias("seller_state"))
    customers = _dim(star, "dim_customers", "customer_key", "customer_unique_id",
                     F.col("state").alias("customer_state"))
    return star.fact.join(sellers, "seller_key").join(customers, "customer_key")


def cross_state_shipments(star: Star) -> DataFrame:
    """Lines, revenue and mean freight from seller state to customer state."""
    agg = _lines_with_places(star).groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("items"),
        _revenue().alias("revenue"),
        F.avg(F.col("freight_value").cast("double")).alias("mean_freight"),
    )
    same = F.coalesce(F.col("seller_state") == F.col("customer_state"), F.lit(False))
    return agg.withColumn("same_state", same)


def delivery_delay_by_seller_state(star: Star) -> DataFrame:
    """Late-delivery rate and mean delay by seller and customer state, each (order, seller) once."""
    lines = _lines_with_places(star).where(F.col("delivery_delay_days").isNotNull())
    shipments = lines.select("order_id", "seller_key", "seller_state", "customer_state",
                             "delivery_delay_days").distinct()
    return shipments.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(F.col("delivery_delay_days") > 0).alias("late"),
        (F.count_if(F.col("delivery_delay_days") > 0) / F.count(F.lit(1))).alias("late_rate"),
        F.avg(F.col("delivery_delay_days").cast("double")).alias("mean_delay_days"),
    )


def seller_customer_reach(star: Star) -> DataFrame:
    """Distinct persons, customer states and orders per seller, and the seller's top state."""
    lines = _lines_with_places(star)
    reach = lines.groupBy("seller_id").agg(
        F.countDistinct("customer_unique_id").alias("persons"),
        F.countDistinct("customer_state").alias("states"),
        F.countDistinct("order_id").alias("orders"),
    )
    per_state = (
        lines.where(F.col("customer_state").isNotNull())
        .groupBy("seller_id", "customer_state")
        .agg(F.countDistinct("order_id").alias("n"))
    )
    top = per_state.groupBy("seller_id").agg(
        F.min_by("customer_state", F.struct(-F.col("n"), F.col("customer_state"))).alias("top_state")
    )
    return reach.join(top, "seller_id", "left").select("seller_id", "persons", "states", "orders", "top_state")


# ------------------------------------------------------------ cleaned orders
def _latest_timed_orders(cleaned) -> DataFrame:
    orders = latest_order_rows(cleaned["silver_orders"])
    return orders.where(F.col("order_purchase_timestamp").isNotNull())


def late_delivery_rate_by_month(cleaned) -> DataFrame:
    """Delivered orders per purchase month and the share delivered after the estimate."""
    o = _latest_timed_orders(cleaned).where(F.col("delivery_delay_days").isNotNull())
    p = F.col("order_purchase_timestamp")
    return o.groupBy(F.year(p).alias("year"), F.month(p).alias("month")).agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count_if(F.col("delivery_delay_days") > 0).alias("late"),
        (F.count_if(F.col("delivery_delay_days") > 0) / F.count(F.lit(1))).alias("late_rate"),
        F.max("delivery_delay_days").alias("p_delay_max"),
    )


def order_status_by_month(cleaned) -> DataFrame:
    """Orders per normalised status and purchase month."""
    p = F.col("order_purchase_timestamp")
    return _latest_timed_orders(cleaned).groupBy(
        F.year(p).alias("year"), F.month(p).alias("month"), "order_status"
    ).agg(F.count(F.lit(1)).alias("orders"))


def payment_type_mix(cleaned) -> DataFrame:
    """Share of orders and money per dominant payment type and purchase year."""
    orders = _latest_timed_orders(cleaned).select(
        "order_id", F.year("order_purchase_timestamp").alias("year")
    )
    paid = cleaned["silver_payments"].join(orders, "order_id", "inner")
    agg = paid.groupBy("year", "payment_type").agg(
        F.count(F.lit(1)).alias("orders"), _revenue("payment_value").alias("paid")
    )
    per_year = Window.partitionBy("year")
    return agg.withColumn("order_share", F.col("orders") / F.sum("orders").over(per_year))


def person_orders(cleaned, raw) -> DataFrame:
    """Latest-row orders with a purchase time, mapped to their person.

    An id with several persons takes the smallest; unmapped orders are left out.
    """
    persons = customer_rows(raw["bronze_customers"]).groupBy("customer_id").agg(
        F.min("customer_unique_id").alias("customer_unique_id")
    )
    orders = _latest_timed_orders(cleaned).select("order_id", "customer_id", "order_purchase_timestamp")
    return orders.join(persons, "customer_id", "inner")


def repeat_customer_rate(cleaned, raw) -> DataFrame:
    """Share of persons ordering more than once, per year of their first order."""
    per_person = person_orders(cleaned, raw).groupBy("customer_unique_id").agg(
        F.year(F.min("order_purchase_timestamp")).alias("first_year"),
        F.count(F.lit(1)).alias("n"),
    )
    return per_person.groupBy("first_year").agg(
        F.count(F.lit(1)).alias("persons"),
        F.count_if(F.col("n") >= 2).alias("repeat_persons"),
        (F.count_if(F.col("n") >= 2) / F.count(F.lit(1))).alias("repeat_rate"),
    )


def monthly_cohort_retention(cleaned, raw) -> DataFrame:
    """Per monthly cohort of first-time persons, how many order again in each later month."""
    po = person_orders(cleaned, raw).select(
        "customer_unique_id", month_start("order_purchase_timestamp").alias("m")
    )
    cohorts = po.groupBy("customer_unique_id").agg(F.min("m").alias("cohort_month"))
    active = po.distinct().join(cohorts, "customer_unique_id")
    active = active.withColumn("months_since", F.months_between("m", "cohort_month").cast("int"))
    counts = active.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_persons"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    out = counts.join(sizes, "cohort_month")
    return out.select(
        "cohort_month", "months_since", "active_persons", "cohort_size",
        (F.col("active_persons") / F.col("cohort_size")).alias("retention"),
    )


def installment_usage(raw) -> DataFrame:
    """Payments, value and orders per payment type and number of instalments."""
    from stratum.functions.parse import number_or_zero

    p = raw["bronze_payments"].where(F.col("order_id").isNotNull())
    agg = p.groupBy("payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(number_or_zero(F.col("payment_value"))).alias("_v"),
        F.countDistinct("order_id").alias("orders"),
    )
    value = F.round(F.col("_v"), 2).cast(MONEY_SUM)
    return agg.select("payment_type", "payment_installments", "payments", value.alias("value"), "orders")


# ----------------------------------------------------------------- slicing
def star_query_slice(
    star: Star,
    from_day: dt.date = dt.date(2023, 1, 1),
    to_day: dt.date = dt.date(2023, 12, 31),
    statuses: tuple[str, ...] = ("delivered",),
    customer_state: str | None = None,
    group_by: tuple[str, ...] = ("quarter", "seller_state"),
) -> DataFrame:
    """An ad-hoc slice: fact lines in a day range, with given statuses and customer state,
    joined to all four dimensions and grouped by the chosen attributes."""
    lo, hi = int(from_day.strftime("%Y%m%d")), int(to_day.strftime("%Y%m%d"))
    # The year bound lets the reader prune order_year partitions of a stored fact.
    fact = star.fact.where(
        F.col("order_year").between(from_day.year, to_day.year)
        & F.col("order_date_key").between(lo, hi)
        & F.col("order_status").isin(*statuses)
    )
    lines = fact.join(
        sized_broadcast(star.dim_date.select(F.col("date_key").alias("order_date_key"), "year", "quarter",
                                             "month", "is_weekend"), star.dims.count("dim_date")),
        "order_date_key",
    )
    lines = lines.join(_dim(star, "dim_sellers", "seller_key", F.col("state").alias("seller_state")),
                       "seller_key")
    customers = _dim(star, "dim_customers", "customer_key", F.col("state").alias("customer_state"))
    lines = lines.join(customers, "customer_key")
    if customer_state is not None:
        lines = lines.where(F.col("customer_state") == customer_state)
    lines = lines.join(_dim(star, "dim_products", "product_key", "category_english"), "product_key")
    return lines.groupBy(*group_by).agg(
        F.count(F.lit(1)).alias("items"), _revenue().alias("revenue"),
        _revenue("freight_value").alias("freight"),
    )


# ---------------------------------------------------------------- job wrappers
def _star_job(report):
    def job(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
        return report(first_load(spark, source_dir, resolve_run_time(run_time), rule="latest"))

    job.__name__ = f"{report.__name__}_job"
    job.__doc__ = f"{report.__doc__}\n\nRun over a first load of the export in ``source_dir``."
    return job


def _cleaned_job(report, with_raw: bool = False):
    def job(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
        from stratum.plans.exports import RetailExport
        from stratum.plans.star import cleaned_layer, raw_layer

        export = RetailExport(spark, source_dir)
        rt = resolve_run_time(run_time)
        raw = raw_layer(export, rt)
        cleaned = cleaned_layer(export, rt, raw)
        return report(cleaned, raw) if with_raw else report(cleaned)

    job.__name__ = f"{report.__name__}_job"
    job.__doc__ = f"{report.__doc__}\n\nRun over the cleaned layer of the export in ``source_dir``."
    return job


def _raw_job(report):
    def job(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
        from stratum.plans.exports import RetailExport
        from stratum.plans.star import raw_layer

        return report(raw_layer(RetailExport(spark, source_dir), resolve_run_time(run_time)))

    job.__name__ = f"{report.__name__}_job"
    job.__doc__ = f"{report.__doc__}\n\nRun over the raw layer of the export in ``source_dir``."
    return job


monthly_category_revenue_job = _star_job(monthly_category_revenue)
seller_monthly_revenue_job = _star_job(seller_monthly_revenue)
state_revenue_job = _star_job(state_revenue)
order_value_by_month_job = _star_job(order_value_by_month)
weekend_vs_weekday_sales_job = _star_job(weekend_vs_weekday_sales)
basket_size_distribution_job = _star_job(basket_size_distribution)
freight_share_by_category_job = _star_job(freight_share_by_category)
top_sellers_by_revenue_job = _star_job(top_sellers_by_revenue)
top_products_per_category_job = _star_job(top_products_per_category)
cross_state_shipments_job = _star_job(cross_state_shipments)
delivery_delay_by_seller_state_job = _star_job(delivery_delay_by_seller_state)
seller_customer_reach_job = _star_job(seller_customer_reach)
star_query_slice_job = _star_job(star_query_slice)
late_delivery_rate_by_month_job = _cleaned_job(late_delivery_rate_by_month)
order_status_by_month_job = _cleaned_job(order_status_by_month)
payment_type_mix_job = _cleaned_job(payment_type_mix)
repeat_customer_rate_job = _cleaned_job(repeat_customer_rate, with_raw=True)
monthly_cohort_retention_job = _cleaned_job(monthly_cohort_retention, with_raw=True)
installment_usage_job = _raw_job(installment_usage)


# --------------------------------------------------- reference statements (SQL)
_STAR = star_ctes()
_FACT_CAL = "fact f JOIN dim_date d ON d.date_key = f.order_date_key"

MONTHLY_CATEGORY_REVENUE_SQL = with_ctes(_STAR, f"""
SELECT d.year, d.month, p.category_english, count(*) AS items, CAST(sum(f.price) AS DECIMAL(20,2)) AS revenue
FROM {_FACT_CAL} JOIN dim_products p ON p.product_key = f.product_key
GROUP BY ALL""")

SELLER_MONTHLY_REVENUE_SQL = with_ctes(_STAR, f"""
SELECT s.seller_id, d.year, d.month, CAST(sum(f.price) AS DECIMAL(20,2)) AS revenue,
  CAST(sum(f.freight_value) AS DECIMAL(20,2)) AS freight, count(*) AS items, count(DISTINCT f.order_id) AS orders
FROM {_FACT_CAL} JOIN dim_sellers s ON s.seller_key = f.seller_key
GROUP BY ALL""")

STATE_REVENUE_SQL = with_ctes(_STAR, f"""
SELECT c.state, d.year, CAST(sum(f.price) AS DECIMAL(20,2)) AS revenue, count(DISTINCT f.order_id) AS orders,
  count(DISTINCT c.customer_unique_id) AS persons
FROM {_FACT_CAL} JOIN dim_customers c ON c.customer_key = f.customer_key
GROUP BY ALL""")

ORDER_VALUE_BY_MONTH_SQL = with_ctes(_STAR, f"""
SELECT year, month, count(*) AS orders, CAST(sum(payment_value) AS DECIMAL(20,2)) AS paid,
  CAST(sum(payment_value) AS DOUBLE) / count(*) AS avg_order_value,
  count(*) FILTER (WHERE payment_value = 0) AS unpaid_orders
FROM (SELECT DISTINCT f.order_id, f.payment_value, d.year, d.month FROM {_FACT_CAL})
GROUP BY ALL""")

WEEKEND_VS_WEEKDAY_SALES_SQL = with_ctes(_STAR, f"""
SELECT d.year, d.is_weekend, count(*) AS items, CAST(sum(f.price) AS DECIMAL(20,2)) AS revenue,
  count(DISTINCT f.order_date_key) AS days,
  CAST(sum(f.price) AS DOUBLE) / count(DISTINCT f.order_date_key) AS revenue_per_day
FROM {_FACT_CAL} GROUP BY ALL""")

BASKET_SIZE_DISTRIBUTION_SQL = with_ctes(_STAR, """
SELECT lines, count(*) AS orders, avg(CAST(distinct_products AS DOUBLE)) AS mean_distinct_products
FROM (SELECT order_id, count(*) AS lines, count(DISTINCT product_key) AS distinct_products FROM fact GROUP BY order_id)
GROUP BY lines""")

FREIGHT_SHARE_BY_CATEGORY_SQL = with_ctes(_STAR, """
SELECT p.category_english, CAST(sum(f.price) AS DECIMAL(20,2)) AS revenue,
  CAST(sum(f.freight_value) AS DECIMAL(20,2)) AS freight,
  CASE WHEN sum(f.price) <> 0 THEN CAST(sum(f.freight_value) AS DOUBLE) / CAST(sum(f.price) AS DOUBLE) END
    AS freight_share,
  avg(CAST(p.weight_g AS DOUBLE)) AS mean_weight_g
FROM fact f JOIN dim_products p ON p.product_key = f.product_key GROUP BY ALL""")

TOP_SELLERS_BY_REVENUE_SQL = with_ctes(_STAR, """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, seller_id) AS INTEGER) AS rank, seller_id, revenue, orders
FROM (SELECT s.seller_id, CAST(sum(f.price) AS DECIMAL(20,2)) AS revenue, count(DISTINCT f.order_id) AS orders
      FROM fact f JOIN dim_sellers s ON s.seller_key = f.seller_key GROUP BY ALL)
QUALIFY rank <= 10""")

TOP_PRODUCTS_PER_CATEGORY_SQL = with_ctes(_STAR, """
SELECT category_english, rank, product_id, items, revenue FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY category_english ORDER BY items DESC, revenue DESC, product_id)
    AS INTEGER) AS rank
  FROM (SELECT p.category_english, p.product_id, count(*) AS items, CAST(sum(f.price) AS DECIMAL(20,2)) AS revenue
        FROM fact f JOIN dim_products p ON p.product_key = f.product_key GROUP BY ALL))
WHERE rank <= 3""")

_PLACES = """fact f JOIN (SELECT seller_key, seller_id, state AS seller_state FROM dim_sellers) s
    ON s.seller_key = f.seller_key
  JOIN (SELECT customer_key, customer_unique_id, state AS customer_state FROM dim_customers) c
    ON c.customer_key = f.customer_key"""

CROSS_STATE_SHIPMENTS_SQL = with_ctes(_STAR, f"""
SELECT seller_state, customer_state, count(*) AS items, CAST(sum(price) AS DECIMAL(20,2)) AS revenue,
  avg(CAST(freight_value AS DOUBLE)) AS mean_freight, coalesce(seller_state = customer_state, false) AS same_state
FROM {_PLACES} GROUP BY ALL""")

DELIVERY_DELAY_BY_SELLER_STATE_SQL = with_ctes(_STAR, f"""
SELECT seller_state, customer_state, count(*) AS shipments, count(*) FILTER (WHERE delivery_delay_days > 0) AS late,
  (count(*) FILTER (WHERE delivery_delay_days > 0)) / count(*) AS late_rate,
  avg(CAST(delivery_delay_days AS DOUBLE)) AS mean_delay_days
FROM (SELECT DISTINCT f.order_id, f.seller_key, seller_state, customer_state, delivery_delay_days FROM {_PLACES}
      WHERE delivery_delay_days IS NOT NULL)
GROUP BY ALL""")

SELLER_CUSTOMER_REACH_SQL = with_ctes(_STAR + f""",
lines_p AS (SELECT * FROM {_PLACES}),
reach AS (SELECT seller_id, count(DISTINCT customer_unique_id) AS persons, count(DISTINCT customer_state) AS states,
  count(DISTINCT order_id) AS orders FROM lines_p GROUP BY seller_id),
top AS (SELECT seller_id, customer_state AS top_state FROM (
  SELECT seller_id, customer_state, row_number() OVER (PARTITION BY seller_id ORDER BY n DESC, customer_state) AS rn
  FROM (SELECT seller_id, customer_state, count(DISTINCT order_id) AS n FROM lines_p
        WHERE customer_state IS NOT NULL GROUP BY ALL)) WHERE rn = 1)""", """
SELECT r.seller_id, persons, states, orders, top_state FROM reach r LEFT JOIN top t USING (seller_id)""")

_TIMED = "(SELECT * FROM latest_orders WHERE order_purchase_timestamp IS NOT NULL)"

LATE_DELIVERY_RATE_BY_MONTH_SQL = with_ctes(_STAR, f"""
SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS year, CAST(month(order_purchase_timestamp) AS INTEGER)
    AS month, count(*) AS delivered, count(*) FILTER (WHERE delivery_delay_days > 0) AS late,
  (count(*) FILTER (WHERE delivery_delay_days > 0)) / count(*) AS late_rate, max(delivery_delay_days) AS p_delay_max
FROM {_TIMED} WHERE delivery_delay_days IS NOT NULL GROUP BY ALL""")

ORDER_STATUS_BY_MONTH_SQL = with_ctes(_STAR, f"""
SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS year, CAST(month(order_purchase_timestamp) AS INTEGER)
    AS month, order_status, count(*) AS orders
FROM {_TIMED} GROUP BY ALL""")

PAYMENT_TYPE_MIX_SQL = with_ctes(_STAR, f"""
SELECT year, payment_type, orders, paid, orders / sum(orders) OVER (PARTITION BY year) AS order_share FROM (
  SELECT CAST(year(o.order_purchase_timestamp) AS INTEGER) AS year, p.payment_type, count(*) AS orders,
    CAST(sum(p.payment_value) AS DECIMAL(20,2)) AS paid
  FROM silver_payments p JOIN {_TIMED} o ON o.order_id = p.order_id GROUP BY ALL)""")

_PERSON_ORDERS = f"""(SELECT o.order_id, pm.customer_unique_id, o.order_purchase_timestamp
  FROM {_TIMED} o JOIN person_map pm ON pm.customer_id = o.customer_id)"""

REPEAT_CUSTOMER_RATE_SQL = with_ctes(_STAR, f"""
SELECT first_year, count(*) AS persons, count(*) FILTER (WHERE n >= 2) AS repeat_persons,
  (count(*) FILTER (WHERE n >= 2)) / count(*) AS repeat_rate
FROM (SELECT customer_unique_id, CAST(year(min(order_purchase_timestamp)) AS INTEGER) AS first_year, count(*) AS n
      FROM {_PERSON_ORDERS} GROUP BY customer_unique_id)
GROUP BY first_year""")

MONTHLY_COHORT_RETENTION_SQL = with_ctes(_STAR, f"""
SELECT cohort_month, months_since, active_persons, cohort_size, active_persons / cohort_size AS retention FROM (
  SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.m) AS INTEGER) AS months_since,
    count(*) AS active_persons, any_value(z.cohort_size) AS cohort_size
  FROM (SELECT DISTINCT customer_unique_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS m
        FROM {_PERSON_ORDERS}) a
  JOIN (SELECT customer_unique_id, CAST(date_trunc('month', min(order_purchase_timestamp)) AS DATE) AS cohort_month
        FROM {_PERSON_ORDERS} GROUP BY ALL) c USING (customer_unique_id)
  JOIN (SELECT cohort_month, count(*) AS cohort_size FROM (
          SELECT customer_unique_id, CAST(date_trunc('month', min(order_purchase_timestamp)) AS DATE) AS cohort_month
          FROM {_PERSON_ORDERS} GROUP BY ALL) GROUP BY ALL) z USING (cohort_month)
  GROUP BY ALL)""")

INSTALLMENT_USAGE_SQL = f"""
SELECT payment_type, payment_installments, count(*) AS payments,
  CAST(round(sum({number0('v')}), 2) AS DECIMAL(20,2)) AS value, count(DISTINCT order_id) AS orders
FROM (SELECT {missing('order_id')} AS order_id, {missing('payment_type')} AS payment_type, payment_installments,
        {missing('payment_value')} AS v FROM src_payments)
WHERE order_id IS NOT NULL GROUP BY ALL"""

STAR_QUERY_SLICE_SQL = with_ctes(_STAR, """
SELECT d.quarter, s.state AS seller_state, count(*) AS items, CAST(sum(f.price) AS DECIMAL(20,2)) AS revenue,
  CAST(sum(f.freight_value) AS DECIMAL(20,2)) AS freight
FROM fact f JOIN dim_date d ON d.date_key = f.order_date_key JOIN dim_sellers s ON s.seller_key = f.seller_key
  JOIN dim_customers c ON c.customer_key = f.customer_key JOIN dim_products p ON p.product_key = f.product_key
WHERE f.order_date_key BETWEEN 20230101 AND 20231231 AND f.order_status IN ('delivered')
GROUP BY ALL""")
