"""One table of sales with all subtotals, for dashboards that filter and never join."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators.joins import sized_broadcast
from stratum.plans.jobs import published_star
from stratum.plans.schemas import MONEY_SUM
from stratum.plans.sqltext import star_ctes, with_ctes

LEVELS = ["period", "category_english", "state", "all_categories", "all_states"]


def _at_every_level(rows: DataFrame) -> DataFrame:
    """Each row of ``month, category_english, state`` at its 12 levels, in the partition it is in."""
    levels = [
        F.struct(period.alias("period"), F.when(~every_category, F.col("category_english")).alias("category_english"),
                 F.when(~every_state, F.col("state")).alias("state"), every_category.alias("all_categories"), every_state.alias("all_states"))
        for period in (F.col("month"), F.left("month", F.lit(4)), F.lit("all"))
        for every_category in (F.lit(False), F.lit(True)) for every_state in (F.lit(False), F.lit(True))
    ]
    rest = [c for c in rows.columns if c not in ("month", "category_english", "state")]
    return rows.select(*rest, F.inline(F.array(*levels)))


def sales_cube(star: Mapping[str, DataFrame]) -> DataFrame:
    """Lines, orders, persons and revenue by period, category and state, at each of 12 levels.

    ``period`` is a month, a year or ``all``; ``category_english`` is null for all
    categories; ``state`` is null for all states with ``all_states``, and for
    customers without a state otherwise.  Orders and persons are counted once in
    each row, so subtotals needn't be the sum of their parts.

    All lines of an order meet in one partition before the levels multiply them,
    and so do a person's, so each is counted there and only sums travel on.
    """
    days = star["dim_date"].select(F.col("date_key").alias("order_date_key"), F.date_format("full_date", "yyyy-MM").alias("month"))
    products = star["dim_products"].select("product_key", "category_english")
    customers = star["dim_customers"].select("customer_key", "state", "customer_unique_id")
    lines = star["fact_order_items"].select("order_id", "order_date_key", "product_key", "customer_key", "price")
    for dimension, key in ((days, "order_date_key"), (products, "product_key"), (customers, "customer_key")):
        lines = lines.join(sized_broadcast(dimension), key)
    places = ["month", "category_english", "state"]
    orders = _at_every_level(lines.select(*places, "order_id", "price").repartition("order_id"))
    orders = orders.groupBy("order_id", *LEVELS).agg(F.count("*").alias("items"), F.sum("price").alias("revenue"))
    orders = orders.groupBy(*LEVELS).agg(
        F.sum("items").alias("items"), F.count("order_id").alias("orders"), F.lit(0).cast("long").alias("persons"), F.sum("revenue").alias("revenue"))
    # a person's lines are brought together by place first, as one may have very many
    persons = lines.where("customer_unique_id IS NOT NULL").select(*places, "customer_unique_id").distinct()
    persons = _at_every_level(persons.repartition("customer_unique_id")).distinct()
    nothing = F.lit(0).cast("long")
    persons = persons.groupBy(*LEVELS).agg(nothing.alias("items"), nothing.alias("orders"), F.count("*").alias("persons"), F.lit(None).cast("decimal(38,2)").alias("revenue"))
    cube = orders.unionByName(persons).groupBy(*LEVELS).agg(
        *[F.sum(c).alias(c) for c in ("items", "orders", "persons")], F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
    return cube.select("period", "category_english", "state", "all_states", "items", "orders", "persons", "revenue")


def sales_cube_job(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Store the cube of a published star in its warehouse and return it as readers see it."""
    wh = published_star(spark, source_dir, run_time)
    wh.replace_table("sales_cube", lambda: sales_cube(wh.gold_tables()))
    return wh.table("sales_cube")


# Reference statement (DuckDB dialect, over the raw exports): every line in each of its 12 rows.
SALES_CUBE_SQL = with_ctes(star_ctes() + """,
sold AS (
  SELECT strftime(full_date, '%Y-%m') AS month, category_english AS category, c.state, customer_unique_id, order_id, price
  FROM fact JOIN dim_date ON order_date_key = date_key JOIN dim_products USING (product_key)
    JOIN dim_customers c USING (customer_key)),
levels AS (
  SELECT unnest([month, month[:4], 'all']) AS period, category, state, customer_unique_id, order_id, price FROM sold)""", """
SELECT period, CASE WHEN by_category THEN category END AS category_english, CASE WHEN by_state THEN state END AS state,
  NOT by_state AS all_states, count(*) AS items, count(DISTINCT order_id) AS orders,
  count(DISTINCT customer_unique_id) AS persons, CAST(sum(price) AS DECIMAL(20,2)) AS revenue
FROM levels, (VALUES (true), (false)) a(by_category), (VALUES (true), (false)) b(by_state)
GROUP BY ALL""")
