"""Payments divided over order lines, so that money received adds up by product, category or seller."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.plans.exports import RetailExport
from stratum.plans.silver import distinct_lines
from stratum.plans.sqltext import cleaned_ctes, with_ctes
from stratum.plans.star import cleaned_layer
from stratum.runtime import resolve_run_time

LINE = ["order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"]


def payment_per_line(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Each order's payment total divided over its lines in proportion to price plus freight.

    Shares are whole cents; cents left over go one each to the lines whose share
    lost most by rounding down.  Lines worth nothing share equally.  A line of an
    unpaid order gets 0.00, and a payment without lines stands on a row of its own,
    so ``paid`` adds up to every order's total.  Both inputs meet by order, and the
    division needs no further shuffle.
    """
    lines = distinct_lines(items).select("order_id", *LINE)
    both = lines.join(payments.select("order_id", "payment_value"), "order_id", "full_outer")
    order = Window.partitionBy("order_id")
    whole = "decimal(20,0)"
    worth = F.greatest(F.coalesce((F.col("price") + F.col("freight_value")) * 100, F.lit(0)), F.lit(0)).cast(whole)
    both = both.withColumn("amount", F.abs(F.coalesce("payment_value", F.lit(0)) * 100).cast(whole)).withColumn("worth", worth)
    both = both.withColumn("weight", F.when(F.sum("worth").over(order) > 0, F.col("worth")).otherwise(F.lit(1).cast(whole)))
    both = both.withColumn("total", F.sum("weight").over(order))
    both = both.withColumns({"share": F.expr("amount * weight div total"), "lost": F.expr("amount * weight % total")})
    first = F.row_number().over(order.orderBy(F.desc("lost"), *LINE))
    spare = F.col("amount") - F.sum("share").over(order)
    cents = F.col("share") + F.when(first <= spare, 1).otherwise(0)
    paid = F.when(F.col("payment_value") < 0, -cents).otherwise(cents).cast("decimal(12,0)") / 100
    return both.select("order_id", *LINE, paid.cast("decimal(10,2)").alias("paid"))


def payment_per_line_job(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Every cleaned order line with its share of the order's payments."""
    cleaned = cleaned_layer(RetailExport(spark, source_dir), resolve_run_time(run_time))
    return payment_per_line(cleaned["silver_order_items"], cleaned["silver_payments"])


# Reference statement (DuckDB dialect, over the raw exports).
PAYMENT_PER_LINE_SQL = with_ctes(cleaned_ctes() + """,
lines AS (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
  FROM silver_order_items),
valued AS (
  SELECT *, greatest(coalesce(CAST((price + freight_value) * 100 AS HUGEINT), 0), 0) AS worth,
    CAST(abs(coalesce(payment_value, 0)) * 100 AS HUGEINT) AS amount
  FROM lines FULL JOIN (SELECT order_id, payment_value FROM silver_payments) USING (order_id)),
weighed AS (
  SELECT *, CASE WHEN sum(worth) OVER (PARTITION BY order_id) > 0 THEN worth ELSE 1 END AS weight FROM valued),
summed AS (SELECT *, CAST(sum(weight) OVER (PARTITION BY order_id) AS HUGEINT) AS total FROM weighed),
cut AS (SELECT *, amount * weight // total AS share, amount * weight % total AS lost FROM summed),
ranked AS (
  SELECT *, amount - sum(share) OVER (PARTITION BY order_id) AS spare,
    row_number() OVER (PARTITION BY order_id ORDER BY lost DESC, order_item_id NULLS FIRST, product_id NULLS FIRST,
      seller_id NULLS FIRST, shipping_limit_date NULLS FIRST, price NULLS FIRST, freight_value NULLS FIRST) AS place
  FROM cut)""", """
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
  CAST((share + CASE WHEN place <= spare THEN 1 ELSE 0 END) * CASE WHEN payment_value < 0 THEN -1 ELSE 1 END / 100.0
       AS DECIMAL(10,2)) AS paid
FROM ranked""")
