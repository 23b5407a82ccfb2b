"""The warehouse rules restated as portable SQL text (DuckDB dialect).

These statements are an independent description of what the cleaned layer, the star
schema and the reports contain.  They run over the raw export tables registered as
views under their export names and serve as an executable specification the Spark
jobs are tested against.  Helpers below return SQL fragments for the shared rules.
"""

from __future__ import annotations

from stratum.functions.parse import NUMBER_PATTERN, TIME_PATTERN
from stratum.functions.text import EDGE_SPACE, MISSING_TOKENS
from stratum.plans.schemas import CALENDAR_END, CALENDAR_START


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


_TOKENS = ", ".join(_q(t) for t in MISSING_TOKENS)


def missing(c: str) -> str:
    return f"(CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END)"


def strip(c: str) -> str:
    return f"regexp_replace({c}, {_q(EDGE_SPACE)}, '', 'g')"


def ts(c: str) -> str:
    s = strip(c)
    return f"(CASE WHEN regexp_matches({s}, {_q(TIME_PATTERN)}) THEN TRY_CAST({s} AS TIMESTAMP) END)"


def number(c: str) -> str:
    s = strip(c)
    kept = f"regexp_extract({s}, '^([+-]?[0-9]+(\\.[0-9]{{1,18}})?)', 1)"
    return f"(CASE WHEN regexp_matches({s}, {_q(NUMBER_PATTERN)}) THEN CAST({kept} AS DECIMAL(38,18)) END)"


def number0(c: str) -> str:
    return f"coalesce({number(c)}, CAST(0 AS DECIMAL(38,18)))"


def negative(c: str) -> str:
    s = strip(c)
    return (f"coalesce(regexp_matches({s}, {_q(NUMBER_PATTERN)}) AND starts_with({s}, '-') "
            f"AND regexp_matches({s}, '[1-9]'), false)")


def money(x: str) -> str:
    return f"CAST(round({x}, 2) AS DECIMAL(10,2))"


_TIMES = ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
          "order_delivered_customer_date", "order_estimated_delivery_date"]


def _run_time(run_time: str) -> str:
    return f"TIMESTAMP {_q(run_time)}"


def cleaned_ctes(run_time: str = "2025-01-01 02:00:00") -> str:
    """CTEs naming the six cleaned tables of a first load, plus helpers.

    Names: silver_orders, silver_order_items, customer_rows, silver_customers,
    silver_products, silver_payments, silver_sellers, latest_orders.
    """
    r = _run_time(run_time)
    times = ",\n    ".join(f"{ts(missing(c))} AS {c}" for c in _TIMES)
    return f"""
o_src AS (SELECT row_number() OVER () AS pos, * FROM src_orders),
silver_orders AS (
  SELECT order_id, customer_id, order_status, {", ".join(_TIMES)},
    CAST(floor(date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date)
               / 86400000000.0) AS INTEGER) AS delivery_delay_days,
    {r} AS _cleaned_at, pos
  FROM (SELECT pos, {missing('order_id')} AS order_id, {missing('customer_id')} AS customer_id,
    lower({strip(missing('order_status'))}) AS order_status,
    {times}
    FROM o_src)
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL),
latest_orders AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY pos DESC) AS rn
  FROM silver_orders) WHERE rn = 1),
i_src AS (SELECT {missing('order_id')} AS order_id, order_item_id, {missing('product_id')} AS product_id,
    {missing('seller_id')} AS seller_id, {missing('shipping_limit_date')} AS shipping_limit_date,
    {missing('price')} AS price, {missing('freight_value')} AS freight_value FROM src_order_items),
silver_order_items AS (
  SELECT order_id, order_item_id, product_id, seller_id, {ts('shipping_limit_date')} AS shipping_limit_date,
    {money(number0('price'))} AS price, {money(number0('freight_value'))} AS freight_value, {r} AS _cleaned_at
  FROM i_src WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND NOT {negative('price')}),
c_src AS (SELECT row_number() OVER () AS pos, * FROM src_customers),
customer_rows AS (
  SELECT pos, {missing('customer_id')} AS customer_id, {missing('customer_unique_id')} AS customer_unique_id,
    {missing('customer_zip_code_prefix')} AS zip_code_prefix,
    lower({strip(missing('customer_city'))}) AS city, upper({strip(missing('customer_state'))}) AS state
  FROM c_src),
silver_customers AS (
  SELECT customer_id, customer_unique_id, zip_code_prefix, city, state, {r} AS _cleaned_at FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY customer_id DESC, pos DESC) AS rn
    FROM customer_rows WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL) WHERE rn = 1),
person_map AS (
  SELECT customer_id, min(customer_unique_id) AS customer_unique_id FROM customer_rows
  WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL GROUP BY customer_id),
translations AS (SELECT {missing('product_category_name')} AS name,
    {missing('product_category_name_english')} AS english FROM src_categories),
p_src AS (SELECT {missing('product_id')} AS product_id, {missing('product_category_name')} AS category,
    {missing('product_weight_g')} AS w, {missing('product_length_cm')} AS l,
    {missing('product_height_cm')} AS h, {missing('product_width_cm')} AS wd FROM src_products),
silver_products AS (
  SELECT p.product_id, coalesce(t.english, 'unknown') AS category_english,
    {money(number0('p.w'))} AS weight_g, {money(number0('p.l'))} AS length_cm,
    {money(number0('p.h'))} AS height_cm, {money(number0('p.wd'))} AS width_cm, {r} AS _cleaned_at
  FROM p_src p LEFT JOIN translations t ON p.category IS NOT DISTINCT FROM t.name
  WHERE p.product_id IS NOT NULL),
pay_src AS (SELECT {missing('order_id')} AS order_id, {missing('payment_type')} AS payment_type,
    {number0(missing('payment_value'))} AS v FROM src_payments),
pay_vote AS (
  SELECT order_id, payment_type FROM (
    SELECT order_id, payment_type, row_number() OVER (PARTITION BY order_id ORDER BY count(*) DESC,
      payment_type ASC) AS rn
    FROM pay_src WHERE order_id IS NOT NULL AND payment_type IS NOT NULL GROUP BY order_id, payment_type)
  WHERE rn = 1),
silver_payments AS (
  SELECT s.order_id, v.payment_type, {money('s.total')} AS payment_value, {r} AS _cleaned_at
  FROM (SELECT order_id, sum(v) AS total FROM pay_src WHERE order_id IS NOT NULL GROUP BY order_id) s
  JOIN pay_vote v USING (order_id)),
s_src AS (SELECT row_number() OVER () AS pos, * FROM src_sellers),
silver_sellers AS (
  SELECT seller_id, zip_code_prefix, city, state, {r} AS _cleaned_at FROM (
    SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY pos) AS rn FROM (
      SELECT pos, {missing('seller_id')} AS seller_id, {missing('seller_zip_code_prefix')} AS zip_code_prefix,
        lower({strip(missing('seller_city'))}) AS city, upper({strip(missing('seller_state'))}) AS state
      FROM s_src) WHERE seller_id IS NOT NULL) WHERE rn = 1)"""


def star_ctes(run_time: str = "2025-01-01 02:00:00", resolve_customers: bool = False) -> str:
    """CTEs of the cleaned layer plus dim_date, the three dimensions and ``fact`` (latest rule)."""
    if resolve_customers:
        customer_join = """JOIN person_map pm ON pm.customer_id = lo.customer_id
    JOIN (SELECT customer_unique_id, arg_max(customer_key, customer_id) AS customer_key FROM dim_customers
          GROUP BY customer_unique_id) dc ON dc.customer_unique_id = pm.customer_unique_id"""
    else:
        customer_join = "JOIN dim_customers dc ON dc.customer_id = lo.customer_id"
    return cleaned_ctes(run_time) + f""",
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
    CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
    strftime(d, '%B') AS month_name, CAST(weekofyear(d) AS INTEGER) AS week, strftime(d, '%A') AS day_of_week,
    isodow(d) >= 6 AS is_weekend
  FROM generate_series(DATE {_q(str(CALENDAR_START))}, DATE {_q(str(CALENDAR_END))}, INTERVAL 1 DAY) t(d)),
dim_customers AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_key, customer_id,
    customer_unique_id, city, state, zip_code_prefix AS zip_prefix FROM silver_customers),
dim_products AS (
  SELECT CAST(row_number() OVER (ORDER BY product_id) AS BIGINT) AS product_key, product_id, category_english,
    weight_g, length_cm, height_cm, width_cm FROM silver_products),
dim_sellers AS (
  SELECT CAST(row_number() OVER (ORDER BY seller_id) AS BIGINT) AS seller_key, seller_id, city, state,
    zip_code_prefix AS zip_prefix FROM silver_sellers),
lines AS (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
  FROM silver_order_items),
candidates AS (
  SELECT DISTINCT li.order_id, li.order_item_id, dc.customer_key, dp.product_key, ds.seller_key,
    CAST(strftime(lo.order_purchase_timestamp, '%Y%m%d') AS INTEGER) AS order_date_key,
    li.price, li.freight_value, coalesce(sp.payment_value, CAST(0 AS DECIMAL(10,2))) AS payment_value,
    lo.order_status, lo.delivery_delay_days, CAST(year(lo.order_purchase_timestamp) AS INTEGER) AS order_year
  FROM lines li JOIN latest_orders lo ON lo.order_id = li.order_id
    {customer_join}
    JOIN dim_products dp ON dp.product_id = li.product_id
    JOIN dim_sellers ds ON ds.seller_id = li.seller_id
    LEFT JOIN silver_payments sp ON sp.order_id = li.order_id
  WHERE lo.order_purchase_timestamp IS NOT NULL),
fact AS (
  SELECT CAST(row_number() OVER (ORDER BY order_id, order_item_id) AS BIGINT) AS order_item_key, *
  FROM candidates)"""


def with_ctes(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"
