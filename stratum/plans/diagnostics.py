"""Diagnostics that explain what the warehouse rules do to the data.

Which raw rows cleaning drops and why, which source keys repeat, which order rows the
high-water mark will never load, how cleaned lines are lost on the way into the fact,
and which candidate fact rows break a star-schema rule.  All are aggregations or
anti/left joins; none collects rows to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.dates import date_key, ntz_literal
from stratum.functions.parse import coerce_timestamp, is_negative_number, number_or_limit
from stratum.operators import runlog
from stratum.operators.dedup import dedup_keep_first, dedup_keep_last, duplicate_keys
from stratum.operators.joins import rows_with_keys, sized_broadcast
from stratum.operators.quality import Check, run_checks
from stratum.plans import gold
from stratum.plans.exports import RetailExport
from stratum.plans.schemas import MONEY_SUM, RAW, RAW_TABLES
from stratum.plans.silver import SOURCE_POS, clean_order_items, clean_payments, customer_rows, distinct_lines, latest_order_rows
from stratum.plans.star import cleaned_layer, first_load, raw_layer
from stratum.plans.sqltext import cleaned_ctes, missing, negative, number0, star_ctes, ts, with_ctes
from stratum.runtime import ensure_checkpoint_dir, resolve_run_time

# Natural key of each export, as the source system defines it.
SOURCE_KEYS = {
    "src_orders": ["order_id"],
    "src_order_items": ["order_id", "order_item_id"],
    "src_customers": ["customer_id"],
    "src_products": ["product_id"],
    "src_payments": ["order_id", "payment_sequential"],
    "src_sellers": ["seller_id"],
    "src_categories": ["product_category_name"],
}


def _layers(spark: SparkSession, source_dir: str, run_time: dt.datetime | None):
    export = RetailExport(spark, source_dir)
    rt = resolve_run_time(run_time)
    raw = raw_layer(export, rt)
    return export, raw, cleaned_layer(export, rt, raw)


def _raw(raw: Mapping[str, DataFrame], export: str) -> DataFrame:
    return raw[RAW_TABLES[export]]


# ------------------------------------------------------------ repeated keys
def duplicate_source_keys(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per export, key values held by two or more rows, with rows and distinct whole rows."""
    parts = []
    for export, keys in SOURCE_KEYS.items():
        df = _raw(raw, export)
        columns = RAW[export].fieldNames()
        keyed = df.dropna(subset=keys).select(
            F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key_value"),
            F.struct(*columns).alias("_row"),
        )
        agg = keyed.groupBy("key_value").agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("_row").alias("distinct_rows")
        )
        parts.append(agg.where(F.col("rows") >= 2).select(
            F.lit(export).alias("table_name"), "key_value", "rows", "distinct_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------- cleaning rejects
def _row_text(export: str) -> F.Column:
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in RAW[export].fieldNames()])


def _reject(df: DataFrame, export: str, reason) -> DataFrame:
    reason_col = reason if isinstance(reason, F.Column) else F.lit(reason)
    return df.select(F.lit(export).alias("table_name"), reason_col.alias("reason"),
                     _row_text(export).alias("row_text"))


def cleaning_rejects(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Every raw row the cleaning rules drop, with its table and the rule."""
    orders = _raw(raw, "src_orders")
    out = _reject(orders.where(F.col("order_id").isNull() | F.col("customer_id").isNull()),
                  "src_orders", "missing_key")

    items = _raw(raw, "src_order_items")
    missing_item = F.col("order_id").isNull() | F.col("product_id").isNull()
    out = out.unionByName(_reject(items.where(missing_item), "src_order_items", "missing_key"))
    out = out.unionByName(_reject(items.where(~missing_item & is_negative_number(F.col("price"))),
                                  "src_order_items", "negative_price"))

    customers = _raw(raw, "src_customers")
    out = out.unionByName(_reject(
        customers.where(F.col("customer_id").isNull() | F.col("customer_unique_id").isNull()),
        "src_customers", "missing_key"))
    complete = customers.where(F.col("customer_id").isNotNull() & F.col("customer_unique_id").isNotNull())
    # most persons have one row, so only the rows of the others are compared
    ensure_checkpoint_dir(customers.sparkSession)
    several = duplicate_keys(complete, ["customer_unique_id"]).select("customer_unique_id").checkpoint()
    complete = rows_with_keys(complete, several, "customer_unique_id")
    rows = customer_rows(complete).select("customer_unique_id", "customer_id", SOURCE_POS)
    kept = dedup_keep_last(rows, ["customer_unique_id"], ["customer_id", SOURCE_POS]).select(SOURCE_POS)
    out = out.unionByName(_reject(complete.join(kept, SOURCE_POS, "left_anti"), "src_customers",
                                  "duplicate_person"))

    products = _raw(raw, "src_products")
    out = out.unionByName(_reject(products.where(F.col("product_id").isNull()), "src_products", "missing_key"))

    payments = _raw(raw, "src_payments")
    out = out.unionByName(_reject(payments.where(F.col("order_id").isNull()), "src_payments", "missing_key"))
    typed = payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count("payment_type").alias("_typed"))
    untyped_orders = typed.where(F.col("_typed") == 0).select("order_id")
    untyped = payments.where(F.col("payment_type").isNull())  # few, so that the join moves little
    out = out.unionByName(_reject(untyped.join(untyped_orders, "order_id", "left_semi"), "src_payments",
                                  "no_payment_type"))

    sellers = _raw(raw, "src_sellers")
    out = out.unionByName(_reject(sellers.where(F.col("seller_id").isNull()), "src_sellers", "missing_key"))
    present = sellers.where(F.col("seller_id").isNotNull())
    first = dedup_keep_first(present.select("seller_id", SOURCE_POS), ["seller_id"], [SOURCE_POS])
    out = out.unionByName(_reject(present.join(first.select(SOURCE_POS), SOURCE_POS, "left_anti"),
                                  "src_sellers", "duplicate_seller"))
    return out


# ----------------------------------------------------------- mark diagnostics
def skipped_order_rows(raw_orders: DataFrame, runs: DataFrame, table: str = "bronze_orders") -> DataFrame:
    """Source order rows the strict high-water mark will never load, with the reason."""
    chosen = runlog.latest_run_per_table(runs, table).first()
    mark = chosen["watermark_value"] if chosen is not None else None
    if mark is None:
        return raw_orders.select("order_id", "order_purchase_timestamp",
                                 F.lit(None).cast("string").alias("reason")).limit(0)
    m = ntz_literal(mark)
    t = coerce_timestamp(F.col("order_purchase_timestamp"))
    reason = F.when(t.isNull(), "no_time").when(t == m, "tie").when(t < m, "before_mark")
    return raw_orders.select("order_id", "order_purchase_timestamp", reason.alias("reason")).where(
        F.col("reason").isNotNull())


# Rows of one source file handled together when ordering the rows of one order; an
# order with more rows is split into runs of this size, ordered separately and then
# stitched, so a very hot order never lands whole in one task.
ORDER_SCAN_CHUNK_ROWS = 1_000_000


def order_status_history(cleaned: Mapping[str, DataFrame]) -> DataFrame:
    """Per order: first and current status, status changes in arrival order, rows, delivery time.

    Rows are ordered by source position within (order, chunk of source rows);
    each chunk is summarised (first/last status, changes inside it) and the
    chunk summaries of an order -- a handful, bounded by its rows divided by the
    chunk size -- are stitched in position order, adding one change wherever a
    chunk ends with a status different from the next chunk's first.
    """
    from pyspark.sql import Window

    pos = F.col(SOURCE_POS)
    orders = cleaned["silver_orders"].select("order_id", "order_status", "order_delivered_customer_date",
                                             SOURCE_POS)
    chunk = F.struct(pos["file"], pos["block"], F.floor(pos["row"] / ORDER_SCAN_CHUNK_ROWS))
    orders = orders.withColumn("_chunk", chunk)
    w = Window.partitionBy("order_id", "_chunk").orderBy(SOURCE_POS)
    first_row = F.row_number().over(w) == 1
    changed = F.when(first_row, 0).when(F.lag("order_status").over(w).eqNullSafe(F.col("order_status")), 0) \
        .otherwise(1)
    parts = orders.withColumn("_changed", changed).groupBy("order_id", "_chunk").agg(
        F.min(SOURCE_POS).alias("p"),
        F.min_by("order_status", SOURCE_POS).alias("first_status"),
        F.max_by("order_status", SOURCE_POS).alias("last_status"),
        F.sum("_changed").cast("long").alias("changes"),
        F.count(F.lit(1)).alias("rows"),
        F.max_by("order_delivered_customer_date", SOURCE_POS).alias("delivered_at"),
    )
    stitched = parts.groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.struct("p", "first_status", "last_status", "changes", "rows",
                                             "delivered_at"))).alias("_parts"))
    arr = F.col("_parts")
    n = F.size(arr)
    inner = F.aggregate(arr, F.lit(0).cast("long"), lambda acc, x: acc + x["changes"])
    rows = F.aggregate(arr, F.lit(0).cast("long"), lambda acc, x: acc + x["rows"])
    seams = F.aggregate(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))), F.lit(0).cast("long"),
        lambda acc, i: acc + F.when((i < n) & ~arr[i - 1]["last_status"].eqNullSafe(arr[i]["first_status"]),
                                    1).otherwise(0))
    return stitched.select(
        "order_id",
        arr[0]["first_status"].alias("first_status"),
        F.element_at(arr, -1)["last_status"].alias("current_status"),
        (inner + seams).alias("changes"),
        rows.alias("rows"),
        F.element_at(arr, -1)["delivered_at"].alias("delivered_at"),
    )


# ------------------------------------------------------- the way into the fact
def fact_drop_reasons(cleaned: Mapping[str, DataFrame], dims: gold.Dimensions) -> DataFrame:
    """Cleaned lines by the first fact rule that drops them (or 'kept'), with price sums."""
    orders = latest_order_rows(cleaned["silver_orders"]).select(
        "order_id", F.col("customer_id").alias("_cust"), F.col("order_purchase_timestamp").alias("_t"),
        F.lit(True).alias("_has_order"))
    lines = cleaned["silver_order_items"].select("order_id", "product_id", "seller_id", "price")
    lines = lines.join(orders, "order_id", "left")
    cust = dims.dim_customers.select(F.col("customer_id").alias("_cust"), F.lit(True).alias("_has_c"))
    prod = dims.dim_products.select("product_id", F.lit(True).alias("_has_p"))
    sell = dims.dim_sellers.select("seller_id", F.lit(True).alias("_has_s"))
    lines = lines.join(cust, "_cust", "left").join(prod, "product_id", "left").join(sell, "seller_id", "left")
    reason = (
        F.when(F.col("_has_order").isNull(), "no_order")
        .when(F.col("_t").isNull(), "no_purchase_time")
        .when(F.col("_has_c").isNull(), "customer_not_in_dimension")
        .when(F.col("_has_p").isNull(), "no_product")
        .when(F.col("_has_s").isNull(), "no_seller")
        .otherwise("kept")
    )
    return lines.groupBy(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").cast(MONEY_SUM).alias("price"))


def orphan_fact_rows(cleaned: Mapping[str, DataFrame], dims: gold.Dimensions) -> DataFrame:
    """Candidate lines (latest rule, before dimension joins) and each dimension they fail."""
    orders = latest_order_rows(cleaned["silver_orders"]).select(
        "order_id", "customer_id", F.col("order_purchase_timestamp").alias("_t"))
    lines = distinct_lines(cleaned["silver_order_items"]).select("order_id", "order_item_id", "product_id", "seller_id")
    base = lines.join(orders, "order_id", "inner").withColumn("_dk", date_key(F.col("_t")))
    cust = dims.dim_customers.select("customer_id", F.lit(True).alias("_c"))
    prod = dims.dim_products.select("product_id", F.lit(True).alias("_p"))
    sell = dims.dim_sellers.select("seller_id", F.lit(True).alias("_s"))
    cal = sized_broadcast(dims.dim_date.select(F.col("date_key").alias("_dk"), F.lit(True).alias("_d")),
                          dims.count("dim_date"))
    joined = base.join(cust, "customer_id", "left").join(prod, "product_id", "left") \
        .join(sell, "seller_id", "left").join(cal, "_dk", "left")
    failures = F.array(
        F.when(F.col("_c").isNull(), F.struct(F.lit("customer").alias("d"), F.col("customer_id").alias("k"))),
        F.when(F.col("_p").isNull(), F.struct(F.lit("product").alias("d"), F.col("product_id").alias("k"))),
        F.when(F.col("_s").isNull(), F.struct(F.lit("seller").alias("d"), F.col("seller_id").alias("k"))),
        F.when(F.col("_d").isNull(), F.struct(F.lit("date").alias("d"), F.col("_dk").cast("string").alias("k"))),
    )
    exploded = joined.select("order_id", "order_item_id", F.explode(failures).alias("_f")).where(
        F.col("_f").isNotNull())
    return exploded.select("order_id", "order_item_id", F.col("_f.d").alias("dimension"),
                           F.col("_f.k").alias("natural_key"))


def fact_constraint_violations(cleaned: Mapping[str, DataFrame], spark: SparkSession) -> DataFrame:
    """Five star-schema rules counted on the plain fact candidates before publishing.

    ``money_range`` needs lines and payments whose money isn't yet held to its column's size.
    """
    sources = {t: gold.dimension_source(t, cleaned[s]) for t, s in
               (("dim_customers", "silver_customers"), ("dim_products", "silver_products"),
                ("dim_sellers", "silver_sellers"))}
    # Candidate dimensions may repeat natural keys here (that is one of the rules
    # counted); the lookups use each key once, so that repeats multiply no candidate.
    # Ids and candidates are each worked out once, as several rules and look-ups read them.
    ensure_checkpoint_dir(spark)
    keyed = {}
    for t, df in sources.items():
        natural = gold.DIMENSIONS[t]["natural"]
        sources[t] = df = df.select(natural).checkpoint()
        keyed[t] = df.select(natural).distinct().withColumn(gold.DIMENSIONS[t]["key"], F.xxhash64(natural))
    dim_date = gold.build_dim_date(spark)
    dims = gold.Dimensions(dim_date, keyed["dim_customers"], keyed["dim_products"], keyed["dim_sellers"])
    cands = gold.fact_candidates(cleaned["silver_order_items"], cleaned["silver_orders"],
                                 cleaned["silver_payments"], dims, "plain").checkpoint()
    limit = F.lit(100000000)
    out_of_range = F.greatest(*[F.abs(F.col(c)) >= limit for c in ("price", "freight_value", "payment_value")])

    def repeated(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).count().where(F.col("count") > 1).select(F.lit(1).alias("x"))

    dup_dims = repeated(sources["dim_customers"], "customer_id").unionByName(
        repeated(sources["dim_products"], "product_id")).unionByName(
        repeated(sources["dim_sellers"], "seller_id")).unionByName(repeated(dim_date, "date_key"))
    checks = [
        Check("pk_null", "gold", "candidates",
              F.count_if(F.col("order_id").isNull() | F.col("order_item_id").isNull())),
        Check("pk_duplicate", "gold", "candidates", lambda t: t["candidates"].groupBy(
            "order_id", "order_item_id").count().agg(F.count_if(F.col("count") > 1))),
        Check("fk_date", "gold", "candidates", lambda t: t["candidates"].join(
            sized_broadcast(dim_date.select(F.col("date_key").alias("order_date_key"))), "order_date_key",
            "left_anti").agg(F.count(F.lit(1)))),
        Check("dim_unique", "gold", "dims", lambda t: t["dims"].agg(F.count(F.lit(1)))),
        Check("money_range", "gold", "candidates", F.count_if(F.coalesce(out_of_range, F.lit(False)))),
    ]
    report = run_checks(spark, checks, {"candidates": cands, "dims": dup_dims}, raise_on_failure=False)
    return report.select(F.col("check").alias("rule"), F.col("observed").alias("violations"), "passed")


# ------------------------------------------------------------ reconciliation
def order_payment_mismatch(cleaned: Mapping[str, DataFrame]) -> DataFrame:
    """Orders whose payment total differs from the price plus freight of their lines."""
    cols = ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
            "freight_value"]
    lines = cleaned["silver_order_items"].select(*cols).distinct()
    items = lines.groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).cast(MONEY_SUM).alias("items_total"))
    paid = cleaned["silver_payments"].select("order_id", F.col("payment_value").cast(MONEY_SUM).alias("paid"))
    both = items.join(paid, "order_id", "full_outer")
    zero = F.lit(0).cast(MONEY_SUM)
    both = both.select("order_id", F.coalesce("items_total", zero).alias("items_total"),
                       F.coalesce("paid", zero).alias("paid"))
    return both.where(F.col("items_total") != F.col("paid")).withColumn(
        "difference", (F.col("paid") - F.col("items_total")).cast(MONEY_SUM))


def category_translation_gaps(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Category texts of products that match no translation name exactly, with product counts."""
    products = _raw(raw, "src_products").where(F.col("product_id").isNotNull())
    names = _raw(raw, "src_categories").select(F.col("product_category_name").alias("_name")).distinct()
    per_category = products.groupBy("product_category_name").agg(F.count(F.lit(1)).alias("products"))
    gaps = per_category.join(sized_broadcast(names), F.col("product_category_name").eqNullSafe(F.col("_name")),
                             "left_anti")
    return gaps.select("product_category_name", "products")


def customer_multi_id_report(raw: Mapping[str, DataFrame], cleaned: Mapping[str, DataFrame]) -> DataFrame:
    """Persons with several customer ids: ids, orders, orders the default fact loses, kept id."""
    rows = customer_rows(_raw(raw, "src_customers")).select("customer_id", "customer_unique_id").distinct()
    multi = rows.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("ids")).where(F.col("ids") >= 2)
    kept = cleaned["silver_customers"].select("customer_unique_id", F.col("customer_id").alias("kept_id"))
    orders = latest_order_rows(cleaned["silver_orders"]).select("order_id", "customer_id")
    person_orders = rows.join(multi.select("customer_unique_id"), "customer_unique_id", "left_semi") \
        .join(orders, "customer_id", "inner").join(kept, "customer_unique_id", "left")
    counts = person_orders.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(~F.col("customer_id").eqNullSafe(F.col("kept_id"))).alias("lost_orders"),
    )
    out = multi.join(counts, "customer_unique_id", "left").join(kept, "customer_unique_id", "left")
    return out.select("customer_unique_id", "ids", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                      F.coalesce("lost_orders", F.lit(0)).cast("long").alias("lost_orders"), "kept_id")


# ------------------------------------------------------------------- jobs
def duplicate_source_keys_job(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None):
    """Repeated natural keys in each export."""
    return duplicate_source_keys(_layers(spark, source_dir, run_time)[1])


def cleaning_rejects_job(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None):
    """Every raw row the cleaning jobs drop, with the rule."""
    return cleaning_rejects(_layers(spark, source_dir, run_time)[1])


def skipped_order_rows_job(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None):
    """Source order rows the mark of the latest successful orders load will never load."""
    export, raw, _ = _layers(spark, source_dir, run_time)
    return skipped_order_rows(raw["bronze_orders"], export.load_runs())


def order_status_history_job(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None):
    """Status changes of every order in arrival order."""
    return order_status_history(_layers(spark, source_dir, run_time)[2])


def fact_drop_reasons_job(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None):
    """How many cleaned lines and how much price each fact rule drops."""
    star = first_load(spark, source_dir, run_time, rule="latest")
    return fact_drop_reasons(star.silver, star.dims)


def orphan_fact_rows_job(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None):
    """Candidate fact lines whose dimension keys do not resolve."""
    star = first_load(spark, source_dir, run_time, rule="latest")
    return orphan_fact_rows(star.silver, star.dims)


def fact_constraint_violations_job(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None):
    """Counts of fact candidates breaking each star-schema rule."""
    _, raw, cleaned = _layers(spark, source_dir, run_time)
    at = resolve_run_time(run_time)

    def rounded(number, name):
        return F.round(number, 2)

    unbounded = {
        "silver_order_items": clean_order_items(raw["bronze_order_items"], at, lambda c, name: rounded(number_or_limit(c), name)),
        "silver_payments": clean_payments(raw["bronze_payments"], at, number_or_limit, rounded),
    }
    return fact_constraint_violations({**cleaned, **unbounded}, spark)


def order_payment_mismatch_job(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None):
    """Orders whose payments differ from their lines' price plus freight."""
    return order_payment_mismatch(_layers(spark, source_dir, run_time)[2])


def category_translation_gaps_job(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None):
    """Product categories without an exact translation."""
    return category_translation_gaps(_layers(spark, source_dir, run_time)[1])


def customer_multi_id_report_job(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None):
    """Persons holding several customer ids and the orders the default fact loses."""
    _, raw, cleaned = _layers(spark, source_dir, run_time)
    return customer_multi_id_report(raw, cleaned)



# --------------------------------------------------- reference statements (SQL)
def _dup_sql(export: str) -> str:
    keys = SOURCE_KEYS[export]
    cols = RAW[export].fieldNames()
    typed = {f.name: f.dataType for f in RAW[export].fields}
    proj = ", ".join(c if typed[c].typeName() != "string" else f"{missing(c)} AS {c}" for c in cols)
    key_text = " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in keys)
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    row = "row(" + ", ".join(cols) + ")"
    return (f"SELECT '{export}' AS table_name, {key_text} AS key_value, count(*) AS rows, "
            f"count(DISTINCT {row}) AS distinct_rows FROM (SELECT {proj} FROM {export}) "
            f"WHERE {not_null} GROUP BY ALL HAVING count(*) >= 2")


DUPLICATE_SOURCE_KEYS_SQL = "\nUNION ALL\n".join(_dup_sql(e) for e in SOURCE_KEYS)

_DROP_BASE = """
SELECT CASE WHEN o.order_id IS NULL THEN 'no_order'
            WHEN o.order_purchase_timestamp IS NULL THEN 'no_purchase_time'
            WHEN c.customer_id IS NULL THEN 'customer_not_in_dimension'
            WHEN p.product_id IS NULL THEN 'no_product'
            WHEN s.seller_id IS NULL THEN 'no_seller' ELSE 'kept' END AS reason,
       count(*) AS lines, CAST(sum(i.price) AS DECIMAL(20,2)) AS price
FROM silver_order_items i LEFT JOIN latest_orders o ON o.order_id = i.order_id
  LEFT JOIN dim_customers c ON c.customer_id = o.customer_id
  LEFT JOIN dim_products p ON p.product_id = i.product_id
  LEFT JOIN dim_sellers s ON s.seller_id = i.seller_id
GROUP BY 1"""

FACT_DROP_REASONS_SQL = with_ctes(star_ctes(), _DROP_BASE)

ORDER_PAYMENT_MISMATCH_SQL = with_ctes(cleaned_ctes(), """
SELECT order_id, items_total, paid, CAST(paid - items_total AS DECIMAL(20,2)) AS difference FROM (
  SELECT coalesce(i.order_id, p.order_id) AS order_id,
    coalesce(i.items_total, CAST(0 AS DECIMAL(20,2))) AS items_total,
    coalesce(CAST(p.payment_value AS DECIMAL(20,2)), CAST(0 AS DECIMAL(20,2))) AS paid
  FROM (SELECT order_id, CAST(sum(price + freight_value) AS DECIMAL(20,2)) AS items_total FROM (
          SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
          FROM silver_order_items) GROUP BY order_id) i
  FULL OUTER JOIN silver_payments p ON p.order_id = i.order_id)
WHERE items_total <> paid""")

CATEGORY_TRANSLATION_GAPS_SQL = f"""
SELECT category AS product_category_name, count(*) AS products
FROM (SELECT {missing('product_id')} AS product_id, {missing('product_category_name')} AS category
      FROM src_products) p
WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM src_categories t
                  WHERE {missing('t.product_category_name')} IS NOT DISTINCT FROM p.category)
GROUP BY ALL"""

SKIPPED_ORDER_ROWS_SQL = f"""
WITH mark AS (
  SELECT watermark_value AS m FROM load_runs WHERE table_name = 'bronze_orders' AND status = 'success'
  ORDER BY run_finished_at IS NOT NULL DESC, run_finished_at DESC, run_id DESC LIMIT 1),
o AS (SELECT {missing('order_id')} AS order_id, {missing('order_purchase_timestamp')} AS order_purchase_timestamp
      FROM src_orders)
SELECT order_id, order_purchase_timestamp, reason FROM (
  SELECT o.*, CASE WHEN {ts('o.order_purchase_timestamp')} IS NULL THEN 'no_time'
                   WHEN {ts('o.order_purchase_timestamp')} = mark.m THEN 'tie'
                   WHEN {ts('o.order_purchase_timestamp')} < mark.m THEN 'before_mark' END AS reason
  FROM o, mark WHERE mark.m IS NOT NULL)
WHERE reason IS NOT NULL"""

CUSTOMER_MULTI_ID_REPORT_SQL = with_ctes(cleaned_ctes() + """,
pairs AS (SELECT DISTINCT customer_id, customer_unique_id FROM customer_rows
          WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL),
multi AS (SELECT customer_unique_id, count(*) AS ids FROM pairs GROUP BY 1 HAVING count(*) >= 2),
kept AS (SELECT customer_unique_id, customer_id AS kept_id FROM silver_customers),
po AS (SELECT p.customer_unique_id, p.customer_id FROM pairs p JOIN multi USING (customer_unique_id)
       JOIN latest_orders o ON o.customer_id = p.customer_id),
po_counts AS (SELECT po.customer_unique_id, count(*) AS orders,
  count(*) FILTER (WHERE po.customer_id IS DISTINCT FROM k.kept_id) AS lost_orders
  FROM po LEFT JOIN kept k USING (customer_unique_id) GROUP BY 1)""", """
SELECT m.customer_unique_id, m.ids, coalesce(c.orders, 0) AS orders, coalesce(c.lost_orders, 0) AS lost_orders,
  k.kept_id
FROM multi m LEFT JOIN po_counts c USING (customer_unique_id) LEFT JOIN kept k USING (customer_unique_id)""")


ORDER_STATUS_HISTORY_SQL = with_ctes(cleaned_ctes(), """
SELECT order_id, arg_min_null(order_status, pos) AS first_status, arg_max_null(order_status, pos) AS current_status,
  CAST(sum(changed) AS BIGINT) AS changes, count(*) AS rows,
  arg_max_null(order_delivered_customer_date, pos) AS delivered_at
FROM (SELECT *, CASE WHEN row_number() OVER w = 1 THEN 0
                     WHEN lag(order_status) OVER w IS NOT DISTINCT FROM order_status THEN 0 ELSE 1 END AS changed
      FROM silver_orders WINDOW w AS (PARTITION BY order_id ORDER BY pos))
GROUP BY order_id""")


# -------------------------------------------------------- layer reconciliation
def layer_reconciliation(raw: Mapping[str, DataFrame], cleaned: Mapping[str, DataFrame], fact: DataFrame) -> DataFrame:
    """Rows and money at each step from the export to the fact, to trace revenue.

    One row per stage: raw order lines (money read by the cleaning rule), cleaned
    lines, fact lines, cleaned payment totals, and fact payments taken once per
    order.  Each stage is one aggregation; the difference between two stages is
    what the step in between dropped or changed.
    """
    from stratum.functions.parse import number_or_zero

    zero = F.lit(None).cast(MONEY_SUM)
    raw_items = _raw(raw, "src_order_items").agg(
        F.lit("raw_order_items").alias("stage"), F.count(F.lit(1)).alias("rows"),
        F.round(F.sum(number_or_zero(F.col("price"))), 2).cast(MONEY_SUM).alias("price"),
        F.round(F.sum(number_or_zero(F.col("freight_value"))), 2).cast(MONEY_SUM).alias("freight"),
        zero.alias("payments"))

    def lines(stage: str, df: DataFrame) -> DataFrame:
        return df.agg(F.lit(stage).alias("stage"), F.count(F.lit(1)).alias("rows"),
                      F.sum("price").cast(MONEY_SUM).alias("price"),
                      F.sum("freight_value").cast(MONEY_SUM).alias("freight"), zero.alias("payments"))

    paid = cleaned["silver_payments"].agg(
        F.lit("silver_payments").alias("stage"), F.count(F.lit(1)).alias("rows"), zero.alias("price"),
        zero.alias("freight"), F.sum("payment_value").cast(MONEY_SUM).alias("payments"))
    once = fact.groupBy("order_id").agg(F.first("payment_value").alias("payment_value")).agg(
        F.lit("fact_payments_once").alias("stage"), F.count(F.lit(1)).alias("rows"), zero.alias("price"),
        zero.alias("freight"), F.sum("payment_value").cast(MONEY_SUM).alias("payments"))
    return (raw_items.unionByName(lines("silver_order_items", cleaned["silver_order_items"]))
            .unionByName(lines("fact_order_items", fact)).unionByName(paid).unionByName(once))


def layer_reconciliation_job(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None):
    """Rows and money per step from the raw order lines to the fact (latest rule)."""
    star = first_load(spark, source_dir, run_time, rule="latest")
    return layer_reconciliation(star.raw, star.silver, star.fact)


LAYER_RECONCILIATION_SQL = with_ctes(star_ctes(), f"""
SELECT 'raw_order_items' AS stage, count(*) AS rows,
  CAST(round(sum({number0(missing('price'))}), 2) AS DECIMAL(20,2)) AS price,
  CAST(round(sum({number0(missing('freight_value'))}), 2) AS DECIMAL(20,2)) AS freight,
  CAST(NULL AS DECIMAL(20,2)) AS payments FROM src_order_items
UNION ALL
SELECT 'silver_order_items', count(*), CAST(sum(price) AS DECIMAL(20,2)), CAST(sum(freight_value) AS DECIMAL(20,2)),
  CAST(NULL AS DECIMAL(20,2)) FROM silver_order_items
UNION ALL
SELECT 'fact_order_items', count(*), CAST(sum(price) AS DECIMAL(20,2)), CAST(sum(freight_value) AS DECIMAL(20,2)),
  CAST(NULL AS DECIMAL(20,2)) FROM fact
UNION ALL
SELECT 'silver_payments', count(*), CAST(NULL AS DECIMAL(20,2)), CAST(NULL AS DECIMAL(20,2)),
  CAST(sum(payment_value) AS DECIMAL(20,2)) FROM silver_payments
UNION ALL
SELECT 'fact_payments_once', count(*), CAST(NULL AS DECIMAL(20,2)), CAST(NULL AS DECIMAL(20,2)),
  CAST(sum(payment_value) AS DECIMAL(20,2)) FROM (SELECT DISTINCT order_id, payment_value FROM fact)""")

FACT_CONSTRAINT_VIOLATIONS_SQL = with_ctes(star_ctes() + """,
plain AS (
  SELECT i.order_id, i.order_item_id,
    CAST(strftime(o.order_purchase_timestamp, '%Y%m%d') AS INTEGER) AS order_date_key,
    i.price, i.freight_value, coalesce(p.payment_value, CAST(0 AS DECIMAL(10,2))) AS payment_value
  FROM silver_order_items i JOIN silver_orders o ON o.order_id = i.order_id
    JOIN (SELECT DISTINCT customer_id FROM silver_customers) c ON c.customer_id = o.customer_id
    JOIN (SELECT DISTINCT product_id FROM silver_products) pr ON pr.product_id = i.product_id
    JOIN (SELECT DISTINCT seller_id FROM silver_sellers) s ON s.seller_id = i.seller_id
    LEFT JOIN silver_payments p ON p.order_id = i.order_id
  WHERE o.order_purchase_timestamp IS NOT NULL),
repeated AS (
  SELECT count(*) AS n FROM (
    SELECT customer_id FROM silver_customers GROUP BY 1 HAVING count(*) > 1
    UNION ALL SELECT product_id FROM silver_products GROUP BY 1 HAVING count(*) > 1
    UNION ALL SELECT seller_id FROM silver_sellers GROUP BY 1 HAVING count(*) > 1
    UNION ALL SELECT CAST(date_key AS VARCHAR) FROM dim_date GROUP BY 1 HAVING count(*) > 1))""", """
SELECT rule, violations, violations = 0 AS passed FROM (
  SELECT 'pk_null' AS rule, (SELECT count(*) FROM plain WHERE order_id IS NULL OR order_item_id IS NULL) AS violations
  UNION ALL SELECT 'pk_duplicate', (SELECT count(*) FROM (SELECT order_id, order_item_id FROM plain GROUP BY 1, 2
                                                           HAVING count(*) > 1))
  UNION ALL SELECT 'fk_date', (SELECT count(*) FROM plain WHERE order_date_key NOT IN (SELECT date_key FROM dim_date))
  UNION ALL SELECT 'dim_unique', (SELECT n FROM repeated)
  UNION ALL SELECT 'money_range', (SELECT count(*) FROM plain WHERE abs(price) >= 100000000
                                   OR abs(freight_value) >= 100000000 OR abs(payment_value) >= 100000000))""")

ORPHAN_FACT_ROWS_SQL = with_ctes(star_ctes() + """,
base AS (
  SELECT l.order_id, l.order_item_id, l.product_id, l.seller_id, o.customer_id,
    CAST(strftime(o.order_purchase_timestamp, '%Y%m%d') AS INTEGER) AS dk
  FROM (SELECT DISTINCT order_id, order_item_id, product_id, seller_id FROM silver_order_items) l
  JOIN latest_orders o ON o.order_id = l.order_id)""", """
SELECT order_id, order_item_id, 'customer' AS dimension, customer_id AS natural_key FROM base
  WHERE customer_id NOT IN (SELECT customer_id FROM dim_customers) OR customer_id IS NULL
UNION ALL SELECT order_id, order_item_id, 'product', product_id FROM base
  WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM dim_products)
UNION ALL SELECT order_id, order_item_id, 'seller', seller_id FROM base
  WHERE seller_id IS NULL OR seller_id NOT IN (SELECT seller_id FROM dim_sellers)
UNION ALL SELECT order_id, order_item_id, 'date', CAST(dk AS VARCHAR) FROM base
  WHERE dk IS NULL OR dk NOT IN (SELECT date_key FROM dim_date)""")


def _rejects_sql() -> str:
    def text(export: str, alias: str = "") -> str:
        parts = []
        for f in RAW[export].fields:
            col = f"{alias}{f.name}"
            value = missing(col) if f.dataType.typeName() == "string" else f"CAST({col} AS VARCHAR)"
            parts.append(f"coalesce({value}, '')")
        return "concat_ws('|', " + ", ".join(parts) + ")"

    m = missing
    return with_ctes(cleaned_ctes(), f"""
SELECT 'src_orders' AS table_name, 'missing_key' AS reason, {text('src_orders')} AS row_text FROM src_orders
  WHERE {m('order_id')} IS NULL OR {m('customer_id')} IS NULL
UNION ALL SELECT 'src_order_items', 'missing_key', {text('src_order_items')} FROM src_order_items
  WHERE {m('order_id')} IS NULL OR {m('product_id')} IS NULL
UNION ALL SELECT 'src_order_items', 'negative_price', {text('src_order_items')} FROM src_order_items
  WHERE {m('order_id')} IS NOT NULL AND {m('product_id')} IS NOT NULL AND {negative(m('price'))}
UNION ALL SELECT 'src_customers', 'missing_key', {text('src_customers')} FROM src_customers
  WHERE {m('customer_id')} IS NULL OR {m('customer_unique_id')} IS NULL
UNION ALL SELECT 'src_customers', 'duplicate_person', {text('src_customers', 'c.')} FROM (
  SELECT *, row_number() OVER (PARTITION BY {m('customer_unique_id')}
                               ORDER BY {m('customer_id')} DESC, pos DESC) AS rn
  FROM c_src WHERE {m('customer_id')} IS NOT NULL AND {m('customer_unique_id')} IS NOT NULL) c WHERE rn > 1
UNION ALL SELECT 'src_products', 'missing_key', {text('src_products')} FROM src_products
  WHERE {m('product_id')} IS NULL
UNION ALL SELECT 'src_payments', 'missing_key', {text('src_payments')} FROM src_payments
  WHERE {m('order_id')} IS NULL
UNION ALL SELECT 'src_payments', 'no_payment_type', {text('src_payments', 'p.')} FROM src_payments p
  WHERE {m('p.order_id')} IN (SELECT {m('order_id')} FROM src_payments WHERE {m('order_id')} IS NOT NULL
                              GROUP BY 1 HAVING count({m('payment_type')}) = 0)
UNION ALL SELECT 'src_sellers', 'missing_key', {text('src_sellers')} FROM src_sellers WHERE {m('seller_id')} IS NULL
UNION ALL SELECT 'src_sellers', 'duplicate_seller', {text('src_sellers', 's.')} FROM (
  SELECT *, row_number() OVER (PARTITION BY {m('seller_id')} ORDER BY pos) AS rn
  FROM s_src WHERE {m('seller_id')} IS NOT NULL) s WHERE rn > 1""")


CLEANING_REJECTS_SQL = _rejects_sql()
