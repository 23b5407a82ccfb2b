"""The rules of the star schema, counted on made-up cleaned rows."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from stratum.plans.diagnostics import fact_constraint_violations


def test_the_rules_of_the_star_read_each_line_once(spark):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def counted(value):
        reads.add(1)
        return value

    lines = spark.createDataFrame([("o", n % 5, "p", "s", D("1.00"), D("0.00")) for n in range(10)], "order_id string, n int, product_id string, seller_id string, price decimal(10,2), freight_value decimal(10,2)")
    cleaned = {
        "silver_order_items": lines.withColumn("order_item_id", counted.asNondeterministic()("n")),
        "silver_orders": spark.sql("SELECT 'o' order_id, 'c' customer_id, 'x' order_status, timestamp_ntz'2020-01-01' order_purchase_timestamp, 0 delivery_delay_days"),
        "silver_payments": spark.sql("SELECT 'o' order_id, 1.00BD payment_value"),
        "silver_customers": spark.sql("SELECT 'c' customer_id, 'u' customer_unique_id, '' city, '' state, '' zip_code_prefix"),
        "silver_products": spark.sql("SELECT 'p' product_id, '' category_english, 0BD weight_g, 0BD length_cm, 0BD height_cm, 0BD width_cm"),
        "silver_sellers": spark.sql("SELECT 's' seller_id, '' city, '' state, '' zip_code_prefix"),
    }
    found = {r.rule: r.violations for r in fact_constraint_violations(cleaned, spark).collect()}
    assert found == {"pk_null": 0, "pk_duplicate": 5, "fk_date": 0, "dim_unique": 0, "money_range": 0} and reads.value == 10
