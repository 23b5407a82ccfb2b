"""The sales cube of a small made-up star, worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from stratum.plans.sales_cube import sales_cube


def test_the_cube_sends_ids_on_before_its_levels_multiply_them(spark):
    days = spark.createDataFrame([(n, dt.date(2020, 1 + n, 1)) for n in (1, 2)], "date_key int, full_date date")
    products = spark.createDataFrame([(1, "toys"), (2, None)], "product_key long, category_english string")
    customers = spark.createDataFrame([(1, "SP", "ann"), (2, None, "ann"), (3, "SP", None)], "customer_key long, state string, customer_unique_id string")
    lines = [("o1", 1, 1, 1), ("o1", 1, 2, 1), ("o2", 2, 1, 2), ("o3", 2, 1, 3), ("o3", 2, 1, 3)]
    fact = spark.createDataFrame([(*line, D("2.50")) for line in lines], "order_id string, order_date_key int, product_key long, customer_key long, price decimal(10,2)")
    cube = sales_cube({"dim_date": days, "dim_products": products, "dim_customers": customers, "fact_order_items": fact})
    rows = {tuple(r)[:4] + (r.items,): (r.orders, r.persons, r.revenue) for r in cube.collect()}
    assert rows["all", None, None, True, 5] == (3, 1, D("12.50"))
    assert rows["2020-03", "toys", None, False, 1] == (1, 1, D("2.50")) and rows["2020-03", "toys", "SP", False, 2] == (1, 0, D("5.00"))
    exchanges = [x for x in cube._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in x]
    assert not [x for x in exchanges if "order_id" in x.split("ENSURE")[0] and "period" in x]
