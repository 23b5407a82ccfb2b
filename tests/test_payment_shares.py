"""Shares of made-up payments, worked out by hand."""

from decimal import Decimal as D

from stratum.plans.payment_shares import payment_per_line


def test_shares_add_up_to_the_cent(spark):
    lines = [("even", n, "p", "s", None, D("10.00"), D("0.00"), None) for n in (1, 2, 3)]
    lines += [("parts", 1, "p", "s", None, D("1.00"), D("0.00"), None), ("parts", 2, "p", "s", None, D("2.00"), D("3.00"), None), ("parts", 3, "p", "s", None, D("1.00"), D("-9.00"), None)]
    lines += [("free", None, "p", "s", None, D("0.00"), D("0.00"), None), ("free", 1, "p", "s", None, D("0.00"), D("0.00"), None)]
    lines += [("back", 1, "p", "s", None, D("5.00"), D("0.00"), None), ("back", 2, "p", "s", None, D("5.00"), D("0.00"), None), ("unpaid", 1, "p", "s", None, D("5.00"), D("0.00"), None)]
    items = spark.createDataFrame(lines + lines[:1], "order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_date timestamp_ntz, "
                                                     "price decimal(10,2), freight_value decimal(10,2), _cleaned_at timestamp_ntz")
    payments = spark.createDataFrame([("even", D("100.00")), ("parts", D("0.10")), ("free", D("0.01")), ("back", D("-0.03")), ("alone", D("7.00"))],
                                     "order_id string, payment_value decimal(10,2)")
    paid = {(r.order_id, r.order_item_id): r.paid for r in payment_per_line(items, payments).collect()}
    assert paid == {
        ("even", 1): D("33.34"), ("even", 2): D("33.33"), ("even", 3): D("33.33"), ("parts", 1): D("0.02"), ("parts", 2): D("0.08"), ("parts", 3): D("0.00"),
        ("free", None): D("0.01"), ("free", 1): D("0.00"), ("back", 1): D("-0.02"), ("back", 2): D("-0.01"), ("unpaid", 1): D("0.00"), ("alone", None): D("7.00")}
