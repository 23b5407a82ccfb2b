"""A hand-sized export loaded twice through the whole warehouse refresh.

The export is made up for the test: seven small CSV files with dirty values whose
cleaned, dimensional and fact rows were worked out by hand.
"""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from stratum.operators.quality import QualityGateError
from stratum.plans.exports import RetailExport
from stratum.plans.schemas import SILVER_TABLES
from stratum.plans.warehouse import Warehouse

RUN1 = dt.datetime(2018, 2, 1, 2, 0)
RUN2 = dt.datetime(2018, 2, 2, 2, 0)

ORDERS = """order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date
o1,c1," Delivered ",2018-01-01 10:00:00,2018-01-01 11:00:00,2018-01-02 09:00:00,2018-01-09 23:00:00,2018-01-10 00:00:00
o2,c2,DELIVERED,2018-01-02 10:00:00,bad,2018-01-03 09:00:00,2018-01-11 01:00:00,2018-01-10 12:00:00
o3,c3,shipped,2017-01-03 10:00:00,2017-01-03 11:00:00,2017-01-04 09:00:00,,2017-01-12 00:00:00
o4,,canceled,2018-01-04 10:00:00,,,,2018-01-15 00:00:00
o5,c3,created,,,,,2018-01-15 00:00:00
"""
ORDERS_RUN2_EXTRA = """o6,c3,created,2018-01-04 10:00:00,,,,2018-01-20 00:00:00
o7,c3,created,2018-01-05 09:00:00,,,,2018-01-20 00:00:00
"""
ITEMS = """order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value
o1,1,p1,s1,2018-01-05 00:00:00,10.00,1.00
o2,1,p1,s1,2018-01-06 00:00:00,20.00,2.00
o2,2,p2,s1,soon,abc,-1.00
o2,3,p1,s1,2018-01-06 00:00:00,-5.00,1.00
o3,1,p3,s2,2018-01-07 00:00:00,30.00,
o3,2,,s1,2018-01-07 00:00:00,8.00,1.00
o3,3,p1,,2018-01-07 00:00:00,7.00,1.00
o5,1,p1,s1,2018-01-08 00:00:00,9.00,1.00
o7,1,p1,s1,2018-01-09 00:00:00,40.00,4.00
"""
CUSTOMERS = """customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state
c2,u1,01235," CAMPINAS "," sp"
c1,u1,01234,Santos,sp
c3,u2,20000,Niterói,rj
c4,NA,30000,Recife,pe
"""
PRODUCTS = """product_id,product_category_name,product_weight_g,product_length_cm,product_height_cm,product_width_cm
p1,livros,500,10,20,30
p2,sem_traducao,heavy,5,5,5
p3,,,,,
,livros,1,1,1,1
"""
PAYMENTS = """order_id,payment_sequential,payment_type,payment_installments,payment_value
o1,1,voucher,1,5.00
o1,2,credit_card,1,6.00
o2,1,credit_card,3,18.00
o2,2,voucher,1,1.00
o2,3,voucher,1,1.00
o2,4,,1,1.00
o3,1,,1,30.00
,1,boleto,1,99.00
"""
SELLERS = """seller_id,seller_zip_code_prefix,seller_city,seller_state
s1,04000," Santos ",sp
s1,99999,Aracaju,se
s2,30000,BELO HORIZONTE,mg
,11111,Natal,rn
"""
CATEGORIES = """product_category_name,product_category_name_english
livros,books
"""
RUNS = """run_id,table_name,run_started_at,run_finished_at,status,rows_loaded,watermark_value,error_message
"""


def write_export(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8") as fh:
            fh.write(text)


def first_export(folder):
    write_export(folder, {"src_orders": ORDERS, "src_order_items": ITEMS, "src_customers": CUSTOMERS,
                          "src_products": PRODUCTS, "src_payments": PAYMENTS, "src_sellers": SELLERS,
                          "src_categories": CATEGORIES})


def second_export(folder):
    orders = ORDERS.replace("o3,c3,shipped", "o3,c3,delivered") + ORDERS_RUN2_EXTRA
    items = ITEMS.replace("o2,1,p1,s1,2018-01-06 00:00:00,20.00", "o2,1,p1,s1,2018-01-06 00:00:00,25.00")
    payments = PAYMENTS + "o2,5,voucher,1,4.00\n"
    customers = CUSTOMERS.replace("c3,u2,20000,Niterói,rj", "c3,u2,20000,,rj") + "c0,u0,10000,Natal,rn\n"
    products = "\n".join(line for line in PRODUCTS.splitlines() if not line.startswith("p3")) + "\n"
    write_export(folder, {"src_orders": orders, "src_order_items": items, "src_customers": customers,
                          "src_products": products, "src_payments": payments, "src_sellers": SELLERS,
                          "src_categories": CATEGORIES})


@pytest.fixture(scope="module")
def warehouse(spark):
    root = tempfile.mkdtemp(prefix="stratum-golden-")
    export_dir = os.path.join(root, "export")
    first_export(export_dir)
    runs = spark.createDataFrame([], "run_id long, table_name string, run_started_at timestamp_ntz, "
                                     "run_finished_at timestamp_ntz, status string, rows_loaded long, "
                                     "watermark_value timestamp_ntz, error_message string")
    wh = Warehouse.create(spark, os.path.join(root, "warehouse"), runs)
    results = wh.refresh(RetailExport(spark, export_dir), RUN1)
    return wh, export_dir, results


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_first_run_cleaned_layer(warehouse):
    wh, _, results = warehouse
    loaded = {r.table_name: r.rows_loaded for r in results}
    assert loaded["bronze_orders"] == 5
    assert wh.log.mark("bronze_orders") == dt.datetime(2018, 1, 4, 10)
    assert rows(wh.table("silver_orders"), "order_id", "order_status", "order_approved_at", "delivery_delay_days") == [
        ("o1", "delivered", dt.datetime(2018, 1, 1, 11), -1), ("o2", "delivered", None, 0),
        ("o3", "shipped", dt.datetime(2017, 1, 3, 11), None), ("o5", "created", None, None)]
    items = rows(wh.table("silver_order_items"), "order_id", "order_item_id", "price", "freight_value")
    assert len(items) == 7 and ("o2", 2, Decimal("0.00"), Decimal("-1.00")) in items
    assert rows(wh.table("silver_customers"), "customer_id", "customer_unique_id", "zip_code_prefix", "city",
                "state") == [("c2", "u1", "01235", "campinas", "SP"), ("c3", "u2", "20000", "niterói", "RJ")]
    assert rows(wh.table("silver_products"), "product_id", "category_english", "weight_g") == [
        ("p1", "books", Decimal("500.00")), ("p2", "unknown", Decimal("0.00")), ("p3", "unknown", Decimal("0.00"))]
    assert rows(wh.table("silver_payments"), "order_id", "payment_type", "payment_value") == [
        ("o1", "credit_card", Decimal("11.00")), ("o2", "voucher", Decimal("21.00"))]
    assert rows(wh.table("silver_sellers"), "seller_id", "zip_code_prefix", "city", "state") == [
        ("s1", "04000", "santos", "SP"), ("s2", "30000", "belo horizonte", "MG")]
    rejects = rows(wh.table("silver_rejects"), "table_name", "reason", "row_text")
    assert ("src_orders", "missing_key", "o4||canceled|2018-01-04 10:00:00||||2018-01-15 00:00:00") in rejects
    assert ("src_order_items", "negative_price", "o2|3|p1|s1|2018-01-06 00:00:00|-5.00|1.00") in rejects
    assert ("src_customers", "duplicate_person", "c1|u1|01234|Santos|sp") in rejects
    assert ("src_payments", "no_payment_type", "o3|1||1|30.00") in rejects
    assert ("src_sellers", "duplicate_seller", "s1|99999|Aracaju|se") in rejects
    assert len(rejects) == 10


def test_first_run_star(warehouse):
    wh, _, _ = warehouse
    dim_date = wh.table("dim_date")
    assert dim_date.count() == 11323
    first = dim_date.orderBy("date_key").first()
    assert (first["date_key"], first["day_of_week"], first["week"], first["is_weekend"]) == (20000101, "Saturday", 52, True)
    assert rows(wh.table("fact_order_items"), "order_item_key", "order_id", "order_item_id", "customer_key",
                "product_key", "seller_key", "order_date_key", "price", "freight_value", "payment_value",
                "order_status", "delivery_delay_days") == [
        (1, "o2", 1, 1, 1, 1, 20180102, Decimal("20.00"), Decimal("2.00"), Decimal("21.00"), "delivered", 0),
        (2, "o2", 2, 1, 2, 1, 20180102, Decimal("0.00"), Decimal("-1.00"), Decimal("21.00"), "delivered", 0),
        (3, "o3", 1, 2, 3, 2, 20170103, Decimal("30.00"), Decimal("0.00"), Decimal("0.00"), "shipped", None)]


def test_second_and_third_runs(spark, warehouse):
    wh, export_dir, _ = warehouse
    second_export(export_dir)
    results = wh.refresh(RetailExport(spark, export_dir), RUN2)
    assert {r.table_name: r.rows_loaded for r in results}["bronze_orders"] == 1
    assert wh.log.mark("bronze_orders") == dt.datetime(2018, 1, 5, 9)
    fact = rows(wh.table("fact_order_items"), "order_item_key", "order_id", "order_item_id", "customer_key",
                "price", "payment_value", "order_status")
    assert fact == [
        # o2 was paid a little more after its order had been loaded
        (1, "o2", 1, 1, Decimal("20.00"), Decimal("25.00"), "delivered"),
        (2, "o2", 2, 1, Decimal("0.00"), Decimal("25.00"), "delivered"),
        (3, "o3", 1, 2, Decimal("30.00"), Decimal("0.00"), "shipped"),
        (4, "o7", 1, 2, Decimal("40.00"), Decimal("0.00"), "created")]
    assert rows(wh.table("dim_customers"), "customer_key", "customer_id", "city") == [
        (1, "c2", "campinas"), (2, "c3", None), (3, "c0", "natal")]
    assert rows(wh.table("dim_products"), "product_key", "product_id") == [(1, "p1"), (2, "p2"), (3, "p3")]
    assert rows(wh.fact_increment(), "change", "changed_columns", "order_item_key") == [
        ("insert", "", 4), ("update", "payment_value", 1), ("update", "payment_value", 2)]
    # only the year of the new and changed rows was rewritten; 2017 still comes from the first load
    parts, max_key = wh.fact_parts(wh.current_run("fact_order_items"))
    assert max_key == 4 and parts[2018] == wh.current_run("fact_order_items") and parts[2017] < parts[2018]
    before = {t: rows(wh.table(t), "*") for t in ("dim_customers", "dim_products", "dim_sellers", "fact_order_items")}
    results = wh.refresh(RetailExport(spark, export_dir), RUN2 + dt.timedelta(days=1))
    assert {r.table_name: r.rows_loaded for r in results}["bronze_orders"] == 0
    assert wh.log.mark("bronze_orders") == dt.datetime(2018, 1, 5, 9)
    for t, before_rows in before.items():
        assert rows(wh.table(t), "*") == before_rows
    assert wh.fact_increment().count() == 0


def test_failed_gate_keeps_previous_gold(spark, warehouse):
    wh, export_dir, _ = warehouse
    published = wh.current_run("fact_order_items")
    write_export(export_dir, {"src_payments": PAYMENTS + "o1,3,voucher,1,-50.00\n"})
    with pytest.raises(QualityGateError, match="silver_payments_payment_value_non_negative"):
        wh.refresh(RetailExport(spark, export_dir), RUN2 + dt.timedelta(days=2))
    assert wh.current_run("fact_order_items") == published
    failed = wh.log.runs().where("status = 'failed'").collect()
    assert [r["table_name"] for r in failed] == ["silver_checks"]
    assert "silver_payments_payment_value_non_negative" in failed[0]["error_message"]


def test_faulty_rows_are_set_aside_and_the_rest_is_published(spark, tmp_path):
    first_export(str(tmp_path / "export"))
    faults = {
        "src_orders": ORDERS + "".join(f"{o},c3,created,2018-01-04 10:00:00,,,,2018-01-20 00:00:00\n" for o in ("x1", "x2", "x3")),
        "src_order_items": ITEMS + "x1,1,p1,s1,,5.00,1.00\nx1,2,p1,s1,,6.00,1.00\nx2,,p1,s1,,5.00,1.00\n"
                                   "x3,1,p1,s1,,5.00,1.00\nx3,1,p1,s1,,5.50,1.00\no3,1,p3,s2,2018-01-07 00:00:00,30.00,\n",
        "src_payments": PAYMENTS + "x1,1,voucher,1,-1.00\nx3,1,voucher,1,6.00\n",
        "src_customers": CUSTOMERS + "c9,u8,1,a,sp\nc9,u9,2,b,sp\n",
    }
    write_export(str(tmp_path / "export"), faults)
    wh = Warehouse.create(spark, str(tmp_path / "warehouse"))
    results = {r.table_name: (r.rows_loaded, r.rows_quarantined) for r in
               wh.refresh(RetailExport(spark, str(tmp_path / "export")), RUN1, "latest", set_aside=True)}
    assert {t: results[t] for t in SILVER_TABLES} == {
        "silver_orders": (4, 3), "silver_order_items": (8, 5), "silver_payments": (2, 2), "silver_customers": (2, 2),
        "silver_products": (3, 0), "silver_sellers": (2, 0)}
    assert rows(wh.table("silver_order_items_quarantine"), "order_id", "quarantine_reason") == [
        ("x1", "negative payment total"), ("x1", "negative payment total"), ("x2", "line without number"),
        ("x3", "lines that share a number"), ("x3", "lines that share a number")]
    assert rows(wh.table("silver_customers_quarantine"), "customer_unique_id") == [("u8",), ("u9",)]
    assert rows(wh.table("fact_order_items"), "order_id", "order_item_id") == [("o2", 1), ("o2", 2), ("o3", 1)]
