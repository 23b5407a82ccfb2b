"""Numbers too large for a money column are counted and profiled, not raised. All rows are made up."""

from stratum.plans.diagnostics import fact_constraint_violations_job
from stratum.plans.exports import RetailExport
from stratum.plans.history import source_column_profile

from .test_golden import ITEMS, PAYMENTS, first_export, write_export


def test_oversized_money_is_counted(spark, tmp_path):
    folder = str(tmp_path)
    first_export(folder)
    huge = "9" * 25
    write_export(folder, {"src_order_items": ITEMS + f"o3,4,p1,s1,,{huge},1.00\no3,5,p1,s1,,99999999.994,-100000000.00\no3,6,p1,s1,,99999999.99,0\n",
                          "src_payments": PAYMENTS + f"o2,9,voucher,1,{huge}\n"})
    counts = {r.rule: r.violations for r in fact_constraint_violations_job(spark, folder).collect()}
    assert counts == {"pk_null": 0, "pk_duplicate": 0, "fk_date": 0, "dim_unique": 0, "money_range": 4}
    profile = {(r.table_name, r.column_name): r for r in source_column_profile(RetailExport(spark, folder)).collect()}
    price = profile["src_order_items", "price"]
    assert (price.longest, price.unreadable) == (25, 1)
