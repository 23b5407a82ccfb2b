"""Each job with a reference statement returns the same rows as DuckDB running it."""

import pytest

from stratum.operators import runlog
from stratum.plans import diagnostics, gold, history, jobs, payment_shares, reports, sales_cube, silver
from stratum.streaming import orders as streams

from .compare import assert_same

CASES = [
    (jobs.run_history, runlog.RUN_HISTORY_SQL),
    (jobs.last_watermark, runlog.LAST_WATERMARK_SQL),
    (jobs.silver_orders, silver.SILVER_ORDERS_SQL),
    (jobs.silver_order_items, silver.SILVER_ORDER_ITEMS_SQL),
    (jobs.silver_customers, silver.SILVER_CUSTOMERS_SQL),
    (jobs.silver_products, silver.SILVER_PRODUCTS_SQL),
    (jobs.silver_payments, silver.SILVER_PAYMENTS_SQL),
    (jobs.silver_sellers, silver.SILVER_SELLERS_SQL),
    (jobs.dim_customers, gold.DIM_CUSTOMERS_SQL),
    (jobs.dim_products, gold.DIM_PRODUCTS_SQL),
    (jobs.dim_sellers, gold.DIM_SELLERS_SQL),
    (jobs.fact_order_items_latest, gold.FACT_ORDER_ITEMS_LATEST_SQL),
    (jobs.fact_resolved_customers, gold.FACT_RESOLVED_CUSTOMERS_SQL),
    (reports.monthly_category_revenue_job, reports.MONTHLY_CATEGORY_REVENUE_SQL),
    (reports.seller_monthly_revenue_job, reports.SELLER_MONTHLY_REVENUE_SQL),
    (reports.state_revenue_job, reports.STATE_REVENUE_SQL),
    (reports.order_value_by_month_job, reports.ORDER_VALUE_BY_MONTH_SQL),
    (reports.payment_type_mix_job, reports.PAYMENT_TYPE_MIX_SQL),
    (reports.delivery_delay_by_seller_state_job, reports.DELIVERY_DELAY_BY_SELLER_STATE_SQL),
    (reports.late_delivery_rate_by_month_job, reports.LATE_DELIVERY_RATE_BY_MONTH_SQL),
    (reports.order_status_by_month_job, reports.ORDER_STATUS_BY_MONTH_SQL),
    (reports.top_sellers_by_revenue_job, reports.TOP_SELLERS_BY_REVENUE_SQL),
    (reports.top_products_per_category_job, reports.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (reports.weekend_vs_weekday_sales_job, reports.WEEKEND_VS_WEEKDAY_SALES_SQL),
    (reports.basket_size_distribution_job, reports.BASKET_SIZE_DISTRIBUTION_SQL),
    (reports.freight_share_by_category_job, reports.FREIGHT_SHARE_BY_CATEGORY_SQL),
    (reports.repeat_customer_rate_job, reports.REPEAT_CUSTOMER_RATE_SQL),
    (reports.monthly_cohort_retention_job, reports.MONTHLY_COHORT_RETENTION_SQL),
    (reports.seller_customer_reach_job, reports.SELLER_CUSTOMER_REACH_SQL),
    (reports.cross_state_shipments_job, reports.CROSS_STATE_SHIPMENTS_SQL),
    (reports.installment_usage_job, reports.INSTALLMENT_USAGE_SQL),
    (reports.star_query_slice_job, reports.STAR_QUERY_SLICE_SQL),
    (sales_cube.sales_cube_job, sales_cube.SALES_CUBE_SQL),
    (payment_shares.payment_per_line_job, payment_shares.PAYMENT_PER_LINE_SQL),
    (diagnostics.duplicate_source_keys_job, diagnostics.DUPLICATE_SOURCE_KEYS_SQL),
    (diagnostics.skipped_order_rows_job, diagnostics.SKIPPED_ORDER_ROWS_SQL),
    (diagnostics.order_status_history_job, diagnostics.ORDER_STATUS_HISTORY_SQL),
    (diagnostics.fact_drop_reasons_job, diagnostics.FACT_DROP_REASONS_SQL),
    (diagnostics.order_payment_mismatch_job, diagnostics.ORDER_PAYMENT_MISMATCH_SQL),
    (diagnostics.category_translation_gaps_job, diagnostics.CATEGORY_TRANSLATION_GAPS_SQL),
    (diagnostics.customer_multi_id_report_job, diagnostics.CUSTOMER_MULTI_ID_REPORT_SQL),
    (diagnostics.layer_reconciliation_job, diagnostics.LAYER_RECONCILIATION_SQL),
    (diagnostics.fact_constraint_violations_job, diagnostics.FACT_CONSTRAINT_VIOLATIONS_SQL),
    (diagnostics.orphan_fact_rows_job, diagnostics.ORPHAN_FACT_ROWS_SQL),
    (diagnostics.cleaning_rejects_job, diagnostics.CLEANING_REJECTS_SQL),
    (history.fulfilment_stage_times_job, history.FULFILMENT_STAGE_TIMES_SQL),
    (history.customer_place_history_job, history.CUSTOMER_PLACE_HISTORY_SQL),
    (streams.stream_hourly_order_counts_job, streams.STREAM_HOURLY_ORDER_COUNTS_SQL),
    (streams.stream_order_dedup_job, streams.STREAM_ORDER_DEDUP_SQL),
    (streams.stream_running_seller_revenue_job, streams.STREAM_RUNNING_SELLER_REVENUE_SQL),
]

# Jobs that only read cleaned tables also run on the odd export (nulls, repeats);
# there the customer dimension rightly refuses repeated customer ids.
ODD_CASES = [c for c in CASES if c[0].__name__.startswith(("silver_", "run_history", "last_watermark", "late_", "order_status", "payment_",
                                                            "repeat_", "monthly_cohort", "installment",
                                                            "duplicate_", "skipped_", "order_payment", "cleaning_",
                                                            "category_", "fact_constraint_", "customer_multi", "customer_place", "fulfilment_",
                                                            "stream_"))]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sql, sf001) > 0


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


def test_odd_rows_repeat_customer_ids_so_the_dimension_refuses_them(spark, odd):
    from stratum.operators.merge import MergeKeyError

    with pytest.raises(MergeKeyError, match="merge key value"):
        jobs.dim_customers(spark, odd).count()


@pytest.mark.parametrize("job,sql", [
    (jobs.silver_orders, silver.SILVER_ORDERS_SQL),
    (diagnostics.skipped_order_rows_job, diagnostics.SKIPPED_ORDER_ROWS_SQL),
    (streams.stream_hourly_order_counts_job, streams.STREAM_HOURLY_ORDER_COUNTS_SQL),
], ids=["silver_orders", "skipped_order_rows", "stream_hourly_order_counts"])
def test_results_do_not_depend_on_the_session_time_zone(spark, sf001, job, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert assert_same(job(spark, sf001), sql, sf001) > 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
