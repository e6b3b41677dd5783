"""Physical plans: no Python in the report paths, no cartesian products,
top-k without a global sort, pruned and pushed-down scans, pre-aggregation
before the customer join."""

from __future__ import annotations

import pytest

from caisse.plans import batch_clean, collection_reports, documents


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [collection_reports.product_revenue_raw, collection_reports.product_revenue_live,
           collection_reports.city_revenue_raw, collection_reports.city_revenue_live,
           collection_reports.sales_summary, collection_reports.top_product,
           collection_reports.city_top_products, documents.sales_quality_report,
           documents.sales_customer_join, documents.lookup_unwind_join,
           batch_clean.product_revenue_clean, batch_clean.city_revenue_clean,
           batch_clean.top_customers_valid]


@pytest.mark.parametrize("query", REPORTS, ids=[q.__name__ for q in REPORTS])
def test_no_python_and_no_cartesian(spark, sf001, query):
    text = plan_text(query(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, f"{query.__name__} plans {node}"


def test_top_k_plans_take_ordered(spark, sf001):
    text = plan_text(batch_clean.top_customers_valid(spark, sf001))
    assert "TakeOrderedAndProject" in text


def test_scan_reads_only_needed_columns(spark, sf001):
    df = collection_reports.product_revenue_raw(spark, sf001)
    scan = [line for line in plan_text(df).splitlines() if "FileScan parquet" in line]
    assert scan and "_id" not in scan[0] and "customer_id" not in scan[0]


def test_landed_filter_pushed_to_scan(spark, sf001):
    text = plan_text(batch_clean.typed_csv_sales(spark, sf001))
    assert "PushedFilters: [IsNotNull(file_name), StringStartsWith(file_name,/data/sales/)]" in text


def test_city_report_aggregates_before_join(spark, sf001):
    df = collection_reports.city_revenue_raw(spark, sf001)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = optimized.find("Join Inner")
    assert join_at >= 0 and "Aggregate [customer_id" in optimized[join_at:]


def test_small_customers_broadcast_large_ones_salted(spark, sf001):
    text = plan_text(documents.sales_customer_join(spark, sf001))
    assert "BroadcastHashJoin" in text and "_salt" not in text
    # Beyond the broadcast limit the hot customer (the test tables hold one
    # with a large share of the sales) is salted instead.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(documents.sales_customer_join(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "_salt" in text and "CartesianProduct" not in text
