"""The causes of the gap agree with what both batch jobs really report."""

from __future__ import annotations

from pyspark.sql import functions as F

from caisse.operators.aggregates import CLEAN, product_report
from caisse.operators.quality import valid_sales
from caisse.plans import batch_raw, collection_reports, profile_gap
from caisse.schemas import SALE_DOCS
from caisse.sources.landed import SALES_PREFIX, landed_sales
from caisse.sources.tables import customer_docs, sale_docs


def test_agrees_with_both_reports(spark, sf001, odd_dir, tmp_path):
    for n, tables_dir in enumerate([sf001] + ([odd_dir] if odd_dir else [])):
        gap = profile_gap.report_profile_gap(spark, tables_dir).collect()
        totals, included = {}, {}
        for row in gap:
            totals[row["product"]] = totals.get(row["product"], 0) + row["documents"]
            if row["cause"] == "none":
                included[row["product"]] = row["documents"]
        assert totals == {r["product"]: r["total_sales"] for r in collection_reports.product_revenue_raw(spark, tables_dir).collect()}
        staged = batch_raw.stage_collections(sale_docs(spark, tables_dir), customer_docs(spark, tables_dir), str(tmp_path / str(n)))
        # a sale without an id is read but not counted by the job, so it gets one here
        read = valid_sales(landed_sales(batch_raw.staged_lines(staged["sales"], SALES_PREFIX))).withColumn("id", F.lit("x"))
        reported = {r["product"]: r["total_sales"] for r in product_report(read, CLEAN).collect()}
        assert included == {p: count for p, count in reported.items() if p in totals}


def test_first_cause_counts(spark):
    # made up for the test
    rows = [("pen", 0, None, "a"), ("pen", None, 1.0, "a"), (None, 1, 1.0, None), ("pen", 1, 1.0, None), ("pen", 1, 2.0, "a"),
            ("pen, red", 1, 2.0, "a"), ('27" screen', 2, 2.0, "a"), ("", 1, 1.0, "a"), ("pen", 1, float("nan"), "a"), ("pen", 1, 1e9, "a")]
    sales = spark.createDataFrame([(str(n), "s", p, q, price, "d", c) for n, (p, q, price, c) in enumerate(rows)], SALE_DOCS)
    found = {(r["product"], r["cause"]): (r["documents"], repr(r["revenue"])) for r in profile_gap.sales_by_cause(sales).collect()}
    assert found == {("pen", "price"): (2, "nan"), ("pen", "quantity"): (1, "None"), (None, "product"): (1, "1.0"),
                     ("pen", "customer_id"): (1, "1.0"), ("pen", "none"): (2, "1000000002.0"), ("pen, red", "staging"): (1, "2.0"),
                     ('27" screen', "staging"): (1, "4.0"), ("", "staging"): (1, "1.0")}
