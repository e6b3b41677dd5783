"""Batch jobs: reruns give the same outputs, written files hold exactly the
returned rows, loaded documents get unique ids."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from caisse.plans import batch_clean, batch_raw
from caisse.sources.store import ReportArea, collection
from tests.conftest import as_multiset


def test_full_refresh_rerun_is_stable(spark, sf001, tmp_path):
    root = str(tmp_path / "refresh")
    first = batch_raw.full_refresh_run(spark, sf001, root).collect()
    second = batch_raw.full_refresh_run(spark, sf001, root).collect()
    assert as_multiset(first) == as_multiset(second)
    counts = {r["dataset"]: r["rows"] for r in first}
    assert counts["sales"] == counts["staged_sales"] and counts["customers"] == counts["staged_customers"]
    assert counts["spark/product-analysis"] == counts["product_analysis"]
    ids = collection(spark, root, "sales").read().select("_id")
    assert ids.count() == ids.distinct().count() == counts["sales"]
    assert ids.where(F.length("_id") != 24).count() == 0


def test_clean_batch_files_hold_returned_rows(spark, sf001, tmp_path):
    root = str(tmp_path / "clean")
    stacked = batch_clean.clean_batch_reports(spark, sf001, root)
    for name in ("product-analysis", "city-revenue", "top-customers"):
        lines = spark.read.option("lineSep", "\n").text(ReportArea(spark, root).current(f"pig-output/{name}"))
        assert lines.count() == stacked.where(F.col("report") == name).count()
        assert lines.where(F.col("value").startswith("product,")).count() == 0
    direct = batch_clean.product_revenue_clean(spark, sf001)
    back = stacked.where(F.col("report") == "product-analysis").select(
        "name", "row_count", "quantity", "avg_price", "revenue")
    assert as_multiset(back.collect()) == as_multiset(direct.collect())


def test_raw_batch_outputs_have_headers(spark, sf001, tmp_path):
    root = str(tmp_path / "raw")
    batch_raw.raw_batch_reports(spark, sf001, root)
    text = spark.read.text(ReportArea(spark, root).current("spark-output/city-analysis")).collect()
    assert text[0]["value"] == "city,total_transactions,city_revenue,unique_customers"
    stored = collection(spark, root, "product_analysis").read()
    assert stored.count() == batch_raw.report_csv_roundtrip(spark, sf001, str(tmp_path / "p")).count()


def test_failed_set_leaves_earlier_reports(spark, tmp_path):
    area = ReportArea(spark, str(tmp_path))
    with area.new_set() as target:
        spark.range(3).write.csv(f"{target}/spark-output/product-analysis")
    before = area.current("spark-output/product-analysis")
    with pytest.raises(RuntimeError), area.new_set() as target:
        spark.range(5).write.csv(f"{target}/spark-output/product-analysis")
        raise RuntimeError("made up for the test: the next report can't be written")
    assert area.current("spark-output/product-analysis") == before
    assert spark.read.csv(before).count() == 3
