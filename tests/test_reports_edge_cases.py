"""Reports on small hand-made tables with nulls, NaN, duplicates, orphans
and ties, checked against values worked out by hand."""

from __future__ import annotations

import math

import pytest

from caisse.operators import aggregates as agg
from caisse.operators.joins import lookup_customer_doc_ids, orphans, sales_customer_pairs
from caisse.operators.quality import sales_quality
from caisse.plans.collection_reports import summary_of
from caisse.schemas import CUSTOMER_DOCS, SALE_DOCS

# Made-up sales and customers with nulls, NaN, duplicate ids and orphans.
SALES = [
    # _id, id, product, quantity, price, date, customer_id
    ("a1", "s1", "P", 2, 10.0, "2024-01-01", "c1"),
    ("a2", None, "P", 1, 5.0, "2024-02-30", "c1"),
    ("a3", "s3", "Q", 3, None, "", "c2"),
    ("a4", "s4", None, 1, 7.5, None, None),
    ("a5", "s5", "R", None, 4.0, "01/02/2024", " c1"),
    ("a6", "s6", "Q", 1, -2.0, "2024-01-03", "C1"),
    ("a7", "s7", "N", 1, float("nan"), "2024-01-04", "c3"),
    ("a8", "s1", "P", 2, 10.0, "2024-01-01", "c1"),
]
CUSTOMERS = [
    # _id, id, name, email, city, age
    ("k1", "c1", "Ana", "a@x", "Paris", 30),
    ("k2", "c1", "Ana B", "A@x", "Lyon", 31),
    ("k3", "c2", "Bo", "b@x", None, 0),
    ("k4", None, "Cy", "c@x", "Nice", 119),
    ("k5", "c3", "Di", None, "Paris", 120),
]


@pytest.fixture(scope="module")
def sales(spark):
    return spark.createDataFrame(SALES, SALE_DOCS)


@pytest.fixture(scope="module")
def customers(spark):
    return spark.createDataFrame(CUSTOMERS, CUSTOMER_DOCS)


def by_key(rows, key):
    return {r[key]: r for r in rows}


def test_product_report_raw(sales):
    rows = by_key(agg.product_report(sales, agg.RAW).collect(), "product")
    assert rows["P"]["total_sales"] == 3 and rows["P"]["total_revenue"] == 45.0
    assert rows["Q"]["total_revenue"] == -2.0 and rows["Q"]["avg_price"] == -2.0
    assert rows["R"]["total_revenue"] is None and rows["R"]["total_quantity"] is None
    assert math.isnan(rows["N"]["total_revenue"]) and math.isnan(rows["N"]["avg_price"])
    assert rows[None]["total_sales"] == 1


def test_product_report_live_defaults_and_rounds(sales):
    rows = by_key(agg.product_report(sales, agg.LIVE).collect(), "product")
    assert rows["R"]["total_revenue"] == 0.0 and rows["R"]["total_quantity"] == 0
    assert rows["P"]["avg_price"] == round(25.0 / 3, 2)


def test_product_report_clean_counts_only_ids(sales):
    valid = sales.where("price > 0 AND NOT isnan(price) AND quantity > 0 "
                        "AND product IS NOT NULL AND customer_id IS NOT NULL")
    rows = by_key(agg.product_report(valid, agg.CLEAN).collect(), "product")
    assert set(rows) == {"P"}
    assert rows["P"]["total_sales"] == 2 and rows["P"]["total_revenue"] == 45.0


def test_city_report_profiles(sales, customers):
    raw = by_key(agg.city_report(sales, customers, agg.RAW).collect(), "city")
    # c1 sales (a1, a2, a8) match two customer documents (Paris, Lyon).
    assert raw["Paris"]["total_transactions"] == 4 and raw["Lyon"]["total_transactions"] == 3
    assert raw["Paris"]["unique_customers"] == 2
    assert raw[None]["city_revenue"] is None
    assert math.isnan(raw["Paris"]["city_revenue"])
    live = by_key(agg.city_report(sales, customers, agg.LIVE).collect(), "city")
    # The sale with a null customer_id pairs with the customer whose id is null.
    assert live["Nice"]["total_transactions"] == 1 and live["Nice"]["city_revenue"] == 7.5
    assert live[None]["city_revenue"] == 0.0
    assert "Nice" not in raw


def test_joins(sales, customers):
    inner = sales_customer_pairs(sales, customers).collect()
    assert len(inner) == 8
    null_safe = sales_customer_pairs(sales, customers, null_safe=True).collect()
    assert len(null_safe) == 9
    nest = by_key(lookup_customer_doc_ids(sales, customers).collect(), "sale_doc_id")
    assert nest["a1"]["customer_doc_ids"] == ["k1", "k2"] and nest["a1"]["matches"] == 2
    assert nest["a4"]["customer_doc_ids"] == ["k4"]
    assert nest["a5"]["customer_doc_ids"] == [] and nest["a5"]["matches"] == 0
    assert sorted(r["_id"] for r in orphans(sales, customers).collect()) == ["a4", "a5", "a6"]


def test_quality_counts(sales, customers):
    got = {r["rule"]: r["documents"] for r in sales_quality(sales, customers).collect()}
    assert got == {"price_missing": 1, "price_not_positive": 2, "quantity_missing": 1,
                   "quantity_not_positive": 0, "product_missing": 1, "customer_missing": 1,
                   "orphan": 2, "valid": 3}


def test_summary_and_empty_tables(spark, sales, customers):
    row = summary_of(sales, customers).first()
    assert row["total_sales"] == 8 and row["total_customers"] == 5
    assert math.isnan(row["total_revenue"])
    assert row["top_product"]["name"] == "P"
    empty = summary_of(spark.createDataFrame([], SALE_DOCS),
                       spark.createDataFrame([], CUSTOMER_DOCS)).first()
    assert (empty["total_sales"], empty["total_customers"], empty["total_revenue"],
            empty["top_product"]["name"]) == (0, 0, 0.0, "N/A")


def test_top_product_ties_and_null(spark):
    from caisse.plans.collection_reports import _top_product_row
    rows = [("x1", "s", "B", 1, 10.0, None, "c"), ("x2", "s", "A", 2, 5.0, None, "c"),
            ("x3", "s", None, 1, 10.0, None, "c")]
    top = _top_product_row(spark.createDataFrame(rows, SALE_DOCS)).first()
    assert (top["product"], top["total_revenue"], top["total_quantity"]) == ("A", 10.0, 2)
