"""The analysts' tables: each sale once, with the customer record of its time."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from caisse.plans import warehouse
from caisse.schemas import CUSTOMER_DOCS, SALE_DOCS
from caisse.sources.store import ReportArea
from tests.conftest import as_multiset, duckdb_rows


def test_matches_sql(spark, sf001, odd_dir):
    for tables_dir in [sf001] + ([odd_dir] if odd_dir else []):
        got = as_multiset(warehouse.sales_warehouse(spark, tables_dir).collect())
        assert got == as_multiset(duckdb_rows(tables_dir, warehouse.SALES_WAREHOUSE_SQL))


def test_records_equal_brute_force(spark, tmp_path):
    """Few ids over few periods, so that sales fall before, between, after and on records."""
    rng = random.Random(5)
    # made up for the test
    customers = [(f"{rng.randrange(6):04x}{rng.randrange(9)}", rng.choice("abc") if n % 9 else None, None, None, None, n) for n in range(60)]
    sales = [(f"{n % 7:04x}{rng.randrange(9)}-{n}"[: 5 if n < 40 else None], str(n), "pen", 1, 1.0, "2024-01-01", rng.choice(["a", "b", "c", "d", None])) for n in range(300)]
    held = spark.createDataFrame(customers, CUSTOMER_DOCS)
    found = warehouse.record_at_sale(spark.createDataFrame(sales, SALE_DOCS), held).collect()
    assert len(found) == len(sales)
    spans = warehouse.record_spans(held).collect()
    assert len(spans) == len(customers)
    for row in found:
        ids = sorted(c[0] for c in customers if c[1] is not None and c[1] == row["customer_id"])
        earlier = [i for i in ids if i < row["_id"]]
        expected = (earlier or ids[:1] or [None])[-1]
        assert row["customer_doc_id"] == expected
        holding = {s["_id"] for s in spans if s["id"] is not None and s["id"] == row["customer_id"]
                   and (s["holds_after"] is None or s["holds_after"] < row["_id"]) and (s["holds_until"] is None or row["_id"] <= s["holds_until"])}
        assert holding == ({expected} if expected else set())


def test_missing_record_fails_and_keeps_earlier_tables(spark, sf001, tmp_path, monkeypatch):
    root = str(tmp_path)
    warehouse.sales_warehouse(spark, sf001, root)
    before = ReportArea(spark, root, "warehouse").current("sales")
    monkeypatch.setattr(warehouse, "record_spans", lambda customers: customers.where(F.lit(False)))
    with pytest.raises(RuntimeError, match="customer_doc_id"):
        warehouse.sales_warehouse(spark, sf001, root)
    assert ReportArea(spark, root, "warehouse").current("sales") == before
