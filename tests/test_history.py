"""The month-end reports: later runs go on from stored totals, and change nothing without new documents."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest

from caisse.plans import history
from caisse.schemas import CUSTOMER_DOCS, SALE_DOCS
from caisse.sources.store import ReportArea
from tests.conftest import as_multiset, duckdb_rows

NAN = float("nan")


def doc_id(day: str, n: int) -> str:
    return f"{int(datetime.fromisoformat(day).replace(tzinfo=UTC).timestamp()):08x}{n:016x}"


# made up for the test
SALES = [(doc_id(day, n), f"s{n}", product, quantity, price, None, buyer) for n, (day, product, quantity, price, buyer) in enumerate([
    ("2024-01-31T23:59:59", "pen", 2, 1.5, "a"), ("2024-01-05", None, None, 3.0, None), ("2024-02-01", "pen", 1, None, "a"),
    ("2024-02-10", "ink", 1, 4.0, "b"), ("2024-04-01", "pen", 3, 2.0, "b"), ("2024-04-30", "ink", 1, NAN, "c"),
    ("2024-12-31", "pen", 1, 1.0, "a"), ("2025-01-01", "cap", 5, 2.0, "a")])]
CUSTOMERS = [(doc_id(day, n), buyer, None, None, city, 30) for n, (day, buyer, city) in enumerate([
    ("2024-01-01", "a", "Lyon"), ("2024-03-15", "b", "Lyon"), ("2024-04-02", "a", "Lyon"), ("2024-04-02", "a", None),
    ("2024-12-01", "c", "Nice"), ("2024-01-01", None, "Nice")])]


def run(spark, sales, customers, root):
    found = history.add_to_history(spark.createDataFrame(sales, SALE_DOCS), spark.createDataFrame(customers, CUSTOMER_DOCS), root)
    return as_multiset(found.collect())


def test_runs_in_steps_equal_one_run(spark, tmp_path):
    whole = run(spark, SALES, CUSTOMERS, str(tmp_path / "once"))
    root = str(tmp_path / "steps")
    for day in ("2024-01-20", "2024-02-05", "2024-04-10", "2024-12-31T12:00:00", "2025-02-01"):
        end = doc_id(day, 0)
        found = run(spark, [s for s in SALES if s[0] < end], [c for c in CUSTOMERS if c[0] < end], root)
    assert found == whole
    sets = ReportArea(spark, root, "history").every("months")
    assert len(sets) == 5
    assert run(spark, SALES, CUSTOMERS, root) == whole
    assert ReportArea(spark, root, "history").every("months") == sets


def test_earlier_sales_are_not_read_again(spark, tmp_path):
    """Sales of closed months may even be gone: their totals are stored."""
    root = str(tmp_path)
    run(spark, [s for s in SALES if s[0] < doc_id("2024-12-01", 0)], CUSTOMERS, root)
    late = run(spark, [s for s in SALES if s[0] > doc_id("2024-03-01", 0)], CUSTOMERS, root)
    assert late == run(spark, SALES, CUSTOMERS, str(tmp_path / "once"))


def test_failed_run_leaves_stored_months(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    before = run(spark, SALES[:4], CUSTOMERS, root)
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(history, "month_ends", lambda *_: 1 // 0)
        run(spark, SALES, CUSTOMERS, root)
    assert run(spark, SALES[:4], CUSTOMERS, root) == before


def test_without_dated_sales(spark, tmp_path):
    assert not run(spark, [], CUSTOMERS, str(tmp_path))
    assert not run(spark, [("no time", *SALES[0][1:]), (None, *SALES[0][1:])], [], str(tmp_path))


def test_matches_sql(spark, sf001, odd_dir):
    for tables_dir in [sf001] + ([odd_dir] if odd_dir else []):
        got = as_multiset(history.report_history(spark, tables_dir).collect())
        assert got == as_multiset(duckdb_rows(tables_dir, history.REPORT_HISTORY_SQL))
