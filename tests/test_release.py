"""Sales for outside analysts: nobody is recognisable, and no sale is lost."""

from __future__ import annotations

from pyspark.sql import functions as F

from caisse.plans import release
from caisse.schemas import CUSTOMER_DOCS, SALE_DOCS
from tests.conftest import as_multiset, duckdb_rows

SECRET = "made up for the test"


def test_matches_sql(spark, sf001, odd_dir):
    for tables_dir in [sf001] + ([odd_dir] if odd_dir else []):
        got = as_multiset(release.anonymous_sales(spark, tables_dir, secret=SECRET).collect())
        assert got == as_multiset(duckdb_rows(tables_dir, release.ANONYMOUS_SALES_SQL.replace("{secret}", SECRET)))


def test_groups_of_nine_buyers_are_hidden(spark):
    # made up for the test: ten buyers in Lyon, nine in Nice, a tenth there who never bought, ten without city and age
    people = [("Lyon", 31)] * 10 + [("Nice", 45)] * 10 + [(None, 0)] * 10
    customers = spark.createDataFrame([(f"{n:02}", f"c{n}", "name", "mail", city, age) for n, (city, age) in enumerate(people)], CUSTOMER_DOCS)
    buyers = [f"c{n}" for n in range(30) if n != 19] * 2 + [None, "unknown"]
    sales = spark.createDataFrame([(str(n), None, "pen", 1, 1.0, "2024-02-30", b) for n, b in enumerate(buyers)], SALE_DOCS)
    rows = release.anonymous_rows(sales, customers)
    assert rows.columns == ["buyer", "product", "quantity", "price", "sale_month", "city", "age_band"]
    found = {(r["city"], r["age_band"]): r["count"] for r in rows.groupBy("city", "age_band").count().collect()}
    assert found == {("Lyon", "30-39"): 20, (None, None): 40}
    assert rows.agg(F.count_distinct("buyer")).first()[0] == 30
    assert rows.where("buyer is null").count() == 1


def test_each_release_has_its_own_buyers(spark, sf001):
    one, two = (release.anonymous_sales(spark, sf001).select("buyer").where("buyer is not null").distinct() for _ in range(2))
    assert one.count() == two.count() > 0
    assert one.intersect(two).isEmpty()
