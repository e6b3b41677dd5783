"""Approximate aggregates against exact brute-force counts."""

from __future__ import annotations

import random

from caisse.operators import aggregates as agg
from caisse.operators.sketches import heavy_hitters


def test_heavy_hitters_bounds(spark):
    rng = random.Random(3)
    values = (["hot"] * 3000 + ["warm"] * 120 + ["edge"] * 95 +
              [f"v{rng.randrange(5000)}" for _ in range(6785)] + [None] * 50)
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "product string").repartition(7)
    n = len(values)
    exact = {}
    for v in values:
        if v is not None:
            exact[v] = exact.get(v, 0) + 1
    got = {r["value"]: r["approx_count"] for r in heavy_hitters(df, "product", 0.01).collect()}
    assert {v for v, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[v] >= 0.009 * n for v in got)
    assert all(abs(exact[v] - got[v]) <= 0.001 * n for v in got)


def test_heavy_hitters_of_nothing(spark):
    assert heavy_hitters(spark.createDataFrame([], "product string"), "product").collect() == []
    assert heavy_hitters(spark.createDataFrame([(None,)] * 3, "product string"), "product").collect() == []


def test_buyers_of_repeated_customer_documents(spark):
    sales = spark.createDataFrame([("s1", "a", 1, 2.0, "x"), ("s2", "a", 1, 3.0, "x"), ("s3", "a", 1, 5.0, "y"),
                                   ("s4", "a", 1, 7.0, None)],
                                  "id string, product string, quantity int, price double, customer_id string")
    customers = spark.createDataFrame([("x", "Lyon"), ("x", "Lyon"), ("x", "Paris"), ("y", "Lyon"), (None, "Lyon")],
                                      "id string, city string")
    got = {r["city"]: tuple(r)[1:] for r in agg.city_report(sales, customers).collect()}
    assert got == {"Lyon": (5, 15.0, 2), "Paris": (2, 5.0, 1)}
