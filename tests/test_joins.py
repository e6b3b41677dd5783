"""The salted join gives exactly the rows of the plain join on skewed keys."""

from __future__ import annotations

import pytest

from caisse.operators import joins
from caisse.operators.joins import hot_keys, salted_join
from tests.conftest import as_multiset


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up rows: one key holds a third of the left side, nulls included.
    left = [(f"r{i}", "hot" if i % 3 == 0 else (None if i % 50 == 1 else f"k{i % 40}"))
            for i in range(3000)]
    right = [("d1", "hot"), ("d2", "hot"), ("d3", "k1"), ("d4", None), ("d5", None), ("d6", "zz")]
    return (spark.createDataFrame(left, "rid string, key string"),
            spark.createDataFrame(right, "did string, rkey string"))


def test_hot_keys_found(skewed):
    left, _ = skewed
    hot = hot_keys(left, "key", 0.01)
    assert hot["hot"] == 1000 and None in hot


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_equals_plain(skewed, how, null_safe):
    left, right = skewed
    cond = left["key"].eqNullSafe(right["rkey"]) if null_safe else left["key"] == right["rkey"]
    plain = left.join(right, cond, how)
    salted = salted_join(left, right, "key", "rkey", how, null_safe=null_safe, rows_per_bucket=100,
                         allow_broadcast=False)
    assert sorted(salted.columns) == sorted(plain.columns)
    assert as_multiset(salted.select(*plain.columns).collect()) == as_multiset(plain.collect())
    broadcast = salted_join(left, right, "key", "rkey", how, null_safe=null_safe)
    assert sorted(broadcast.columns) == sorted(plain.columns)
    assert as_multiset(broadcast.select(*plain.columns).collect()) == as_multiset(plain.collect())


@pytest.fixture
def without_ids(spark, monkeypatch):
    # Made-up rows: 60 sales and 50 customers without a customer id, and one pair with it.
    monkeypatch.setattr(joins, "MATCHES_PER_TASK", 100)
    sales = spark.createDataFrame([(f"s{i}", "x", None if i else "k") for i in range(61)], "_id string, id string, customer_id string")
    customers = spark.createDataFrame([(f"c{i:02}", None if i else "k", "Paris") for i in range(51)], "_id string, id string, city string")
    return sales, customers


def rows_by_task(frame):
    return [n for n in frame.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect() if n]


def test_pairs_without_an_id_are_made_by_many_tasks(without_ids):
    pairs = joins.sales_customer_pairs(*without_ids, null_safe=True)
    got = [(r["sale_doc_id"], r["customer_doc_id"]) for r in pairs.collect()]
    assert sorted(got) == sorted([("s0", "c00"), *((f"s{i}", f"c{j:02}") for i in range(1, 61) for j in range(1, 51))])
    assert max(rows_by_task(pairs)) <= 600


def test_sales_without_an_id_get_their_long_array_apart_from_others(without_ids):
    nest = joins.lookup_customer_doc_ids(*without_ids)
    found = {r["sale_doc_id"]: (r["customer_doc_ids"], r["matches"]) for r in nest.collect()}
    everyone = [f"c{j:02}" for j in range(1, 51)]
    assert found == {"s0": (["c00"], 1)} | {f"s{i}": (everyone, 50) for i in range(1, 61)}
    kinds = nest.rdd.mapPartitions(lambda rows: [len({r["customer_id"] is None for r in rows})]).collect()
    assert max(kinds) == 1 and max(rows_by_task(nest)) <= 12
