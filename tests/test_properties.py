"""Properties on generated tables: totals add up, results do not depend on
partitioning, the salted join equals the plain one, exact rounding agrees
with Python's."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caisse.functions.numbers import round_half_even
from caisse.operators import aggregates as agg
from caisse.operators.joins import salted_join
from caisse.schemas import CUSTOMER_DOCS, SALE_DOCS
from tests.conftest import as_multiset

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])

customer_ids = st.sampled_from(["c1", "c2", "c3", "C1", " c1", None])
sales_rows = st.lists(
    st.tuples(st.sampled_from(["P", "Q", "R", None]), st.one_of(st.none(), st.integers(-2, 5)),
              st.one_of(st.none(), st.sampled_from([0.0, -1.5, 2.25, 10.0, 999.99])),
              customer_ids),
    min_size=0, max_size=40)


def to_sales(spark, rows):
    return spark.createDataFrame(
        [(f"d{i}", f"s{i}", p, q, pr, "2024-01-01", c) for i, (p, q, pr, c) in enumerate(rows)],
        SALE_DOCS)


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@SETTINGS
@given(rows=sales_rows)
def test_totals_add_up(spark, rows):
    sales = to_sales(spark, rows)
    amounts = [q * p for _, q, p, _ in rows if q is not None and p is not None]
    total = sum(amounts) if amounts else None
    products = agg.product_report(sales, agg.RAW).collect()
    customers = agg.customer_report(sales, agg.RAW).collect()
    product_sum = [r["total_revenue"] for r in products if r["total_revenue"] is not None]
    customer_sum = [r["customer_total"] for r in customers if r["customer_total"] is not None]
    assert close(sum(product_sum) if product_sum else None, total)
    assert close(sum(customer_sum) if customer_sum else None, total)
    assert sum(r["purchase_count"] for r in customers) == len(rows)


@SETTINGS
@given(rows=sales_rows, parts=st.integers(1, 7))
def test_reports_ignore_partitioning(spark, rows, parts):
    sales = to_sales(spark, rows)
    customers = spark.createDataFrame(
        [("k1", "c1", "a", "a@x", "Paris", 30), ("k2", "c1", "b", "b@x", "Lyon", 31),
         ("k3", None, "c", "c@x", "Nice", 40), ("k4", "c2", "d", "d@x", None, 50)], CUSTOMER_DOCS)
    for profile in agg.PROFILES:
        once = agg.city_report(sales, customers, profile).collect()
        again = agg.city_report(sales.repartition(parts), customers.repartition(parts), profile).collect()
        assert as_multiset(once) == as_multiset(again)


@SETTINGS
@given(rows=sales_rows, how=st.sampled_from(["inner", "left", "left_anti"]), null_safe=st.booleans())
def test_salted_join_is_a_join(spark, rows, how, null_safe):
    sales = to_sales(spark, rows).select("_id", "customer_id")
    customers = spark.createDataFrame([("k1", "c1"), ("k2", "c1"), ("k3", None), ("k4", "C1")],
                                      "kid string, cid string")
    cond = (sales["customer_id"].eqNullSafe(customers["cid"]) if null_safe
            else sales["customer_id"] == customers["cid"])
    plain = sales.join(customers, cond, how)
    salted = salted_join(sales, customers, "customer_id", "cid", how, null_safe=null_safe,
                         share=0.05, rows_per_bucket=3, allow_broadcast=False)
    assert as_multiset(salted.select(*plain.columns).collect()) == as_multiset(plain.collect())


@SETTINGS
@given(values=st.lists(st.floats(min_value=-1e9, max_value=1e9, allow_nan=False), min_size=1,
                       max_size=30))
def test_rounding_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"))).collect()]
    assert got == [round(v, 2) for v in values]


NUMBER_TOKENS = ["2.7", "abc", " 3", "1e3", "NaN", "Infinity", "-Infinity", "", "-2.9", "+4", ".5",
                 "5.", "3000000000", "-2147483648", "2147483647.9", "1E-2", "\t7\r", "\x00 8", "1_000",
                 "0x10", "1.5d", "inf", "nan", "12,5", "\u00a09", "-0", "1e400"]
TEXT_TOKENS = ["s1", "", " c1", "C1", "é", "a\"b", "x\r", "\ufeffid", "\u00a0 2\u3000"]


def python_number(text):
    """The typing rule for number fields, written directly in Python."""
    import re

    # Surrounding white space, separators and control characters.
    edge = "[\\x00-\\x20\\x7f-\\x9f\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]"
    t = re.sub(f"^{edge}+|{edge}+$", "", text)
    if re.fullmatch(r"[+-]?NaN", t):
        return float("nan")
    if re.fullmatch(r"(NaN|[+-]?(Infinity|[0-9]+\.?[0-9]*([eE][+-]?[0-9]+)?|\.[0-9]+([eE][+-]?[0-9]+)?))", t):
        return float(t.replace("Infinity", "inf"))
    return None


def python_int(text):
    d = python_number(text)
    if d is None or d != d or not (-2147483649.0 < d < 2147483648.0):
        return None
    return int(d)


@SETTINGS
@given(lines=st.lists(st.lists(st.sampled_from(NUMBER_TOKENS + TEXT_TOKENS), min_size=0, max_size=8),
                      min_size=1, max_size=25))
def test_landed_typing_matches_a_direct_reading(spark, lines):
    from caisse.sources.landed import landed_sales

    texts = [",".join(fields) for fields in lines]
    df = spark.createDataFrame([("/data/sales/f.csv", t) for t in texts], "file_name string, line string")
    got = [tuple(r)[1:] for r in landed_sales(df).collect()]
    expected = []
    for t in texts:
        parts = t.split(",")

        def field(i):
            return parts[i] if i < len(parts) and parts[i] != "" else None
        q, p = field(2), field(3)
        expected.append((field(0), field(1), None if q is None else python_int(q),
                         None if p is None else python_number(p), field(4), field(5)))
    assert as_multiset(got) == as_multiset(expected)


@SETTINGS
@given(values=st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=30))
def test_plain_number_text_round_trips(spark, values):
    from caisse.functions.numbers import plain_number_text

    df = spark.createDataFrame([(v,) for v in values], "x double")
    texts = [r[0] for r in df.select(plain_number_text(F.col("x"))).collect()]
    assert all("E" not in t and "e" not in t for t in texts)
    assert [float(t) for t in texts] == values


@SETTINGS
@given(eighths=st.lists(st.integers(min_value=-80000, max_value=80000), min_size=1, max_size=30))
def test_rounding_exact_ties_go_to_even(spark, eighths):
    values = [n / 8 for n in eighths]  # exact in binary; x.125 and x.375 are true ties
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"))).collect()]
    assert got == [round(v, 2) for v in values]


@SETTINGS
@given(texts=st.lists(st.one_of(st.text(alphabet="0123456789+-.eE \t", max_size=8),
                                st.sampled_from(["NaN", "-NaN", "Infinity", "+Infinity", "-Infinity",
                                                 "nan", "inf", "1.5d", "0x1"])),
                      min_size=1, max_size=30))
def test_number_parsing_matches_a_direct_reading(spark, texts):
    from caisse.functions.numbers import parse_double, parse_int

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = {r["i"]: (r["d"], r["n"]) for r in
            df.select("i", parse_double("t").alias("d"), parse_int("t").alias("n")).collect()}
    for i, t in enumerate(texts):
        d, n = rows[i]
        want = python_number(t)
        assert (d is None and want is None) or (d != d and want != want) or d == want, t
        assert n == python_int(t), t


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["A", "B", "b", "C", None]),
                               st.sampled_from([0.0, 5.0, 10.0, -3.0, float("nan")])),
                     min_size=0, max_size=15))
def test_top_product_matches_a_direct_choice(spark, rows):
    from caisse.plans.collection_reports import _top_product_row

    sales = spark.createDataFrame([(f"d{i}", "s", p, 1, r, None, "c") for i, (p, r) in enumerate(rows)],
                                  SALE_DOCS)
    got = _top_product_row(sales).first()
    totals = {}
    for p, r in rows:
        totals[p] = totals.get(p, 0.0) + r
    if not totals:
        assert (got["product"], got["total_revenue"]) == ("N/A", 0.0)
        return
    best = min(totals.items(), key=lambda kv: (math.isnan(kv[1]), -kv[1] if not math.isnan(kv[1]) else 0,
                                               kv[0] is None, kv[0] or ""))
    assert got["product"] == best[0]


@SETTINGS
@given(values=st.lists(st.floats(min_value=-1e12, max_value=1e12), min_size=1, max_size=30))
def test_euro_text_matches_python_formatting(spark, values):
    from caisse.functions.numbers import euro_text

    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(euro_text(F.col("x"))).collect()]
    assert got == [f"{v:.2f}€" for v in values]


@SETTINGS
@given(rows=sales_rows)
def test_quality_counts_match_a_direct_count(spark, rows):
    from caisse.operators.quality import sales_quality

    sales = to_sales(spark, rows)
    customer_ids = ["c1", "C1", None]
    customers = spark.createDataFrame([(f"k{i}", c, "n", "e", "x", 30) for i, c in enumerate(customer_ids)],
                                      CUSTOMER_DOCS)
    got = {r["rule"]: r["documents"] for r in sales_quality(sales, customers).collect()}
    known = {c for c in customer_ids if c is not None}
    want = {
        "price_missing": sum(pr is None for _, _, pr, _ in rows),
        "price_not_positive": sum(pr is not None and not pr > 0 for _, _, pr, _ in rows),
        "quantity_missing": sum(q is None for _, q, _, _ in rows),
        "quantity_not_positive": sum(q is not None and q <= 0 for _, q, _, _ in rows),
        "product_missing": sum(p is None for p, _, _, _ in rows),
        "customer_missing": sum(c is None for _, _, _, c in rows),
        "orphan": sum(c is not None and c not in known for _, _, _, c in rows),
        "valid": sum(pr is not None and pr > 0 and q is not None and q > 0 and p is not None
                     and c is not None for p, q, pr, c in rows),
    }
    assert got == want


@SETTINGS
@given(rows=sales_rows)
def test_city_reports_match_a_direct_join(spark, rows):
    sales = to_sales(spark, rows)
    custs = [("k1", "c1", "Paris"), ("k2", "c1", "Lyon"), ("k3", None, "Nice"), ("k4", "c2", None),
             ("k5", "C1", "Paris")]
    customers = spark.createDataFrame([(k, i, "n", "e", city, 30) for k, i, city in custs], CUSTOMER_DOCS)
    for profile, null_safe in (("raw", False), ("live", True)):
        want = {}
        for _, q, pr, c in rows:
            for _, cid, city in custs:
                if cid == c and (c is not None or null_safe):
                    n, amt, buyers = want.get(city, (0, None, set()))
                    a = q * pr if q is not None and pr is not None else None
                    amt = amt if a is None else (a if amt is None else amt + a)
                    want[city] = (n + 1, amt, buyers | ({c} if c is not None else set()))
        got = {r["city"]: r for r in agg.city_report(sales, customers, profile).collect()}
        assert set(got) == set(want)
        for city, (n, amt, buyers) in want.items():
            assert got[city]["total_transactions"] == n
            if profile == "raw":
                assert close(got[city]["city_revenue"], amt)
                assert got[city]["unique_customers"] == len(buyers)
            else:
                assert close(got[city]["city_revenue"], round(amt or 0.0, 2))
