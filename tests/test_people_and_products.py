"""Merged customers, companions and demand against plain Python versions. All rows are made up for the tests."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from caisse.plans.people import customer_master, merged_people, people_of
from caisse.schemas import CUSTOMER_DOCS, SALE_DOCS


def test_people_are_linked_by_ids_and_emails(spark):
    draw = random.Random(2)
    ids, emails = [None, *[f"c{i}" for i in range(40)]], [None, " ", *[f"a{i}@x.fr" for i in range(40)]]
    docs = [(f"{i:03d}", draw.choice(ids), draw.choice([None, f"n{i}"]), draw.choice(["", " ", "\t"]) + email.upper() if (email := draw.choice(emails)) and i % 3 else email,
             draw.choice([None, "Paris"]), draw.choice([None, i])) for i in range(90)]
    sales = [(str(i), None, "p", draw.choice([None, 1, 2]), 2.0, None, draw.choice([*ids, "orphan"])) for i in range(200)]
    person = {d[0]: d[0] for d in docs}
    for a, b in list(combinations(docs, 2)) * 8:
        if a[1] and a[1] == b[1] or (a[3] or "").strip() and a[3].strip().lower() == (b[3] or "").strip().lower():
            person[a[0]] = person[b[0]] = min(person[a[0]], person[b[0]])
    expected = []
    for p in sorted(set(person.values())):
        mine = [d for d in docs if person[d[0]] == p]
        bought = [s for s in sales if s[6] and s[6] in {d[1] for d in mine}]
        amounts = [s[3] * s[4] for s in bought if s[3]]
        newest = [next((d[k] for d in reversed(mine) if d[k] is not None), None) for k in (2, 3, 4, 5)]
        expected.append((p, len(mine), *newest, len(bought), sum(amounts) if amounts else None))
    customers = spark.createDataFrame(docs, CUSTOMER_DOCS)
    found = merged_people(customers, people_of(spark, customers), spark.createDataFrame(sales, SALE_DOCS))
    assert [tuple(r) for r in found.orderBy("person_id").collect()] == expected


def test_every_document_and_purchase_has_one_person(spark, sf001):
    people = customer_master(spark, sf001)
    customers, sales = (spark.read.parquet(f"{sf001}/{t}_docs.parquet") for t in ("customer", "sale"))
    known = sales.join(customers, sales["customer_id"] == customers["id"], "left_semi").count()
    assert tuple(people.selectExpr("sum(documents)", "sum(purchase_count)").first()) == (customers.count(), known)


def same_name(text):
    return " ".join(unicodedata.normalize("NFC", text).casefold().split())


def shown(names):
    """The most frequent spelling of each name, by spelling."""
    counts, groups = Counter(names), defaultdict(list)
    for name in counts:
        groups[same_name(name)].append(name)
    return {n: min(group, key=lambda s: (-counts[s], s.encode())) for group in groups.values() for n in group}


def companions(sales, count):
    known = [(s[2], s[6]) for s in sales if s[2] is not None and s[6] is not None]
    names, buyers = shown([p for p, _ in known]), defaultdict(set)
    for product, customer in known:
        buyers[names[product]].add(customer)
    rows = []
    for p in buyers:
        near = [(len(buyers[p] & b) ** 2 / (len(buyers[p]) * len(b)), q, len(buyers[p] & b)) for q, b in buyers.items() if q != p and buyers[p] & b]
        rows += [(p, i, q, c, a) for i, (a, q, c) in enumerate(sorted(near, key=lambda n: (-n[0], n[1].encode()))[:count], 1)]
    return sorted(rows)
