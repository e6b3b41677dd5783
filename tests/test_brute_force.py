"""Queries without a SQL statement, checked against plain-Python versions
computed from the same tables."""

from __future__ import annotations

import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from caisse.plans import documents


def table(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


# ------------------------------------------------------- stored report files

NUMBER = re.compile(r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)")


def number(text):
    return float(text) if NUMBER.fullmatch(text) else None


def split_fields(line: str) -> list[str]:
    """Field by field: one that begins with a quote ends its quoted part at the next undoubled quote."""
    fields, at = [], 0
    while True:
        field = ""
        if line[at : at + 1] == '"':
            quoted = re.compile(r'"((?:[^"]|"")*)("|$)').match(line, at)
            field, at = quoted[1].replace('""', '"'), quoted.end()
        end = line.find(",", at)
        fields.append(field + line[at : end if end >= 0 else len(line)])
        if end < 0:
            return fields
        at = end + 1


def parse_file(path: str, content: str):
    """(kept rows, rejected lines) of one stored report file."""
    kind = ("product" if re.search(r"(^|/)product-analysis/", path) else
            "city" if re.search(r"(^|/)(city-analysis|city-revenue)/", path) else None)
    if kind is None:
        return [], []
    pieces = content.split("\n")
    if pieces and pieces[-1] == "":
        pieces.pop()
    kept, rejected = [], []
    for piece in pieces:
        line = piece[:-1] if piece.endswith("\r") else piece
        line = line.strip()
        if line == "":
            rejected.append((path, line, "blank"))
            continue
        f = [x.strip() for x in split_fields(line)]
        if f[0] in ("product", "city"):
            rejected.append((path, line, "header"))
            continue
        if len(f) < (4 if kind == "product" else 2):
            rejected.append((path, line, "short"))
            continue

        def num(i, count):
            if i >= len(f) or f[i] == "":
                return 0 if count else 0.0, False
            d = number(f[i])
            if d is None or (count and (math.isnan(d) or math.isinf(d))):
                return None, True
            return (int(d) if count else d), False

        if kind == "product":
            vals = [num(1, True), num(2, True), num(3, False), num(4, False)]
            uniq = (None, False)
        else:
            vals = [num(1, True), (None, False), (None, False), num(2, False)]
            uniq = num(3, True) if len(f) > 3 else (None, False)
        if any(bad for _, bad in vals) or uniq[1]:
            rejected.append((path, line, "not_numeric"))
            continue
        kept.append((path, kind, f[0], vals[0][0], vals[1][0], vals[2][0], vals[3][0], uniq[0]))
    return kept, rejected


# ---------------------------------------------------- stored report documents

def doc_number(value):
    if isinstance(value, dict) and "$numberLong" in value:
        value = value["$numberLong"]
    if isinstance(value, bool) or value is None or isinstance(value, (dict, list)):
        return None
    if isinstance(value, (int, float)):
        return float(value)
    return number(str(value).strip())


# ------------------------------------------------------ counts and previews

def test_load_verification_and_preview(spark, sf001):
    sales, customers = table(sf001, "sale_docs"), table(sf001, "customer_docs")
    got = {r["collection"]: r for r in documents.load_verification(spark, sf001).collect()}
    assert got["sales"]["documents"] == len(sales)
    assert got["customers"]["documents"] == len(customers)
    assert got["sales"]["sample_id"] in {s["_id"] for s in sales}
    assert got["sales"]["both_loaded"] and got["customers"]["both_loaded"]
    preview = documents.input_preview(spark, sf001).collect()
    by_id = {s["_id"]: s for s in sales}
    assert len(preview) == 3 and len({r["_id"] for r in preview}) == 3
    for r in preview:
        expected = by_id[r["_id"]]
        assert all((r[k] == expected[k]) or (r[k] != r[k] and expected[k] != expected[k])
                   for k in expected)
