"""Equal texts by their chunks, against plain comparison. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from caisse.llm.chunk_dedup import GREATEST_CHUNK, LEAST_CHUNK, chunks, exact_duplicates


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def long_texts():
    """Texts of many chunks that differ in nothing, in case, in one letter or in order."""
    draw = np.random.default_rng(8)
    text = " ".join(f"W{n}" for n in draw.integers(5000, size=20_000))
    halves = [text[: len(text) // 2], text[len(text) // 2 :]]
    return [text, text.lower(), text[:-1] + "x", "x" + text, halves[1] + halves[0], "É" + text, "é" + text, "a" * 100_000, "A" * 100_000, "a" * 100_001]


@pytest.mark.parametrize("number_bits", [64, 3])
def test_equals_plain_comparison(spark, number_bits):
    texts = [None, "", " ", "One", "oNE", "İ", "i̇", *long_texts(), *["copy"] * 300, *long_texts()[:3]]
    ids = [7 * i % 1009 for i in range(len(texts))]
    frame = spark.createDataFrame([(i, t, 1, "mine") for i, t in zip(ids, texts, strict=True)], "doc_id long, text string, place int, numbers string")
    groups = {}
    for i, text in zip(ids, texts, strict=True):
        groups.setdefault(lowered(text), []).append(i)
    expected = [(i, max(groups[t]), len(groups[t]), i == max(groups[t]), hashlib.sha256(t.encode()).hexdigest())
                for i, t in zip(ids, map(lowered, texts), strict=True)]
    assert sorted(map(tuple, exact_duplicates(spark, frame.repartition(5), number_bits).collect())) == sorted(expected)


def test_one_of_repeated_rows_stays_and_no_rows(spark):
    frame = spark.createDataFrame([(1, "a"), (1, "A"), (1, "b"), (0, "a")], "doc_id long, text string")
    found = sorted((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_duplicates(spark, frame).collect())
    assert found == [(0, 1, 3, False), (1, 1, 1, True), (1, 1, 3, False), (1, 1, 3, True)]
    assert exact_duplicates(spark, frame.limit(0)).collect() == []


def test_chunks_hold_the_text_and_follow_its_content():
    text = long_texts()[0].encode()
    found = chunks(text)
    assert b"".join(found) == text and all(LEAST_CHUNK <= len(c) <= GREATEST_CHUNK for c in found[:-1])
    shifted = chunks(b"some words before " + text)
    assert len(set(found) & set(shifted)) > 0.9 * len(found)
    assert chunks(b"") == []
