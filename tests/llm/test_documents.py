"""Document operators against direct Python versions. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import json
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from caisse.llm import bpe, fingerprints, licenses, mixing, ngram_join, quality
from caisse.operators.components import connected_components
from caisse.llm.tokens import shingle_sets

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \t\n", "one", "ONE", "a b c d", "a b c d e", "A b\nc  d e", "x" * 5000, "é à ü ñ ß ø", "a b c d e " * 400]


def documents(spark, texts, **more):
    rows = [(i, t, *[v[i] for v in more.values()]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *[f"{k} string" for k in more]]))


def shingles(text):
    words = WORDS.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(texts):
    """Every pair compared; the least position that links lead to."""
    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            old, new = max(label[i], label[j]), min(label[i], label[j])
            label = [new if x == old else x for x in label]
    return [(i, len(s), x) for i, (s, x) in enumerate(zip(sets, label, strict=True))]


def varied_texts():
    """Unrelated texts, chains of ever more edited copies, and a passage that many share."""
    draw = np.random.default_rng(5)
    passage = " ".join(f"p{i}" for i in range(30))
    texts = [*ODD_TEXTS, *ODD_TEXTS[3:7]]
    for k in range(12):
        words = [f"w{draw.integers(400)}" for _ in range(60 + 10 * k)]
        texts.append(" ".join(words))
        for _ in range(k % 4 * 4):
            words[draw.integers(len(words))] = f"e{draw.integers(400)}"
            texts.append(" ".join(words))
        texts.append(" ".join([*words[:50], passage]))
    return texts


@pytest.mark.parametrize("part_shingles", [2_000_000, 500])
def test_components_equal_all_pairs(spark, part_shingles):
    texts = varied_texts()
    got = ngram_join.jaccard_components(spark, documents(spark, texts), part_shingles=part_shingles)
    assert sorted(map(tuple, got.collect())) == components(texts)


def test_copies_named_after_a_document_that_cannot_link(spark):
    """The copies fill several parts; a long document of least set id quotes them."""
    words = [f"w{i}" for i in range(100)]
    copies = [" ".join([*words[:i], "edited", *words[i + 1:]]) for i in range(10, 50)]
    ids = [ngram_join.set_id(s) for s in shingle_sets(pa.array(copies))]
    quoting = (" ".join([*words, *[f"q{k}x{i}" for i in range(500)]]) for k in itertools.count())
    texts = [*copies, next(t for t in quoting if ngram_join.set_id(next(shingle_sets(pa.array([t])))) < min(ids))]
    got = ngram_join.jaccard_components(spark, documents(spark, texts), part_shingles=500)
    assert sorted(map(tuple, got.collect())) == components(texts)


def test_components_of_no_documents(spark):
    assert ngram_join.jaccard_components(spark, documents(spark, ["a"]).limit(0)).count() == 0


def test_one_document_of_each_component_stays(spark):
    texts = varied_texts()
    kept = ngram_join.one_per_component(spark, documents(spark, texts, u=["x"] * len(texts)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, _, c in components(texts)})


def test_divide_skip_counts_like_a_full_count():
    draw = np.random.default_rng(1)
    lists = [np.unique(draw.integers(0, 40, size)) for size in (1, 2, 3, 5, 30, 39, 60, 80)]
    full = np.bincount(np.concatenate(lists), minlength=40)
    for needed in range(1, 9):
        docs, counts = ngram_join.divide_skip(lists, needed)
        assert dict(zip(docs.tolist(), counts.tolist(), strict=True)) == {d: int(c) for d, c in enumerate(full) if c >= needed}


def test_shingle_sets_equal_word_windows():
    sets = list(shingle_sets(pa.array(ODD_TEXTS)))
    assert [len(s) for s in sets] == [len(shingles(t)) for t in ODD_TEXTS]
    assert sets[3].tolist() == sets[4].tolist() and sets[6].tolist() == sets[7].tolist()


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 102), (101, 102), (100, 102)], "u long, v long")
    got = {r.node: r.root for r in connected_components(spark, links).collect()}
    assert {got.get(i, 0) for i in range(41)} == {0} and {got.get(i, 100) for i in (100, 101, 102)} == {100}


def test_encoding_equals_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    library = tokenizers.Tokenizer.from_file(path)
    texts = [*ODD_TEXTS, "<|endoftext|>Hi<|startoftext|> there", "it's WE'LL 123 ½", "ΑΣΣ İ Å 你好 😀", "a\x1cb \x85c", "ab" * 3000, "!!!???"]
    coded = bpe.decode(spark, bpe.encode(spark, documents(spark, texts), path), path)
    for row in coded.collect():
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(row.token_ids), "<u4").tolist() == expected
        assert row.decoded == library.decode(expected, skip_special_tokens=False)


def targets(sizes, weights):
    """Shares by weight; what exceeds three times a size goes to the others, until none does."""
    left, capped = dict(zip(range(len(sizes)), weights, strict=False)), {}
    while True:
        share = (sum(sizes) - sum(capped.values())) / sum(left.values())
        over = [i for i, w in left.items() if share * w > 3 * sizes[i]]
        if not over:
            return [capped.get(i, share * left.get(i, 0)) for i in range(len(sizes))]
        capped |= {i: 3 * sizes[i] for i in over}
        left = {i: w for i, w in left.items() if i not in over}


def test_mix_meets_its_targets(spark):
    sources = ["b"] * 400 + ["a"] * 30 + [None] * 200 + ["c"] * 300 + ["é"] * 5
    frame = documents(spark, [f"word{i} " * (1 + i % 7) for i in range(len(sources))], source=sources)
    rows = mixing.mix_sources(spark, frame).collect()
    order = ["a", "b", "c", "é", None]
    sizes = [sum(r.size for r in rows if r.source == s) for s in order]
    for source, size, target in zip(order, sizes, targets(sizes, [5, 2, 1, 5, 2]), strict=True):
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == size and own[0].target == pytest.approx(target)
        assert abs(sum(r.taken for r in own) - target) <= 8
    assert all(r.taken <= 3 * r.size for r in rows)
    assert sum(sizes) - 7 <= sum(r.taken for r in rows) <= sum(sizes)
    frame = frame.withColumns({"copies": F.lit("mine"), "turn": F.lit("mine"), "place": F.lit("mine"), "steps": F.lit("mine")})
    mixed = mixing.mixed_documents(spark, frame)
    assert mixed.columns == frame.columns and mixed.where("copies = 'mine' and place = 'mine'").count() == sum(r.copies for r in rows)


def test_next_documents_with_far_and_repeated_ids(spark):
    ids = [5, 1, 2, 2, 10**15, 7, 3, -9, *range(100, 160)]
    frame = spark.createDataFrame([(i, f"text {n}") for n, i in enumerate(ids)], "doc_id long, text string")
    rows = fingerprints.with_next(spark, fingerprints.shingle_sketch(frame, "text", "sketch").repartition(4)).collect()
    order = sorted(zip(ids, (f"text {n}" for n in range(len(ids))), strict=True))
    assert sorted((r.doc_id, r.text, r.next_text) for r in rows) == [(*a, b[1]) for a, b in zip(order, order[1:] + order[:1], strict=True)]
    assert fingerprints.with_next(spark, fingerprints.shingle_sketch(frame.limit(0), "text", "sketch")).collect() == []


def test_likeness_of_short_texts_is_close(spark):
    draw = np.random.default_rng(1)
    pairs = []
    for size in range(30, 80):
        words = [f"w{n}" for n in draw.integers(10_000, size=size)]
        pairs.append((" ".join(words), " ".join([*words[: size * 3 // 4], "other", "end"])))
    frame = fingerprints.shingle_sketch(fingerprints.shingle_sketch(spark.createDataFrame(pairs, "a string, b string"), "a", "x"), "b", "y")
    found = [r[0] for r in frame.select(fingerprints.likeness(F.col("x"), F.col("y"))).collect()]
    errors = [abs(f - len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))) for f, (a, b) in zip(found, pairs, strict=True)]
    assert np.mean(errors) < 0.06


def test_mix_of_nothing_and_of_empty_texts(spark):
    empty = documents(spark, [None, ""], source=["a", None])
    assert mixing.mix_sources(spark, empty.limit(0)).count() == 0
    assert [r.taken for r in mixing.mix_sources(spark, empty).collect()] == [0, 0]


def test_quality_grades_fit_held_out_texts(spark):
    draw = np.random.default_rng(3)
    texts, grades = [], []
    for i in range(600):
        grade = i % 3
        words = [f"w{draw.integers(200)}" for _ in range(40)]
        texts.append(" ".join(f"{w.upper()}!!" for w in words) if grade == 0 else " ".join([*words, *["rotten"] * (2 - grade)]))
        grades.append(grade)
    frame = documents(spark, texts)
    ratings = spark.createDataFrame(list(enumerate(grades[:400])), "doc_id long, grade int")
    model = quality.fit_quality(frame, ratings)
    rated = quality.rate_documents(spark, frame.where("doc_id >= 400"), model).collect()
    assert np.mean([round(r.expected_grade) == r.doc_id % 3 for r in rated]) > 0.9
    assert (np.diff(model.thresholds) >= 0).all()


def test_quality_without_ratings_keeps_everything(spark):
    frame = documents(spark, ODD_TEXTS)
    model = quality.fit_quality(frame, spark.createDataFrame([], "doc_id long, grade int"))
    assert {r.tail for r in quality.rate_documents(spark, frame, model).collect()} == {1.0}


def test_license_detections(spark):
    text = "SPDX-License-Identifier: GPL-2.0, licensed under the GNU Lesser General Public License v2.1. Under THE mit, (license) cc.by.nc"
    rows = licenses.scan_licenses(documents(spark, [text, None, "Ünder the mit license", "nothing here"])).orderBy("doc_id").collect()
    assert [d.label for d in rows[0].detections] == ["gpl-2", "lgpl-2.1"]
    assert [(h.word, h.label) for h in rows[0].phrase_hits] == [(16, "mit"), (20, "cc-by-nc")]
    assert [(r.n_words, len(r.detections), len(r.phrase_hits)) for r in rows[1:]] == [(0, 0, 0), (4, 0, 0), (2, 0, 0)]
    assert len(licenses.signature_rules()) > 200


def license_names(spark, texts):
    rows = licenses.scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    return [[d.label for d in r.detections] for r in rows]


def test_every_notice_form_is_scanned(spark):
    """Also texts that do not say the word license."""
    expected = {"Released under the GPLv3.": "gpl-3", "available under MIT": "mit", "distributed under Apache 2.0": "apache-2", "published under WTFPL": "wtfpl",
                "SPDX-License-Identifier: MIT-0": "mit-0", "License: MPL 2.0": "mpl-2", "License: the PSF license": "psf-2", "governed by the BSD-2-clause license": "bsd-2-clause"}
    assert license_names(spark, list(expected)) == [[label] for label in expected.values()]


def test_standard_headers_titles_and_license_texts(spark):
    expected = {
        " * you can redistribute it and/or modify\n * it under the terms of the GNU General Public License": "gpl",
        "# under the terms of the GNU General Public License as published by\n# the Free Software Foundation; either version 2 of the License": "gpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public\n License, v. 2.0.": "mpl-2",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
        "Redistribution and use in source and binary forms, with or without modification": "bsd",
        "MIT License\n\nCopyright (c) 2020": "mit", "# The MIT License (MIT)": "mit", "BSD 3-Clause License": "bsd-3-clause",
        "     GNU GENERAL PUBLIC LICENSE\n       Version 3, 29 June 2007\n": "gpl-3", "Apache License\n  Version 2.0, January 2004": "apache-2",
        "subject to the Apache License, Version 2.0": "apache-2"}
    found = license_names(spark, [*expected, "we compare the MIT License with others", "see MIT in spring"])
    assert [set(labels) for labels in found] == [*({label} for label in expected.values()), set(), set()]


def test_fingerprints_estimate_likeness(spark):
    half = " ".join(f"w{i}" for i in range(4000))
    frame = documents(spark, [half + " " + half.replace("w", "v"), half, None, "a b", "a b"])
    sketch = {r.doc_id: r.sketch for r in fingerprints.shingle_sketch(frame, "text", "sketch").collect()}
    pair = spark.createDataFrame([(sketch[1], sketch[0])], "a array<long>, b array<long>")
    a, b = F.col("a"), F.col("b")
    like, inside, both = pair.select(fingerprints.likeness(a, b), fingerprints.containment(a, b), fingerprints.merged(a, b)).first()
    assert both == sketch[0]
    assert like == pytest.approx(0.5, abs=0.08) and inside == 1.0
    assert sketch[2] == [] and sketch[3] == sketch[4] != []


def test_vocabulary_reads_special_tokens():
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        assert bpe.Vocabulary(path).special.keys() == {t["content"] for t in json.load(file)["added_tokens"]}
