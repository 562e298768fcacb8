"""Toxicity, near duplicates, decontamination, licenses, top products and the pipeline."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tradewind.llm import decontamination, licenses, near_duplicates, top_products, toxicity
from tradewind.llm.common import read_table

RNG = random.Random(11)
WORDS = ["".join(RNG.choices("abcdefghilmnoprstu", k=RNG.randint(3, 9))) for _ in range(4000)]


def prose(n: int) -> list[str]:
    return RNG.choices(WORDS, k=n)


def documents(spark, texts, first=0):
    rows = [(i, t, "x") for i, t in enumerate(texts, first)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, id string")


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(2)
    elements = rng.integers(0, 2**63, 80).astype(np.uint64)
    a, b = rng.random(80) * 3 + 0.1, rng.random(80) * 3 + 0.1
    drawn = near_duplicates.dart_signatures(
        np.concatenate([elements, elements]), np.concatenate([a, b]), np.repeat([0, 1], 80), 2, 4000
    )
    assert abs((drawn[0] == drawn[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_near_duplicate_groups(spark):
    base = prose(200)
    near = [*base[:100], "changed", *base[101:]]
    far = base[:100] + prose(100)
    texts = [" ".join(far), " ".join(base), " ".join(near), " ".join(base).upper() + "!", None, "", "", "Short text", "short, text"]
    texts += [" ".join(prose(60)) for _ in range(20)]
    found = near_duplicates.near_duplicate_groups(documents(spark, texts).unionAll(documents(spark, [None], 4)))
    groups = {r.doc_id: r.group_id for r in found.collect()}
    assert [groups[i] for i in range(9)] == [0, 1, 1, 1, 4, 5, 6, 7, 7]
    assert all(groups[i] == i for i in range(9, len(texts)))
    kept = near_duplicates.without_near_duplicates(documents(spark, texts))
    assert kept.columns == ["doc_id", "text", "id"] and kept.count() == len(texts) - 3
    assert near_duplicates.near_duplicate_groups(documents(spark, texts).limit(0)).count() == 0


def test_pairs_in_a_crowd_of_edited_copies_are_linked(spark):
    rng, texts = random.Random(3), []
    base = rng.choices(WORDS, k=200)
    for _ in range(200):  # the copies of a pair resemble each other, but no other copy
        copy = base[:100] + rng.choices(WORDS, k=20) + base[120:]
        texts += [" ".join(copy), " ".join(copy[:20] + rng.choices(WORDS, k=17) + copy[37:])]
    found = near_duplicates.near_duplicate_groups(documents(spark, texts))
    assert {r.doc_id: r.group_id for r in found.collect()} == {i: i - i % 2 for i in range(len(texts))}


def test_components_join_chains(spark):
    edges = [(i, i + 1) for i in range(1, 12)] + [(30, 20), (20, 30), (31, 20)]
    found = near_duplicates.components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert {tuple(r) for r in found.collect()} == {(i, 1) for i in range(1, 13)} | {(20, 20), (30, 20), (31, 20)}


def test_leaks_of_any_length_are_found(spark):
    items = [(i, " ".join(prose(n))) for i, n in enumerate((3, 5, 6, 12, 40, 400))] + [(6, None), (7, "..."), (1, "other words here now too")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    texts = [" ".join([*prose(9000), item or "", *prose(3000)]) for _, item in items[:6]]
    half = " ".join([*items[4][1].split()[:20], *prose(50)])
    found = decontamination.find_leaks(documents(spark, [*texts, half, None, "", items[4][1].upper()]), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(6)} | {(9, 4)}
    clean = decontamination.without_leaks(documents(spark, [*texts, half, None]), benchmark)
    assert sorted(r.doc_id for r in clean.collect()) == [0, 6, 7]  # an item of three words removes nothing
    assert decontamination.find_leaks(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_license_names_equal_a_plain_search(spark):
    texts = [
        None, "", "MIT License mit license\nMIT\n\nLicense", "xcc by cc byx CC-BY", " \n ", "é MIT\x00license ÀB",
        "cc by cc by", "\n\nGNU General\nPublic License\n",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
        "of the is to any a this " * 50,
    ]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    rows = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        lower = (text or "").translate(str.maketrans(licenses.UPPER, licenses.LOWER))
        words, places = word.findall(lower), []
        for phrase in licenses.PHRASES:
            wanted = phrase.split()
            places += [k for k in range(len(words)) if words[k : k + len(wanted)] == wanted]
        row = rows[i]
        expected = (len(words), len(places), min(places, default=None), max(places, default=None))
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == expected, text
    assert (rows[8].base_labels, rows[8].labels, rows[8].score) == ("", "mit", 1.0)
    assert (rows[9].labels, rows[9].score) == ("", 0.0)
    assert licenses.scan_licenses(documents(spark, texts).limit(0)).count() == 0


def test_license_notices_are_told_apart(spark):
    granted = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}\n" \
        "Public License as published by the Free Software Foundation; either version {} of the License, or later."
    texts = {  # made-up documents around common notices
        granted.format("General", "2"): "gpl,gpl-2.0",
        granted.format("General", "3"): "gpl,gpl-3.0",
        granted.format("Lesser General", "2.1"): "lgpl,lgpl-2.1",
        granted.format("Affero General", "3"): "agpl,agpl-3.0",
        "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.": "cc-by-nc-nd",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "Permission to use, copy, modify, and/or distribute this software for any purpose\nwith or without fee is hereby granted": "isc",
        # The same words in another order, and a sentence that shares many of them.
        "any person of free charge granted hereby is permission to software this of copy a obtaining": "",
        "The house is provided without any warranty, express or implied, as is the software of this kind.": "",
    }
    rows = {r.doc_id: r.labels for r in licenses.scan_licenses(documents(spark, list(texts))).collect()}
    assert {t: rows[i] for i, t in enumerate(texts)} == texts


def test_wrapped_license_sentences_are_found(spark):
    bsd = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:"""
    mpl = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this file */"""
    narrow = "\n".join(["some words before"] * 5 + bsd.replace("#", "").split())
    rows = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, [bsd, mpl, narrow])).collect()}
    assert [(rows[i].labels, rows[i].score) for i in range(3)] == [("bsd", 1.0), ("mpl-2.0", 1.0), ("bsd", 1.0)]


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    values = rng.integers(-40, 40, (300, 6)).astype(float)
    values[50:120] = values[50]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(900, None)]
    vectors = spark.createDataFrame(rows, "id bigint, vector array<double>")
    found = top_products.largest_products(vectors, vectors.filter("id % 10 = 0")).collect()
    expected = []
    for q in range(0, 300, 10):
        best = sorted((-int(values[q] @ values[i]), i) for i in range(300) if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == expected
    assert top_products.largest_products(vectors.limit(0), vectors.limit(0)).count() == 0
    assert top_products.largest_products(vectors.limit(3), vectors.limit(1)).count() == 2


def test_odd_vectors_are_left_out(spark):
    rows = [(1, [0.5, -0.001]), (2, [float("nan"), 1.0]), (3, [None, 1.0]), (4, None), (5, [float("inf")])]
    vectors = spark.createDataFrame(rows, "id bigint, v array<float>")
    assert [r[0] for r in vectors.select(top_products.scaled(F.col("v"))).collect()] == [[128.0, -1.0], None, None, None, None]


def test_toxicity_on_held_out_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    scored = toxicity.document_toxicity(spark, folder)
    rows = scored.filter("held_out").join(read_table(spark, folder, "labels"), "doc_id").collect()
    toxic, clean = ([r.score for r in rows if r.toxic == t] for t in (1, 0))
    wins = np.mean([(a > b) + 0.5 * (a == b) for a in toxic for b in clean])
    assert wins > 0.97


def test_toxicity_without_labels(spark):
    docs = documents(spark, [None, "", "you id1ot", "a calm text"])
    labels = spark.createDataFrame([(0, None)], "doc_id bigint, toxic int")
    rows = toxicity.fit_toxicity(docs, labels).add_score(docs, "score").orderBy("doc_id").collect()
    assert [r.score for r in rows] == [0.0, 0.0, 0.5, 0.0]


@pytest.fixture(scope="module")
def staged(spark, sf_small):
    docs, sizes = read_table(spark, sf_small, "documents"), []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf_small).cache()
        sizes.append((docs.count(), docs.columns))
    return sizes


def test_pipeline_stages_keep_columns_and_most_rows(staged, spark, sf_small):
    source = read_table(spark, sf_small, "documents")
    counts = [n for n, _ in staged]
    assert all(columns == source.columns for _, columns in staged[:-1])
    assert source.count() >= counts[0] > counts[1] >= counts[2] == counts[3] == counts[4] > source.count() / 2
