"""Clusters of vectors and importance resampling against plain computations."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tradewind.llm import centroids, resampling
from tradewind.llm.common import read_table


def plain_clusters(vectors, clusters=16, rounds=3):
    """[(id, cluster, distance)] and the centroids, from Python integers."""
    order = sorted(vectors, key=lambda v: (hashlib.sha256(f"1:{v[0]}".encode()).hexdigest(), v[1]))
    middle = [list(v) for _, v in order[:clusters]]

    def assign():
        out = []
        for i, v in vectors:
            d, c = min((sum((a - b) ** 2 for a, b in zip(v, m, strict=True)), c) for c, m in enumerate(middle))
            out.append((i, c, d))
        return out

    for _ in range(rounds):
        held = {}
        for (_, c, _), (_, v) in zip(assign(), vectors, strict=True):
            held.setdefault(c, []).append(v)
        for c, vs in held.items():
            middle[c] = [sum(x) // len(vs) for x in zip(*vs, strict=True)]
    return assign(), middle


def check_clusters(rows, vectors, **options):
    assigned, middle = plain_clusters(vectors, **options)
    inertia = Counter()
    for _, c, d in assigned:
        inertia[c] += d
    wanted = [
        (i, c, d, inertia[c], sum(inertia.values()), hashlib.sha256(",".join(map(str, middle[c])).encode()).hexdigest())
        for i, c, d in assigned
    ]
    assert sorted(map(tuple, rows)) == sorted(wanted)


def test_clusters_equal_a_plain_computation(spark, sf_mid):
    vectors = [
        (r.vec_id, [math.floor(64 * x) for x in r.embedding]) for r in read_table(spark, sf_mid, "embeddings").collect()
    ]
    check_clusters(centroids.embedding_clusters(spark, sf_mid).collect(), vectors)


def test_clusters_of_tied_repeated_and_large_vectors(spark):
    rng = random.Random(2)
    vectors = [(i, [rng.randint(-2, 2) for _ in range(3)]) for i in range(200)] + [(7, [1, 1, 1])] * 3
    vectors += [(1000 + i, [rng.randint(-(2**26), 2**26) for _ in range(3)]) for i in range(20)]
    df = spark.createDataFrame([*vectors, (None, [1, 2, 3]), (5000, None)], "id bigint, vector array<bigint>")
    check_clusters(centroids.cluster_vectors(df, clusters=9).collect(), vectors, clusters=9)
    few = vectors[:4]
    check_clusters(centroids.cluster_vectors(df.filter("id < 4")).collect(), few)
    assert centroids.cluster_vectors(df.limit(0)).collect() == []


def test_vectors_that_are_left_out(spark):
    odd = [[1.0, float("nan")], [1.0, float("inf")], [1.0, None], [1.0], [1.0, 2.0, 3.0], None, [1e30, 0.0]]
    df = spark.createDataFrame([(v,) for v in [*odd, [-0.01, 0.5]]], "v array<float>")
    assert [r[0] for r in df.select(centroids.integer_vector(F.col("v"), 2)).collect()] == [None] * 7 + [[-1, 32]]


def test_simplex_bounds_enclose_the_distance():
    rng = np.random.default_rng(4)
    points = rng.integers(-100, 100, (60, 8))
    simplex = centroids.Simplex(points[:20], 5)
    apexes = simplex.apexes(simplex.distances(points))
    turned = apexes * [1, 1, 1, 1, -1]
    for a in range(60):
        true = np.sqrt(((points - points[a]) ** 2).sum(axis=1))
        assert (np.linalg.norm(apexes - apexes[a], axis=1) <= true + 1e-6).all()
        assert (np.linalg.norm(turned - apexes[a], axis=1) >= true - 1e-6).all()


def plain_resampling(documents, target):
    """{doc_id: (n_features, weight, score, rank)} from counters."""

    def features(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]

    found = {i: features(t) for i, t in documents}
    s = Counter(b for _, bs in found.values() for b in bs)
    t = Counter(b for text in target for b in features(text)[1])
    total, wanted = sum(s.values()), sum(t.values())
    out = {}
    for i, (words, buckets) in found.items():
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (total + 10000) / ((s[b] + 1) * (wanted + 10000)))) for b in buckets)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        out[i] = (words, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    long = sorted((-v[3], i) for i, v in out.items() if v[0] >= 20)
    rank = {i: n for n, (_, i) in enumerate(long[: 5 * len(long) // 100], 1)}
    return {i: (*v[1:], rank.get(i)) for i, v in out.items()}


def result(df):
    return {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in df.collect()}


def test_resampling_equals_a_plain_computation(spark, sf_mid):
    documents = [(r.doc_id, r.text) for r in read_table(spark, sf_mid, "documents").collect()]
    target = [r.text for r in read_table(spark, sf_mid, "benchmark").collect()]
    found = result(resampling.document_resampling(spark, sf_mid))
    assert found == plain_resampling(documents, target)
    assert sum(v[3] is not None for v in found.values()) > 10


def test_resampling_of_odd_texts(spark):
    rng = random.Random(1)
    texts = [None, "", "...", "One", "naïve Éa 日本 x-1", "a" * 5000] + [
        " ".join(rng.choices(["A", "b", "c", "É", "9"], k=rng.randint(1, 60))) for _ in range(100)
    ]
    rows = list(enumerate(texts))
    df = spark.createDataFrame([*((*r, 1) for r in rows), (None, "no id", 1)], "doc_id bigint, text string, weight int")
    target = spark.createDataFrame([("a b c",), (None,)], "text string")
    assert result(resampling.resampled(df, target)) == plain_resampling(rows, ["a b c", None])
    assert resampling.resampled(df.limit(0), target.limit(0)).collect() == []


def test_runs_of_words_are_the_same_in_blocks_of_any_size(monkeypatch):
    rng = random.Random(3)
    texts = [[rng.choice([b"a", b"bb", b"c" * 62, b"d" * 63, b"e" * 500]) for _ in range(rng.randint(0, 30))] for _ in range(20)]
    wanted = Counter(
        (i, zlib.crc32(b" ".join(t[at : at + n])) % 10000) for i, t in enumerate(texts) for n in (1, 2, 3) for at in range(len(t) - n + 1)
    )
    for block in (1, 2, 7, 1000):
        monkeypatch.setattr(resampling, "BLOCK", block)
        found = Counter()
        for text, slots, buckets in resampling.run_buckets(texts):
            found.update(zip(text.tolist(), buckets[slots].tolist(), strict=True))
        assert found == wanted


def test_runs_with_equal_keys_are_told_apart():
    runs = np.array([12, 12, 34, 1])
    slots, holder = resampling.intern(np.zeros(4, dtype=np.uint64), runs)
    assert slots[0] == slots[1] and len(set(slots.tolist())) == 3
    assert (holder[slots] == runs).all()
