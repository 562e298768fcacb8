"""Jaccard links against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradewind.llm import jaccard_links
from tradewind.llm.common import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def token_set(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def brute_force(texts, percent=85):
    """{doc_id: (set size, component)} from all pairs."""
    sets = {i: token_set(t) for i, t in texts}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holders = {}
    for i, s in sets.items():
        for token in s:
            holders.setdefault(token, []).append(i)
    for i, s in sets.items():
        shared = {}
        for token in s:
            for j in holders[token]:
                shared[j] = shared.get(j, 0) + 1
        for j, n in shared.items():
            if 100 * n >= percent * (len(s) + len(sets[j]) - n):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(sets[i]), root(i)) for i in sets}


def edited(rng, words, changes):
    """Made-up edits: words replaced, dropped or added."""
    words = list(words)
    for _ in range(changes):
        at = rng.randrange(len(words))
        words[at : at + 1] = rng.choice([[], [f"new{rng.random()}"], [words[at], f"more{rng.random()}"]])
    return words


@pytest.fixture(scope="module")
def crowd():
    """Made-up texts: edited copies of a few bases, short ones, and a passage that many share."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(3000)]
    passage = rng.choices(vocabulary, k=60)
    texts = [None, "", " \n\t", "one", "One", "one two three", "a b c d e", "A b C d e", "a b c d e f"]
    for length in (8, 9, 10, 12, 30, 80, 200, 600):
        base = rng.choices(vocabulary, k=length)
        texts += [" ".join(base)] * 3
        for _ in range(60):
            texts.append(" ".join(edited(rng, base, rng.randint(1, 1 + length // 25))))
        chain = base  # each is close to the one before it only
        for _ in range(12):
            chain = edited(rng, chain, 1 + length // 60)
            texts.append(" ".join(chain))
    for _ in range(60):
        texts.append(" ".join(rng.choices(vocabulary, k=rng.randint(0, 200)) + passage))
    rng.shuffle(texts)
    return list(enumerate(texts, 1))


def test_components_equal_all_pairs(spark, crowd):
    # A clashing column, a row without an id and a repeated row make no difference.
    rows = [(i, t, 1) for i, t in crowd] + [(None, "one two three", 1), (*crowd[0], 1)]
    found = jaccard_links.jaccard_components(spark.createDataFrame(rows, "doc_id bigint, text string, size int")).collect()
    assert len(found) == len(crowd) + 1
    wanted = brute_force(crowd)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == wanted
    assert len({c for _, c in wanted.values()}) < len(crowd) - 200


def test_documents_equal_all_pairs(spark, sf_mid):
    documents = read_table(spark, sf_mid, "documents")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_links.document_components(spark, sf_mid).collect()}
    assert found == brute_force([(r.doc_id, r.text) for r in documents.collect()])


def test_no_documents(spark):
    assert jaccard_links.jaccard_components(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


@pytest.mark.parametrize("size", [6, 7, 9, 20, 47, 300])
def test_linked_sets_share_a_cell(size):
    rng = np.random.default_rng(size)
    for _ in range(300):
        tokens = rng.integers(0, 2**63, 2 * size, dtype=np.uint64)
        # As many differences as a link allows.
        smaller = int(rng.integers(-(-85 * size // 100), size + 1))
        shared = -(-85 * (size + smaller) // 185)
        if shared > smaller:
            continue
        pair = [np.unique(tokens[:size]), np.unique(np.concatenate([tokens[:shared], tokens[size : size + smaller - shared]]))]
        a, b = jaccard_links.cell_keys(pair)
        assert len(np.intersect1d(a, b)) or (pair[0].tobytes() == pair[1].tobytes())


@pytest.mark.parametrize("size", [20, 47, 300, 350, 410])
def test_linked_sets_share_the_least_number_of_cells(size):
    rng = np.random.default_rng(size)
    for _ in range(200):
        tokens = rng.integers(0, 2**63, 2 * size, dtype=np.uint64)
        smaller = int(rng.integers(-(-85 * size // 100), size + 1))
        shared = -(-85 * (size + smaller) // 185)
        if shared > smaller or shared == size:
            continue
        pair = [np.unique(tokens[:size]), np.unique(np.concatenate([tokens[:shared], tokens[size : size + smaller - shared]]))]
        (a, b), least = jaccard_links.cut_sets(pair)
        assert len(np.intersect1d(a, b)) >= max(least)


def test_sets_with_few_common_cells_are_left_out(spark):
    """A passage that many texts share makes no candidates of them; edited copies stay."""
    rng = random.Random(8)
    passage, base = ([f"{name}{i}" for i in range(n)] for name, n in (("p", 60), ("b", 300)))
    texts = [" ".join([f"t{n}x{i}" for i in range(240)] + passage) for n in range(40)]  # made-up words
    texts += [" ".join(edited(rng, base, 3)) for _ in range(3)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    drawn = jaccard_links.written(jaccard_links._sketches(documents, 85), "test-sketches")
    copies = drawn.select("print", "print2", F.col("doc_id").alias("id"), "size", "least")
    members = jaccard_links._cell_members(drawn, copies)
    assert {r.id for r in members.select("id").distinct().collect()} == {40, 41, 42}


def test_similar_sets_are_paired_once(spark):
    """However many cells two sets share, they meet once at each centre."""
    placed = spark.range(100).selectExpr("id div 2 as cell", "id % 2 as id", "9L as size", "id % 2 as component", "9L as largest")
    centres = spark.range(50).selectExpr("id as cell", "7L as centre")
    assert jaccard_links._by_centre(placed, centres).count() == 2


def test_cells_are_shuffled_once(spark):
    drawn = spark.createDataFrame([(1, 10, [5, 6])], "print bigint, size bigint, keys array<bigint>")
    plan = jaccard_links._shared_cells(drawn)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_cells_are_selected_without_python(spark):
    """Only texts go through Python: a second worker per task would hold as much memory again."""
    drawn = spark.createDataFrame(
        [(1, 10, [5, 6, 7]), (2, 11, [7, 8]), (3, 12, [9]), (4, 13, [])], "print bigint, size bigint, keys array<bigint>"
    )
    cells = jaccard_links._shared_cells(drawn)
    assert "EvalPython" not in cells._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, cells.select("cell", "print", "size").collect())) == [(7, 1, 10), (7, 2, 11)]


def test_rows_among_values(spark):
    """No listed row is lost, whatever place its bit has, and hardly any other is kept."""
    rows, listed = spark.range(-3000, 3000), set(range(-3000, 3000, 3))
    kept = jaccard_links._among(rows, "id", spark.range(-3000, 3000, 3).withColumnRenamed("id", "value"))
    found = [r.id for r in kept.collect()]
    assert listed <= set(found) and len(found) < len(listed) + 20


def shuffled_rows(df):
    """How many rows the exchanges of ``df`` wrote, once it has run without adaptive execution."""

    def count(node):
        own = node.metrics().apply("shuffleRecordsWritten").value() if node.nodeName() == "Exchange" else 0
        return own + sum(count(node.children().apply(i)) for i in range(node.children().size()))

    return count(df._jdf.queryExecution().executedPlan())


def test_keys_of_single_sets_stay_in_place(spark):
    """Without a broadcast of the repeated sets, only rows that may be repeated are shuffled with their keys."""
    drawn = spark.range(1000).selectExpr("id as doc_id", "id div 2 as print", "7L as print2", "array(id) as keys")
    # The set of document 9 is another one than that listed for its number.
    again = spark.createDataFrame([(3, 1, 7), (5, 2, 7), (9, 8, 7)], "doc_id bigint, print bigint, print2 bigint")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        once = jaccard_links._without_repeated(drawn, again)
        found = [r.doc_id for r in once.collect()]
        rows = shuffled_rows(once)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(found) == [i for i in range(1000) if i not in (3, 5)]
    assert 0 < rows < 30
