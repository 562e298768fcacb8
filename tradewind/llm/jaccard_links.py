"""Exact Jaccard links between documents, found through a token-group matrix.

A document is the set of its word n-grams. Copies count once. The other sets are cut
into more cells than two linked sets can have differences, so linked sets agree on a
whole cell, and on more of them the fewer tokens they have for their number of cells.
Sets that share enough cells are compared with the best known member of each cell, its
centre, and what is linked that way makes up a group.

For each group, the matrix stores the union of its members' tokens, as a row of bits. It bounds what a set
can have in common with the group, whatever its members look like. Only groups that may still hold a partner are
opened, and their members that share a centre with the set are compared. No pairs within a group are made.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.llm.common import BoundedCache, read_table, written
from tradewind.llm.near_duplicates import components
from tradewind.llm.shingles import ShingleHasher, mixed

WIDTH = 4  # words of a shingle
PERCENT = 85  # linked sets share at least this much of their union
FILTER_BITS = 2**24  # fixed, so that the filter can be sent to every task: 2 MB
MATRIX_BITS = 2048  # columns of the token-group matrix; tokens share them by hash, which only loosens the bounds
SPARE_BITS = np.uint64(16)  # left out of hashes that only select candidates, as short ones shuffle in less space
LEVELS = 8  # ways to cut a set that has many empty cells


class TokenSets:
    """The shingle sets of texts, as sorted 64-bit hashes."""

    def __init__(self) -> None:
        self._words = BoundedCache(xxhash.xxh64_intdigest)

    def of(self, text: str | None) -> np.ndarray:
        """Only A-Z are lower-cased; ASCII white space separates words."""
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        hashes = np.fromiter(map(self._words.__getitem__, words), dtype=np.uint64, count=len(words))
        return ShingleHasher.shingles(hashes, WIDTH)


def _size_classes(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(smallest size, cells, spare cells) of each size class.

    A set of n tokens has links to sets of percent * n / 100 or more tokens only. Two linked
    sets of r and s tokens differ in (100 - percent) / (100 + percent) * (r + s) at most.
    They agree on more cells than there are spare ones, so not only on empty cells if
    one of them has no more empty cells than that.
    """
    low = [1]
    while low[-1] < 2**40:
        low.append(max(low[-1] * 100 // percent + 1, low[-1] * 7 // 5))
    largest = [(b - 1, (b - 1) * 100 // percent) for _, b in pairwise(low)]
    low, cells = np.array(low[:-1]), np.array([(100 - percent) * (r + s) // (100 + percent) + 1 for r, s in largest])
    empty = cells * np.exp(-low / cells)  # expected for the smallest sets of a class
    spare = np.where(cells > 1, np.ceil(empty + 2 * np.sqrt(empty)), 0).astype(np.int64)
    return low, cells + spare, spare


def cell_keys(sets: list[np.ndarray], percent: int = PERCENT) -> list[np.ndarray]:
    """Keys of each set, of which two different sets share one if they are linked."""
    return cut_sets(sets, percent)[0]


def cut_sets(sets: list[np.ndarray], percent: int = PERCENT) -> tuple[list[np.ndarray], np.ndarray]:
    """(keys, least) of each set: a set shares at least ``least`` of its keys with every different set linked to it.

    A set is cut by the cells of its own size class, and by those of the class
    below if that has sets large enough for a link.
    """
    low, cells_of, spare = _size_classes(percent)
    size = np.array([len(s) for s in sets], dtype=np.int64)
    own = np.searchsorted(low, size, "right") - 1
    # A single cell would hold the whole set, which only copies share.
    mine = np.flatnonzero((size > 0) & (cells_of[own] > 1))
    below = np.flatnonzero((size > 0) & (own > 0) & (percent * size <= 100 * (low[own] - 1)) & (cells_of[own - 1] > 1))
    cut, kind = np.concatenate([mine, below]), np.concatenate([own[mine], own[below] - 1])
    # Each token that only one of two linked sets has changes one cell at most.
    partner = np.concatenate([100 * size[mine] // percent, low[own[below]] - 1])
    differences = (100 - percent) * (size[cut] + partner) // (100 + percent)
    least = np.full(len(sets), np.iinfo(np.int64).max)
    found_keys, found_owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for level in range(LEVELS):
        if not len(cut):
            break
        cells = cells_of[kind]
        start = np.cumsum(cells) - cells
        total = int(cells.sum())
        tokens = mixed(np.concatenate([sets[i] for i in cut]) + np.uint64(level))
        row = np.repeat(np.arange(len(cut)), size[cut])
        cell = ((tokens >> np.uint64(32)) * cells[row].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        place = start[row] + cell
        sums = np.zeros(total, dtype=np.uint64)
        np.add.at(sums, place, mixed(tokens))
        filled = np.bincount(place, minlength=total) > 0
        of = np.repeat(np.arange(len(cut)), cells)
        if level == 0:
            np.minimum.at(least, cut, np.bincount(of[filled], minlength=len(cut)) - differences)
        name = ((np.arange(total) - start[of]) * 1024 + kind[of] * LEVELS + level).astype(np.uint64)
        kept = filled if level < LEVELS - 1 else np.ones(total, dtype=bool)
        found_keys.append(mixed(sums[kept] + mixed(name[kept])) >> SPARE_BITS)
        found_owners.append(cut[of[kept]])
        # Two sets with many empty cells may agree on those only; they are cut in another way too.
        again = np.flatnonzero(np.bincount(of[~filled], minlength=len(cut)) > spare[kind])
        cut, kind = cut[again], kind[again]
    keys, owners = np.concatenate(found_keys).view(np.int64), np.concatenate(found_owners)
    order = np.argsort(owners, kind="stable")
    keys = np.split(keys[order], np.cumsum(np.bincount(owners, minlength=len(sets)))[:-1])
    return keys, np.maximum(least, 1)


def _prints(tokens: np.ndarray) -> tuple[int, int]:
    """Two 64-bit hashes that identify a set."""
    whole = xxhash.xxh3_128_intdigest(tokens.tobytes())
    return (whole >> 64) - 2**63, (whole & (2**64 - 1)) - 2**63


def _sketches(documents: DataFrame, percent: int) -> DataFrame:
    """(doc_id, size, print, print2, least, keys) of every document; ``least`` and ``keys`` as in :func:`cut_sets`."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = TokenSets()
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.iloc[at : at + 500]
                sets = [tokens.of(t) for t in rows["text"]]
                first, second = zip(*map(_prints, sets), strict=True)
                keys, least = cut_sets(sets, percent)
                yield pd.DataFrame(
                    {
                        "doc_id": rows["doc_id"], "size": [len(s) for s in sets],
                        "print": first, "print2": second, "least": least, "keys": keys,
                    }
                )

    return documents.mapInPandas(
        sketch, "doc_id bigint, size bigint, print bigint, print2 bigint, least bigint, keys array<bigint>"
    )


def _among(rows: DataFrame, column: str, values: DataFrame, how: str = "left_semi") -> DataFrame:
    """The ``rows`` whose ``column`` is among ``values`` (value), and a few others; no row is shuffled for it.

    With "left_anti" as ``how``, these are left out, and all rows that stay are certainly not among ``values``. A bit map of hashed values goes to every task: a value that it doesn't know is certainly absent. It is joined
    like a table, so that neither rows nor bits take memory in Python.
    """

    def place(of: str) -> Column:
        return F.pmod(F.xxhash64(of), F.lit(FILTER_BITS))

    known = values.select(place("value").alias("_place")).select(
        F.expr("_place div 64").alias("_word"), F.expr("shiftleft(1L, cast(_place % 64 as int))").alias("_bit")
    )
    known = known.groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))  # FILTER_BITS / 64 rows at most
    word, bit = F.floor(place(column) / 64), (place(column) % 64).cast("int")
    return rows.join(F.broadcast(known), (word == F.col("_word")) & (F.getbit("_bits", bit) == 1), how)


def _shared_cells(sets: DataFrame, name: str = "print") -> DataFrame:
    """The cells of ``sets``, a row for each of their ``keys``, that sets of different ``name`` have."""
    # All cells are shuffled here, and only once, so that a row should hold little else.
    cells = sets.select(F.explode("keys").alias("cell"), *(c for c in sets.columns if c != "keys"))
    same = Window.partitionBy("cell")
    cells = cells.withColumn("_low", F.min(name).over(same)).withColumn("_high", F.max(name).over(same))
    return cells.filter("_low < _high").drop("_low", "_high")


def _without_repeated(drawn: DataFrame, again: DataFrame) -> DataFrame:
    """The rows of ``drawn`` that aren't in ``again`` (doc_id, print, print2).

    The keys of a set take much space, so only rows that may be in ``again`` are shuffled to find out.
    """
    listed = again.select(F.col("doc_id").alias("value"))
    asked = _among(drawn, "doc_id", listed).join(again, ["doc_id", "print", "print2"], "left_anti")
    return _among(drawn, "doc_id", listed, "left_anti").unionByName(asked)


def _cell_members(drawn: DataFrame, copies: DataFrame) -> DataFrame:
    """(cell, id, size, least, print, print2, members) of the sets that share enough cells for a link.

    ``members`` counts the sets of the cell.
    """
    again = drawn.select("doc_id", "print", "print2").join(copies.select("print", "print2", "id"), ["print", "print2"])
    again = written(again.filter("doc_id != id").drop("id"), "repeated-sets")
    once = _without_repeated(drawn.filter("size > 0"), again)
    cells = written(_shared_cells(once.select(F.col("doc_id").alias("id"), "keys"), "id").distinct(), "shared-cells")
    enough = cells.groupBy("id").count().join(copies, "id").filter("count >= least").drop("count")
    found = written(cells.join(written(enough, "sets-with-enough-cells"), "id"), "cells-of-sets")
    used = found.groupBy("cell").agg(F.count("*").alias("members")).filter("members > 1")
    return written(found.join(used, "cell"), "cell-members")


def _matrix_row(tokens: np.ndarray) -> np.ndarray:
    """The columns of a set's tokens as bits of 64-bit words."""
    columns = np.zeros(MATRIX_BITS, dtype=np.uint8)
    columns[tokens % np.uint64(MATRIX_BITS)] = 1
    return np.packbits(columns).view(np.int64)


def _token_sets(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, tokens, size, bits) of the sets listed in ``ids`` (id, print, print2); ``bits`` is a row of the matrix."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = TokenSets()
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.iloc[at : at + 500]
                sets = [tokens.of(t) for t in rows["text"]]
                first, second = zip(*map(_prints, sets), strict=True)
                bits = [_matrix_row(s) for s in sets]
                size, sets = [len(s) for s in sets], [s.view(np.int64) for s in sets]
                yield pd.DataFrame(
                    {"id": rows["doc_id"], "print": first, "print2": second, "tokens": sets, "size": size, "bits": bits}
                )

    texts = _among(documents.select("doc_id", "text"), "doc_id", ids.select(F.col("id").alias("value")))
    found = texts.mapInPandas(
        hashed, "id bigint, print bigint, print2 bigint, tokens array<bigint>, size bigint, bits array<bigint>"
    )
    return found.join(ids, ["id", "print", "print2"], "left_semi").select("id", "tokens", "size", "bits")


def _least_overlap(first: Column, second: Column, percent: int) -> Column:
    """Tokens that two linked sets of these sizes share at least."""
    return F.ceil(F.lit(percent) * (first + second) / F.lit(100 + percent) - 1e-9)


def _most_shared(size: Column, bits: Column, others: Column) -> Column:
    """How many tokens of a set can be among others at most: each column that only the set uses holds a missing one."""
    alone = F.zip_with(bits, others, lambda a, b: F.bit_count(a.bitwiseAND(F.bitwise_not(b))))
    return size - F.aggregate(alone, F.lit(0), lambda total, n: total + n)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are linked: those that the matrix doesn't rule out are compared in full."""
    for end in ("a", "b"):
        rows = sets.select(F.col("id").alias(end), F.col("size").alias(f"{end}_size"), F.col("bits").alias(f"{end}_bits"))
        pairs = pairs.join(rows, end)
    needed = _least_overlap(F.col("a_size"), F.col("b_size"), percent)
    pairs = pairs.filter(F.least("a_size", "b_size") >= needed)
    pairs = pairs.filter(_most_shared(F.col("a_size"), F.col("a_bits"), F.col("b_bits")) >= needed)
    pairs = pairs.filter(_most_shared(F.col("b_size"), F.col("b_bits"), F.col("a_bits")) >= needed)
    pairs = written(pairs.select("a", "b"), "possible-links")
    first, second = (
        _among(sets.select("id", "tokens"), "id", pairs.select(F.col(end).alias("value")))
        .select(F.col("id").alias(end), F.col("tokens").alias(f"{end}_tokens"))
        for end in ("a", "b")
    )
    shared = F.size(F.array_intersect("a_tokens", "b_tokens"))
    whole = F.size("a_tokens") + F.size("b_tokens") - shared
    return pairs.join(first, "a").join(second, "b").filter(100 * shared >= percent * whole).select("a", "b")


def _by_centre(placed: DataFrame, centres: DataFrame) -> DataFrame:
    """(centre, id, size, component, largest) of the sets in ``placed``, once for each centre of their cells.

    Similar sets share many cells, but few centres: pairs made by centre are seldom made more than once.
    """
    return placed.join(centres, "cell").select("centre", "id", "size", "component", "largest").distinct()


def _links_between_groups(
    members: DataFrame, centres: DataFrame, groups: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """(a, b) of linked sets that are in different groups.

    ``members`` (cell, id, size, least) are the sets that share cells, ``centres`` (cell, centre) the best known
    of each cell, and ``groups`` (id, component) the sets linked so far.
    """
    placed = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed_cells = placed.groupBy("cell").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    placed = written(placed.join(mixed_cells.filter("low < high").select("cell"), "cell"), "cells-of-groups")
    enough = placed.groupBy("id").agg(F.count("*").alias("cells"), F.min("least").alias("needed")).filter("cells >= needed")
    placed = placed.join(written(enough.select("id"), "sets-near-groups"), "id")
    apart = written(placed.select("id", "size", "component").distinct(), "sets-of-groups")
    # What a set shares with all other groups together bounds how large a linked partner can be.
    tokens = _among(sets.select("id", "tokens"), "id", apart.select(F.col("id").alias("value")))
    tokens = tokens.join(apart.select("id", "component"), "id").select("id", "component", F.explode("tokens").alias("token"))
    tokens = tokens.withColumn("token", F.shiftrightunsigned("token", int(SPARE_BITS)))
    others = written(
        tokens.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .filter("low < high").select("token"),
        "shared-tokens",
    )
    outside = tokens.join(others, "token").groupBy("id").agg(F.count("*").alias("outside"))
    largest = F.floor(F.col("outside") * (100 + percent) / percent - F.col("size") + 1e-9)
    hopeful = written(
        outside.join(apart, "id").withColumn("largest", largest).filter(100 * F.col("largest") >= percent * F.col("size"))
        .select("id", "largest"),
        "hopeful-sets",
    )
    placed = placed.join(hopeful, "id")
    smallest = placed.groupBy("cell").agg(F.min("size").alias("smallest"), F.count("*").alias("members")).filter("members > 1")
    placed = placed.join(smallest, "cell").filter("largest >= smallest")
    placed = written(_by_centre(placed, centres), "hopeful-sets-by-centre")
    a, b = placed.alias("a"), placed.alias("b")
    pairs = written(
        a.join(b, "centre")
        .filter("a.component != b.component and a.id < b.id and a.largest >= b.size and b.largest >= a.size")
        .select(
            F.col("a.id").alias("a"), F.col("b.id").alias("b"), F.col("b.component").alias("component"),
            _least_overlap(F.col("a.size"), F.col("b.size"), percent).alias("needed"),
        )
        .distinct(),
        "pairs-between-groups",
    )
    asked = pairs.groupBy("a", "component").agg(F.min("needed").alias("needed"))
    own = sets.select("id", "size", "bits")
    words = [F.bit_or(F.col("bits")[i]) for i in range(MATRIX_BITS // 64)]
    matrix = own.join(apart.select("id", "component"), "id").groupBy("component").agg(F.array(*words).alias("union"))
    opened = (
        asked.join(own.withColumnRenamed("id", "a"), "a").join(matrix, "component")
        .filter(_most_shared(F.col("size"), F.col("bits"), F.col("union")) >= F.col("needed")).select("a", "component")
    )
    return _linked(pairs.join(opened, ["a", "component"]).select("a", "b"), sets, percent)


def jaccard_components(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) per document.

    Two documents are linked if their sets share at least ``percent`` of their union;
    ``component_id`` is the smallest doc_id that links lead to. Null texts and texts without words have
    an empty set and no links. A repeated doc_id gives a row each time, linked by its own text; rows without a doc_id are left out.
    """
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").filter("doc_id is not null")
    drawn = written(_sketches(documents, percent), "set-sketches")
    copies = drawn.filter("size > 0").groupBy("print", "print2")
    copies = written(
        copies.agg(F.min("doc_id").alias("id"), F.min("size").alias("size"), F.min("least").alias("least")), "distinct-sets"
    )
    members = _cell_members(drawn, copies)
    sets = written(_token_sets(documents, members.select("id", "print", "print2").distinct()), "token-sets")
    # A text with few changes shares most cells with the others: it makes the best centre of a group.
    reach = members.groupBy("id").agg(F.sum("members").alias("reach"))
    members = members.select("cell", "id", "size", "least")
    centred = members.join(written(reach, "reach"), "id")
    centres = written(centred.groupBy("cell").agg(F.max(F.struct("reach", "id")).alias("centre")), "centres")
    near = members.join(centres, "cell").filter("id != centre.id").select("id", "centre").distinct()
    # Each set is compared with its best centre, and only with the others if that isn't linked to it.
    best = near.groupBy("id").agg(F.max("centre")["id"].alias("b")).withColumnRenamed("id", "a")
    links = written(_linked(best, sets, percent), "links-to-centres")
    more = near.select(F.col("id").alias("a"), F.col("centre.id").alias("b")).join(links, "a", "left_anti")
    links = links.unionAll(written(_linked(more.join(best, ["a", "b"], "left_anti"), sets, percent), "more-links-to-centres"))
    groups = written(components(links), "linked-groups")
    centres = centres.select("cell", F.col("centre.id").alias("centre"))
    between = written(_links_between_groups(members, centres, groups, sets, percent), "links-between-groups")
    joined = written(components(links.unionAll(between)), "joined-groups")
    named = drawn.join(copies.select("print", "print2", "id"), ["print", "print2"], "left").join(joined, "id", "left")
    return named.select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "id", "doc_id").alias("component_id")
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """The component of every document under links of four-word shingle sets."""
    return jaccard_components(read_table(spark, folder, "documents"))
