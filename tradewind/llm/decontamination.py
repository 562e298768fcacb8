"""Benchmark decontamination: find test items inside documents.

An item is short and a document may be long, so what counts is containment: the
share of the item's word shingles that the document holds. Documents are
partitioned by their number of shingles. Each size class cuts the range of hashes into
bins in proportion to that number and keeps the smallest hash per bin (MinHash with one
permutation). Items have a signature for each class, so a long document is
searched as finely as a short one. What shares a minimum is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.common import WORD, read_table
from tradewind.llm.shingles import SHINGLE_WORDS, SIMILARITY, ShingleHasher

ITEMS_PER_BLOCK = 100_000  # items searched for in one pass over the documents
SPARE_BITS = 3  # eight bins for each shingle: a shared one is its bin's minimum nine times in ten
FEW = 8  # items with fewer shingles are looked up by all of them


def minima(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The smallest of the sorted ``hashes`` in each of 2**bits equal ranges."""
    bins = hashes >> np.uint64(64 - bits)
    return hashes[np.concatenate([[True], bins[1:] != bins[:-1]])] if len(hashes) else hashes


class ItemIndex:
    """Signatures of some test items for every size class of documents."""

    def __init__(self, texts: list[str | None]) -> None:
        hasher = ShingleHasher()
        self._items, self._by_width = [], {}
        for place, text in enumerate(texts):
            words = hasher.words(text)
            self._items.append(hasher.shingles(words))
            if len(words):
                self._by_width.setdefault(min(SHINGLE_WORDS, len(words)), []).append(place)
        self._short = {w for w, places in self._by_width.items() if any(len(self._items[p]) < FEW for p in places)}
        self._signatures: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def _signature(self, width: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """(hash, item) of the signatures for one class, sorted by hash."""
        if (width, bits) not in self._signatures:
            places = self._by_width[width]
            kept = [self._items[p] if len(self._items[p]) < FEW else minima(self._items[p], bits) for p in places]
            hashes, owners = np.concatenate(kept), np.repeat(places, [len(k) for k in kept])
            order = np.argsort(hashes, kind="stable")
            self._signatures[width, bits] = hashes[order], owners[order]
        return self._signatures[width, bits]

    def find(self, words: np.ndarray, share: float) -> list[tuple[int, float]]:
        """(item, containment) of the items of which a text holds at least ``share``."""
        found = []
        for width in self._by_width:
            if len(words) < width:
                continue
            shingles = ShingleHasher.shingles(words, width)
            bits = min(40, int(len(shingles)).bit_length() + SPARE_BITS)
            hashes, owners = self._signature(width, bits)
            own = shingles if width in self._short else minima(shingles, bits)
            own = own[hashes[np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)] == own]
            begin, end = np.searchsorted(hashes, own), np.searchsorted(hashes, own, "right")
            for item in {i for a, b in zip(begin, end, strict=True) for i in owners[a:b].tolist()}:
                wanted = self._items[item]
                held = shingles[np.minimum(np.searchsorted(shingles, wanted), len(shingles) - 1)] == wanted
                if held.mean() >= share:
                    found.append((item, float(held.mean())))
        return sorted(found)


def _blocks(benchmark: DataFrame) -> Iterator[list]:
    """The items in blocks of bounded size, so that each can be sent to every task."""
    items = benchmark.select("item_id", "text")
    n_blocks = -(-items.count() // ITEMS_PER_BLOCK)
    for block in range(n_blocks):
        rows = items if n_blocks == 1 else items.filter(F.pmod(F.xxhash64("text", "item_id"), F.lit(n_blocks)) == block)
        yield rows.collect()


def _items_in(text: Column | str, index, share: float) -> Column:
    @F.pandas_udf("array<struct<item:int,containment:double>>")
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hasher = ShingleHasher()
        for batch in texts:
            found = (index.value.find(hasher.words(t), share) for t in batch)
            yield pd.Series([[{"item": i, "containment": c} for i, c in f] for f in found], dtype=object)

    return find(text)


def find_leaks(documents: DataFrame, benchmark: DataFrame, share: float = SIMILARITY) -> DataFrame:
    """(doc_id, item_id, containment): one row for each test item found in a document.

    Repeated documents and items give rows each. Null texts, and items without
    words, match nothing. An item of fewer than five words is one shingle.
    """
    spark = documents.sparkSession
    ids = benchmark.select("item_id").schema
    kind = ids["item_id"].dataType.simpleString()
    out = None
    for items in _blocks(benchmark):
        index = spark.sparkContext.broadcast(ItemIndex([r["text"] for r in items]))
        names = F.broadcast(spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(items)], f"item int, item_id {kind}"))
        found = documents.select("doc_id", F.explode(_items_in("text", index, share)).alias("hit"))
        found = found.select("doc_id", "hit.*").join(names, "item").select("doc_id", "item_id", "containment")
        out = found if out is None else out.unionAll(found)
    if out is None:
        none = F.lit(None)
        out = documents.select("doc_id", none.cast(kind).alias("item_id"), none.cast("double").alias("containment"))
        out = out.limit(0)
    return out


def without_leaks(documents: DataFrame, benchmark: DataFrame, share: float = SIMILARITY) -> DataFrame:
    """The documents in which no test item is found, with all their columns.

    Items of fewer than five words, such as a plain "yes", don't tell a leak from chance, so they remove
    nothing; :func:`find_leaks` reports them. Documents with null or empty texts stay.
    """
    for items in _blocks(benchmark):
        texts = [r["text"] for r in items if len(WORD.findall(r["text"] or "")) >= SHINGLE_WORDS]
        index = documents.sparkSession.sparkContext.broadcast(ItemIndex(texts))
        documents = documents.filter(F.size(_items_in("text", index, share)) == 0)
    return documents


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
