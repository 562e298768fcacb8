"""Importance resampling of documents towards a target text collection.

Runs of one to three words are hashed into buckets. A bucket's gain tells how much
more common it is in the target than in the documents, and a document's weight is the sum of
its gains. Random noise with a Gumbel distribution turns the highest scores into a weighted sample.

Each block of text interns its word runs in an open-addressed table, so that
the bytes of a run are hashed into a bucket once, however often it occurs. Occurrences
keep the slot of their run, through which they look up buckets and gains.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.common import read_table, written
from tradewind.llm.shingles import mixed

BUCKETS = 10_000
LONGEST = 3  # words of a run
FEWEST_WORDS = 20  # shorter documents aren't drawn
SHARE = 5  # percent of the documents that are drawn
SEED = 42
BITS = 20  # of a word's number in a run
BLOCK = 200_000  # words interned at a time, fewer than 2**BITS
SHORT = 64  # bytes up to which words share tables for their checksums
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# ASCII characters other than letters and digits separate words.
SPACED = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in LETTERS)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8; only A-Z are lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(SPACED).split()


class WordIds(dict):
    """Numbers words as they come, from 1."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self) + 1
        return number


def intern(keys: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(slot of each run, run that each slot holds, or 0) of an open-addressed table.

    ``runs`` spell the words by their numbers. They are compared too, so runs with
    the same key but other bytes get slots of their own.
    """
    size = 1 << (2 * len(keys)).bit_length()
    holder = np.zeros(size, dtype=np.int64)
    slots = (keys >> np.uint64(20)).astype(np.int64) & (size - 1)
    waiting = np.arange(len(keys))
    while len(waiting):
        at, wanted = slots[waiting], runs[waiting]
        free = holder[at] == 0
        holder[at[free]] = wanted[free]  # of several runs, one gets the slot
        waiting = waiting[holder[at] != wanted]
        slots[waiting] = (slots[waiting] + 1) & (size - 1)
    return slots, holder


@cache
def _longer() -> np.ndarray:
    """What 0 to SHORT - 1 more bytes do to a checksum: for each byte of it, the 256 changes.

    A checksum of joined parts is that of the first, changed by the length of the second, xor that of the second.
    """
    changes = [
        [[zlib.crc32(bytes(n), b << 8 * i) ^ zlib.crc32(bytes(n)) for b in range(256)] for i in range(4)]
        for n in range(SHORT)
    ]
    return np.array(changes, dtype=np.uint32)


def _checksums(runs: np.ndarray, words: list[bytes]) -> np.ndarray:
    """crc32 of the bytes of each run, its words joined by single spaces."""
    spaced = [b" " + w for w in words]
    first = np.array([0, *map(zlib.crc32, words)], dtype=np.uint32)
    next_one = np.array([0, *map(zlib.crc32, spaced)], dtype=np.uint32)
    size = np.array([0, *map(len, spaced)])
    last = (1 << BITS) - 1
    sums = first[runs & last]
    for n in range(1, LONGEST):
        more = np.flatnonzero(runs >> BITS * n)
        word, before = runs[more] >> BITS * n & last, sums[more]
        length = np.where(size[word] < SHORT, size[word], 0)
        after = next_one[word]
        for i in range(4):
            after = after ^ _longer()[length, i, before >> 8 * i & 255]
        for at in np.flatnonzero(length == 0):  # very long words
            after[at] = zlib.crc32(spaced[word[at] - 1], int(before[at]))
        sums[more] = after
    return sums


def run_buckets(texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text, slot, bucket of each slot) of all runs of one to three words, block by block."""
    words = [w for t in texts for w in t]
    ends = np.cumsum([len(t) for t in texts])
    for start in range(0, len(words), BLOCK):
        block = words[start : start + BLOCK + LONGEST - 1]
        numbers = WordIds()
        ids = np.fromiter(map(numbers.__getitem__, block), dtype=np.int64, count=len(block))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbers), dtype=np.uint64, count=len(numbers))[ids - 1]
        at = np.arange(min(BLOCK, len(block)))
        text = np.searchsorted(ends, start + at, "right")
        left = ends[text] - start - at
        key, run = np.zeros(len(at), dtype=np.uint64), np.zeros(len(at), dtype=np.int64)
        owners, keys, runs = [], [], []
        for n in range(LONGEST):
            fits = left > n
            at, text, left, key, run = at[fits], text[fits], left[fits], key[fits], run[fits]
            key = mixed(key + hashes[at + n])
            run = run | ids[at + n] << BITS * n
            owners.append(text)
            keys.append(key)
            runs.append(run)
        slots, holder = intern(np.concatenate(keys), np.concatenate(runs))
        used = np.flatnonzero(holder)
        buckets = np.zeros(len(holder), dtype=np.int64)
        buckets[used] = _checksums(holder[used], list(numbers)) % BUCKETS
        yield np.concatenate(owners), slots, buckets


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of words each bucket holds, over a whole table with a column text."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for at in range(0, len(batch), 500):
                for _, slots, buckets in run_buckets([words_of(t) for t in batch["text"].iloc[at : at + 500]]):
                    held = np.bincount(slots, minlength=len(buckets))
                    total += np.bincount(buckets, held, minlength=BUCKETS).astype(np.int64)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "runs": total[used]})

    parts = texts.select("text").mapInPandas(count, "bucket int, runs bigint")
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("runs").alias("runs")).collect():  # BUCKETS rows at most
        counts[row["bucket"]] = row["runs"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed shares in target and source, rounded down."""
    wanted = (target + 1.0) * (source.sum() + float(BUCKETS))
    given = (source + 1.0) * (target.sum() + float(BUCKETS))
    return np.floor(1000 * np.log(wanted / given)).astype(np.int64)


def weighted(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) per document."""

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.iloc[at : at + 500]
                words = [words_of(t) for t in rows["text"]]
                features, weight = np.zeros((2, len(rows)), dtype=np.int64)
                for text, slots, buckets in run_buckets(words):
                    features += np.bincount(text, minlength=len(rows))
                    weight += np.bincount(text, gains[buckets][slots], minlength=len(rows)).astype(np.int64)
                yield pd.DataFrame(
                    {"doc_id": rows["doc_id"], "n_words": list(map(len, words)), "n_features": features, "weight": weight}
                )

    return documents.select("doc_id", "text").mapInPandas(
        weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint"
    )


def resampled(documents: DataFrame, target: DataFrame, share: int = SHARE, seed: int = SEED) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) per document.

    ``rank`` numbers the ``share`` percent of documents that are drawn, by
    score and then doc_id; it is null for the others, and for documents of fewer than 20 words. Null and empty texts weigh 0.
    Repeated rows are drawn each by itself. Rows without a doc_id are left out, and don't count as documents.
    """
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").filter("doc_id is not null")
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 2.0**32)))
    scored = written(weighted(documents, gains).withColumn("score", F.col("weight") + noise), "document-scores")
    eligible = F.col("n_words") >= FEWEST_WORDS
    # Sorted rows know their task and their place in it; the tasks' row counts make that a rank.
    order = F.monotonically_increasing_id()
    ordered = scored.orderBy(eligible.desc(), F.col("score").desc(), "doc_id")
    ordered = written(ordered.withColumn("task", F.shiftright(order, 33)).withColumn("place", order % 2**33), "ordered-scores")
    before, starts = 0, []
    for task, n in sorted(map(tuple, ordered.groupBy("task").count().collect())):  # a row for each task
        starts.append((task, before))
        before += n
    starts = ordered.sparkSession.createDataFrame(starts, "task bigint, start bigint")
    last = ordered.filter(eligible).count() * share // 100
    rank = F.col("start") + F.col("place") + 1
    return ordered.join(F.broadcast(starts), "task").select(
        "doc_id", "n_features", "weight", "score", F.when(rank <= last, rank).alias("rank")
    )


def document_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the documents that are most like the benchmark texts, by weighted chance."""
    return resampled(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
