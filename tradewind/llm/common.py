"""Helpers shared by the corpus operators: table access, written tables, word splitting."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

from tradewind.session import run_folder

# Letters and digits of any script; everything else separates words.
WORD = re.compile(r"[^\W_]+")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage: later stages and lost executors read the files
    instead of repeating the work.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file, read where the job is started and sent to the tasks.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class BoundedCache(dict):
    """A dict that computes missing values and is emptied when it holds ``limit`` keys.

    Lookups of known keys run at C speed through ``map(cache.__getitem__, keys)``.
    """

    def __init__(self, compute, limit: int = 150_000) -> None:
        super().__init__()
        self._compute = compute
        self._limit = limit

    def __missing__(self, key):
        if len(self) >= self._limit:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class BatchCache(dict):
    """Word -> value for values that are cheaper to compute many at a time.

    When it would hold more than ``limit`` words, only those asked for last stay, so its
    memory is bounded whatever the texts hold, and frequent words are not computed again.
    """

    def __init__(self, compute_many, limit: int = 150_000) -> None:
        super().__init__()
        self._compute_many = compute_many
        self._limit = limit

    def prepare(self, words) -> None:
        """Make sure that every word of ``words`` is present."""
        words = set(words)
        new = [w for w in words if w not in self]
        if len(self) + len(new) > self._limit:
            kept = {w: self[w] for w in words if w in self}
            self.clear()
            self.update(kept)
        for at in range(0, len(new), 20_000):  # what computing takes stays small too
            some = new[at : at + 20_000]
            self.update(zip(some, self._compute_many(some), strict=True))
