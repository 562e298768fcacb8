"""Token ids of a corpus in compact files, in document order.

Documents are range-partitioned by doc_id, encoded, and written as segments: one
Parquet row holds the ids of some consecutive documents as Simple-8b words with
block offsets, next to the documents' ids and lengths. Spark's writer commits
each file once, on any storage, also when a task is repeated.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradewind.llm import simple8b
from tradewind.llm.common import BoundedCache, read_table, tokenizer_file
from tradewind.session import run_folder

LETTERS = re.compile(r"[a-z\u00DF-\u00F6\u00F8-\u00FF]+")
# Byte-level models spell bytes that don't print as characters from 256 on.
SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
SPELLED = {b: chr(b) for b in SHOWN} | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in SHOWN)}


def _latin_tables() -> tuple[bytes, bytes, bytes]:
    """For each Latin-1 byte: its lower case, its kind, and the kinds after which a token starts there.

    The tokenizer splits a text into runs of letters, single digits and runs of marks, but
    an apostrophe may go with the letters after it. Kinds are bits: 1 letter, 2 mark, 4 digit,
    8 apostrophe. Other characters have none, so that nothing is cut next to them.
    """
    lower, kinds, cuts = bytearray(range(256)), bytearray(256), bytearray(256)
    for code in range(256):
        char = chr(code)
        if char in "\t\n\r":
            lower[code] = ord(" ")
        elif LETTERS.fullmatch(char.lower()):
            lower[code], kinds[code], cuts[code] = ord(char.lower()), 1, 2 | 4
        elif char in "0123456789":
            kinds[code], cuts[code] = 4, 1 | 2 | 4 | 8
        elif 32 < code < 127:
            kinds[code], cuts[code] = 8 if char == "'" else 2, 1 | 4
    return bytes(lower), bytes(kinds), bytes(cuts)


LOWER, KINDS, CUTS = _latin_tables()
SEGMENT_IDS = 1_000_000

SEGMENTS = (
    "part int, segment int, first bigint, doc_ids array<bigint>, n_tokens array<bigint>, "
    "n_ids bigint, block_offsets binary, words binary"
)


def latin_pieces(text: bytes) -> list[bytes]:
    """A Latin-1 text in lower case, cut at white space and wherever the tokenizer is sure to cut."""
    text = text.translate(LOWER)
    cut = np.frombuffer(text.translate(KINDS), np.uint8)[:-1] & np.frombuffer(text.translate(CUTS), np.uint8)[1:]
    places = np.flatnonzero(cut)
    if len(places):
        spaced = np.full(len(text) + len(places), ord(" "), dtype=np.uint8)
        kept = np.ones(len(spaced), dtype=bool)
        kept[places + np.arange(1, len(places) + 1)] = False
        spaced[kept] = np.frombuffer(text, np.uint8)
        text = spaced.tobytes()
    return text.split(b" ")


class WordEncoder:
    """Ids of texts by a tokenizer that lower-cases and drops white space.

    No token spans white space, so each word is encoded once and kept. Latin-1 texts
    are cut further, so that case and marks don't multiply the words to keep. There a run of letters
    goes straight to the tokenizer's model, and any other piece through the whole tokenizer.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._pieces = BoundedCache(self._piece_ids, limit=1_000_000)
        self._words = BoundedCache(self._word_ids)

    def _piece_ids(self, piece: bytes) -> bytes:
        text = piece.decode("latin-1")
        if not LETTERS.fullmatch(text):
            return self._word_ids(text)
        if not text.isascii():
            text = text.encode().decode("latin-1").translate(SPELLED)
        return array("I", [token.id for token in self._tokenizer.model.tokenize(text)]).tobytes()

    def _word_ids(self, word: str) -> bytes:
        return array("I", self._tokenizer.encode(word, add_special_tokens=False).ids).tobytes() if word else b""

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as unsigned 32-bit integers."""
        text = text or ""
        if "<|" not in text:  # special tokens are spelled in lower case only
            try:
                return b"".join(map(self._pieces.__getitem__, latin_pieces(text.encode("latin-1"))))
            except UnicodeEncodeError:
                pass
        return b"".join(map(self._words.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def encoder_of(tokenizer_json: bytes) -> WordEncoder:
    """The encoder of this Python process, whose known words serve all of its tasks."""
    return WordEncoder(tokenizer_json)


def write_token_files(documents: DataFrame, tokenizer_json: bytes, path: str, end_id: int = 1) -> None:
    """Encode every text and write the ids to ``path`` in ascending doc_id order.

    ``end_id`` follows each document; null and empty texts are only that. Rows
    with equal doc_id are written each; a null doc_id comes first. Special
    tokens spelled out in a text are encoded as the tokenizer does by default.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)  # a few MB

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoder_of(shared.value)
        end = np.array([end_id], dtype="<u4").tobytes()
        part, segment, first = TaskContext.get().partitionId(), 0, 0
        doc_ids, lengths, texts, held = [], [], [], 0

        def close() -> pd.DataFrame:
            words, offsets = simple8b.encode(np.frombuffer(b"".join(texts), dtype="<u4"))
            row = (part, segment, first, doc_ids, lengths, held, offsets.tobytes(), words.tobytes())
            return pd.DataFrame([row], columns=[c.split()[0] for c in SEGMENTS.split(", ")])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encoder.encode(text) + end
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                lengths.append(len(ids) // 4)
                texts.append(ids)
                held += len(ids) // 4
                if held >= SEGMENT_IDS:
                    yield close()
                    first += held
                    segment += 1
                    doc_ids, lengths, texts, held = [], [], [], 0
        if doc_ids:
            yield close()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(encode, SEGMENTS).write.option("compression", "none").parquet(path)


def segment_ids(n_ids: int, block_offsets: bytes, words: bytes) -> np.ndarray:
    """The ids of one segment."""
    return simple8b.decode(np.frombuffer(words, "<u8"), np.frombuffer(block_offsets, "<i8"), n_ids).astype("<u4")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document (doc_id, start, ids): ``start`` counts the ids of all documents before it."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = segment_ids(row.n_ids, row.block_offsets, row.words)
                lengths = np.asarray(row.n_tokens, dtype=np.int64)
                ends = np.cumsum(lengths)
                for at in range(0, len(lengths), 1000):
                    some = slice(at, at + 1000)
                    yield pd.DataFrame(
                        {
                            "part": row.part,
                            "place": row.first + ends[some] - lengths[some],
                            "doc_id": pd.array(list(row.doc_ids)[some], dtype="Int64"),
                            "ids": [ids[e - n : e].tobytes() for e, n in zip(ends[some], lengths[some], strict=True)],
                        }
                    )

    segments = spark.read.schema(SEGMENTS).parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n")).collect()  # one row per written partition
    base, total = {}, 0
    for part, n in sorted(parts):
        base[part] = total
        total += n
    bases = spark.createDataFrame([*base.items()], "part int, base bigint")
    documents = segments.mapInPandas(decode, "part int, place bigint, doc_id bigint, ids binary")
    return documents.join(F.broadcast(bases), "part").select(
        "doc_id", (F.col("base") + F.col("place")).alias("start"), "ids"
    )


def token_digests(documents: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of documents read from token files."""
    return documents.select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, read them back and describe each document's ids."""
    path = run_folder(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), path)
    return token_digests(read_token_files(spark, path))
