"""Token counts by a linear longest-match automaton.

Texts split into words with their leading space (`` ?letters``), runs of marks
and runs of white space. Each of these is cut greedily into the longest
vocabulary pieces. The automaton is a trie over the vocabulary with failure
links: when no child matches the next byte, the link leads to the node of what
remains after the pieces popped so far, and the link carries their number. So
the count takes one pass over the bytes and no piece is ever built.
"""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tradewind.llm.common import BoundedCache, read_table, tokenizer_file

CHUNK = re.compile(r" ?[^\W_]+| ?(?:[^\w\s]|_)+|\s+")


class PieceCounter:
    """Number of greedy longest-match pieces of a byte string."""

    def __init__(self, pieces: list[bytes]) -> None:
        child: dict[int, int] = {}  # node * 256 + byte -> node
        is_piece = [False]
        for piece in pieces:
            node = 0
            for byte in piece:
                following = child.get(node << 8 | byte)
                if following is None:
                    following = child[node << 8 | byte] = len(is_piece)
                    is_piece.append(False)
                node = following
            is_piece[node] = node > 0
        self._child = child
        self._link, self._popped = self._failure_links(child, is_piece)

    @staticmethod
    def _failure_links(child: dict[int, int], is_piece: list[bool]) -> tuple[list[int], list[int]]:
        """Per node: where matching resumes (-1: nowhere) and how many pieces that pops."""
        below: list[list[tuple[int, int]]] = [[] for _ in is_piece]
        for edge, node in child.items():
            below[edge >> 8].append((edge & 255, node))
        link, popped = [-1] * len(is_piece), [0] * len(is_piece)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in below[parent]:
                queue.append(node)
                if is_piece[node]:
                    link[node], popped[node] = 0, 1
                    continue
                at, count = link[parent], popped[parent]
                while at >= 0 and (at << 8 | byte) not in child:
                    at, count = link[at], count + popped[at]
                if at >= 0:
                    link[node], popped[node] = child[at << 8 | byte], count
        return link, popped

    def count(self, word: bytes) -> int:
        """Pieces of ``word``; a word with a byte that no piece covers counts as one unknown piece."""
        child, link, popped = self._child, self._link, self._popped
        node = total = 0
        for byte in word:
            following = child.get(node << 8 | byte)
            while following is None:
                total += popped[node]
                node = link[node]
                if node < 0:
                    return 1
                following = child.get(node << 8 | byte)
            node = following
        while node > 0:
            total += popped[node]
            node = link[node]
        return total if node == 0 else 1


def byte_level_pieces(tokenizer_json: bytes) -> list[bytes]:
    """The vocabulary of a byte-level tokenizer file as raw bytes.

    Such files write printable bytes as themselves and shift the others to code
    points from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    vocab = json.loads(tokenizer_json)["model"]["vocab"]
    return [bytes(byte_of[c] for c in piece) for piece in vocab if all(c in byte_of for c in piece)]


def count_tokens(documents: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """(doc_id, n_words, n_tokens) for every row of ``documents``.

    ``n_words`` counts the words, mark runs and white-space runs that matching
    treats one by one. Null and empty texts have 0 of both; repeated rows are
    counted each; other columns are ignored.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)  # a tokenizer's vocabulary: at most a few MB

    def count_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = PieceCounter(shared.value)
        lengths = BoundedCache(lambda chunk: counter.count(chunk.encode("utf-8", "replace")))
        for batch in batches:
            words, tokens = [], []
            for text in batch["text"]:
                chunks = CHUNK.findall(text or "")
                words.append(len(chunks))
                tokens.append(sum(map(lengths.__getitem__, chunks)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": words, "n_tokens": tokens})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(
        count_batches, f"doc_id {kind}, n_words bigint, n_tokens bigint"
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy piece counts of every document, with the byte-level 50k vocabulary."""
    vocabulary = byte_level_pieces(tokenizer_file("byte_bpe_50k.json"))
    return count_tokens(read_table(spark, folder, "documents"), vocabulary)
