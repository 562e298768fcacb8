"""Subword encoding and decoding with a byte-pair model file, by suffix-array matching.

The words of a batch that are not known yet are written one behind the other and
indexed by a suffix array. A binary search finds the range of suffixes that
start with each piece, which gives every occurrence of every piece at once.
These occurrences are edges between text positions. Sorted by where they end,
they are relaxed from left to right.

In a byte-pair model, exactly one last piece is right for each prefix of a word:
the one that does not merge with what precedes it. So relaxing keeps the edge
whose piece may follow the piece kept at its start, and the result equals that of
merging pairs by priority.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from tradewind.llm.common import BatchCache, read_table, tokenizer_file

SPACE = "▁"  # stands for a space in pieces
UNIT = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
NORMAL, UNKNOWN, BYTE = 1, 2, 6  # piece types of the model file
END, STRANGE = 0, 1  # character codes: between words; in no piece
GROUP = 4  # characters compared at once
NEVER = np.int64(2**40)
ROWS = 1000  # texts encoded at a time, and returned at once to free their memory


class SubwordModel:
    """Tables of a byte-pair model: pieces as characters, how each was merged, and which pairs merge."""

    def __init__(self, model_file: bytes) -> None:
        self.source = model_file
        proto = model_pb2.ModelProto()
        proto.ParseFromString(model_file)
        if proto.trainer_spec.model_type != 2 or proto.normalizer_spec.name != "identity":
            raise ValueError("only byte-pair models without normalisation are supported")
        self.texts = [p.piece for p in proto.pieces]
        self.byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.unknown_id = next(i for i, p in enumerate(proto.pieces) if p.type == UNKNOWN)
        rank = {p.piece: -p.score for p in proto.pieces if p.type == NORMAL}
        order = {score: i for i, score in enumerate(sorted({s for t, s in rank.items() if len(t) > 1}))}
        rank = {t: order[s] for t, s in rank.items() if len(t) > 1}
        letters = sorted({c for p in proto.pieces if p.type == NORMAL for c in p.piece})
        if "\n" in letters or any(SPACE in t.lstrip(SPACE) for t in rank):
            raise ValueError("a piece of this model spans words")
        normal = [(p.piece, i) for i, p in enumerate(proto.pieces) if p.type == NORMAL]
        known = {t for t, _ in normal}
        normal += [(c, self.unknown_id) for c in letters if c not in known]
        splits = {t: _last_merge(t, rank) if len(t) > 1 else ("", "") for t, _ in normal}
        kept = [(t, i) for t, i in normal if splits[t] is not None]
        place = {t: k for k, (t, _) in enumerate(kept)}
        self.ids = np.array([*(i for _, i in kept), -1], dtype=np.int32)  # the last one: a strange character
        self.lengths = np.array([*(len(t) for t, _ in kept), 1], dtype=np.int64)
        self.made = np.array([*(rank.get(t, -1) for t, _ in kept), -1], dtype=np.int64)
        self.left, self.right = (
            np.array([*(place.get(splits[t][side], -1) for t, _ in kept), -1], dtype=np.int64) for side in (0, 1)
        )
        pairs = {}
        for t, r in rank.items():
            for cut in range(1, len(t)):
                a, b = place.get(t[:cut]), place.get(t[cut:])
                if a is not None and b is not None:
                    pairs[a * len(self.ids) + b] = r
        self.pair_keys = np.array(sorted(pairs), dtype=np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], dtype=np.int64)
        self.letters = np.array([ord(c) for c in letters], dtype=np.uint32)
        width = GROUP
        while width < max(len(t) for t, _ in kept):
            width *= 2
        code = {c: i + 2 for i, c in enumerate(letters)}
        self.codes = np.zeros((len(kept), width), dtype=np.uint64)
        for k, (t, _) in enumerate(kept):
            self.codes[k, : len(t)] = [code[c] for c in t]
        bigrams = {code[a] << 32 | code[b] for t in rank for a, b in zip(t, t[1:], strict=False)}
        self.bigrams = np.array(sorted(bigrams), dtype=np.uint64)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, SubwordModel) and self.source == other.source

    def __hash__(self) -> int:
        return hash(self.source)


def _last_merge(piece: str, rank: dict[str, int]) -> tuple[str, str] | None:
    """The two parts that merging makes ``piece`` of at last; None if merging never makes it."""
    parts = list(piece)
    while len(parts) > 2:
        best = min(range(len(parts) - 1), key=lambda i: rank.get(parts[i] + parts[i + 1], NEVER))
        if parts[best] + parts[best + 1] not in rank:
            return None
        parts[best : best + 2] = [parts[best] + parts[best + 1]]
    return parts[0], parts[1]


class SubwordEncoder:
    """Encodes many words at a time."""

    def __init__(self, model: SubwordModel) -> None:
        self.model = model
        self._bits = np.uint64(int(len(model.letters) + 2).bit_length())
        self._tags = np.full(1 << 20, -1, dtype=np.int64)  # remembered pairs, by a hash
        self._follows = np.zeros(1 << 20, dtype=bool)

    # -- occurrences ---------------------------------------------------------

    def _packed(self, codes: np.ndarray, fill: int = 0, lengths: np.ndarray | None = None) -> np.ndarray:
        """GROUP columns as one number; ``fill`` replaces what lies behind each length."""
        out = np.zeros(len(codes), dtype=np.uint64)
        for i in range(GROUP):
            column = codes[:, i] if lengths is None else np.where(lengths > i, codes[:, i], np.uint64(fill))
            out = out << self._bits | column
        return out

    def _occurrences(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(piece, position) of every occurrence of every piece in ``codes``."""
        m, n = self.model, len(codes)
        width = m.codes.shape[1]
        text = np.concatenate([codes.astype(np.uint64), np.zeros(2 * width, dtype=np.uint64)])
        window = np.lib.stride_tricks.sliding_window_view(text, GROUP)
        keys, size = self._packed(window), GROUP
        lengths = m.lengths[:-1]
        top = (1 << int(self._bits)) - 1
        # The range of keys that start with each part of each piece, per part of ``size`` letters.
        parts = []
        for at in range(0, width, GROUP):
            left = np.clip(lengths - at, 0, GROUP)
            part = m.codes[:, at : at + GROUP]
            parts.append((self._packed(part, 0, left), self._packed(part, top, left)))
        shift = np.uint64(32)
        while True:
            order = np.argsort(keys)
            ranked = keys[order]
            if size == width:
                low, high = parts[0]
                begin, end = np.searchsorted(ranked, low, "left"), np.searchsorted(ranked, high, "right")
                break
            new = np.concatenate([[False], ranked[1:] != ranked[:-1]])
            ranks = np.empty(len(keys), dtype=np.uint64)
            ranks[order] = np.cumsum(new)
            distinct = ranked[np.concatenate([[True], new[1:]])]
            # Two neighbouring parts become one: its range runs over ranks of first and second.
            ranges = [
                (np.searchsorted(distinct, low, "left").astype(np.int64), np.searchsorted(distinct, high, "right") - 1)
                for low, high in parts
            ]
            parts = []
            for k in range(0, len(ranges), 2):
                (low_a, high_a), (low_b, high_b) = ranges[k : k + 2]
                absent = (low_a > high_a) | (low_b > high_b)
                low = low_a.astype(np.uint64) << shift | low_b.astype(np.uint64)
                high = np.maximum(high_a, 0).astype(np.uint64) << shift | np.maximum(high_b, 0).astype(np.uint64)
                parts.append((np.where(absent, np.uint64(2**64 - 1), low), np.where(absent, np.uint64(0), high)))
            keys = ranks[:-size] << shift | ranks[size:]
            size *= 2
        count = np.maximum(end - begin, 0)
        piece = np.repeat(np.arange(len(count)), count)
        within = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
        position = order[np.repeat(begin, count) + within]
        inside = position < n
        return piece[inside], position[inside]

    # -- which piece may follow which ------------------------------------------

    def _may_follow(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether merging leaves these pairs of pieces apart."""
        key = before * len(self.model.ids) + after
        slot = (key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)
        known = self._tags[slot] == key
        out = self._follows[slot]
        if not known.all():
            missing = np.flatnonzero(~known)
            out[missing] = self._stay_apart(before[missing], after[missing])
            self._tags[slot[missing]] = key[missing]
            # Of keys that share a slot, the tag kept is the last one's, and so is its value.
            self._follows[slot[missing]] = out[missing]
        return out

    def _stay_apart(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Go back through the merges on both sides of the border, from the last to the first.

        The pieces would have merged across the border if the two that touched
        it at some time made a piece that came before the next merge of either.
        """
        m = self.model
        apart = np.ones(len(x), dtype=bool)
        live = np.arange(len(x))
        x, y = x.copy(), y.copy()
        x_until, y_until = np.full(len(x), NEVER), np.full(len(x), NEVER)
        while len(live):
            key = x * len(m.ids) + y
            at = np.minimum(np.searchsorted(m.pair_keys, key), len(m.pair_keys) - 1)
            merged = np.where(m.pair_keys[at] == key, m.pair_ranks[at], NEVER)
            crossed = (merged < x_until) & (merged <= y_until) & (merged < NEVER)
            apart[live[crossed]] = False
            x_made, y_made = m.made[x], m.made[y]
            back_x = x_made > y_made
            x_until, y_until = np.where(back_x, x_made, x_until), np.where(back_x, y_until, y_made)
            on = ~crossed & (np.maximum(x_made, y_made) >= 0)
            x, y = np.where(back_x, m.right[x], x)[on], np.where(back_x, y, m.left[y])[on]
            x_until, y_until, live = x_until[on], y_until[on], live[on]
        return apart

    # -- words -----------------------------------------------------------------

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word as 32-bit integers."""
        m = self.model
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        text = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        found = np.minimum(np.searchsorted(m.letters, text), len(m.letters) - 1)
        codes = np.where(m.letters[found] == text, found + 2, STRANGE).astype(np.uint64)
        # Words, and letters that no piece holds side by side, are apart: nothing merges there.
        pair = codes[:-1] << np.uint64(32) | codes[1:]
        near = np.minimum(np.searchsorted(m.bigrams, pair), len(m.bigrams) - 1)
        starts = np.concatenate([[True], m.bigrams[near] != pair])
        word_starts = np.cumsum(sizes) - sizes
        starts[word_starts] = True
        start = np.maximum.accumulate(np.where(starts, np.arange(len(text)), 0))
        # An END between words keeps pieces from matching across them.
        spread = np.arange(len(text)) + np.repeat(np.arange(len(words)), sizes)
        spaced = np.full(len(text) + len(words), END, dtype=np.uint64)
        spaced[spread] = codes
        piece, position = self._occurrences(spaced)
        position = position - np.repeat(np.arange(len(words)), sizes + 1)[position]
        strange = np.flatnonzero(codes == STRANGE)
        piece = np.concatenate([piece, np.full(len(strange), len(m.ids) - 1)])
        position = np.concatenate([position, strange])
        last = position + m.lengths[piece] - 1
        whole = start[last] == start[position]
        piece, position, last = piece[whole], position[whole], last[whole]
        reach = last - start[last]
        order = np.argsort(reach.astype(np.min_scalar_type(int(reach.max(initial=0)))), kind="stable")
        piece, position, last, reach = piece[order], position[order], last[order], reach[order]
        kept = np.zeros(len(text), dtype=np.int64)
        bounds = np.searchsorted(reach, np.arange(int(reach.max(initial=-1)) + 2))
        for a, b in zip(bounds, bounds[1:], strict=False):
            p, at, to = piece[a:b], position[a:b], last[a:b]
            right = starts[at]
            inner = np.flatnonzero(~right)
            right[inner] = self._may_follow(kept[at[inner] - 1], p[inner])
            kept[to[right]] = p[right]
        # Walk back from the end of each run of letters.
        ends, at = [], np.flatnonzero(np.concatenate([starts[1:], [True]]))
        while len(at):
            ends.append(at)
            before = at - m.lengths[kept[at]]
            at = before[before >= start[at]]
        ends = np.sort(np.concatenate(ends))
        ids = m.ids[kept[ends]]
        word = np.searchsorted(word_starts, ends, side="right") - 1
        counts = np.bincount(word, minlength=len(words))
        stops = np.cumsum(counts) * 4
        data = ids.tobytes()
        out = [data[e - 4 * c : e] for e, c in zip(stops.tolist(), counts.tolist(), strict=True)]
        for w in np.unique(word[ids < 0]).tolist():  # strange characters become their bytes
            of_word = word == w if len(words) < 50 else slice(stops[w] // 4 - counts[w], stops[w] // 4)
            out[w] = self._with_bytes(ids[of_word], text[ends[of_word]])
        return out

    def _with_bytes(self, ids: np.ndarray, letters: np.ndarray) -> bytes:
        full: list[int] = []
        for i, letter in zip(ids.tolist(), letters.tolist(), strict=True):
            if i >= 0:
                full.append(i)
            else:
                data = chr(letter).encode("utf-8", "replace")
                full += [self.model.byte_ids.get(b, self.model.unknown_id) for b in data]
        return np.array(full, dtype=np.int32).tobytes()


@lru_cache(maxsize=1)
def known_words(model: SubwordModel) -> BatchCache:
    """The encoded words of this Python process, which serve all of its tasks."""
    return BatchCache(SubwordEncoder(model).encode_words)


def units_of(text: str) -> list[str]:
    """Words with the spaces before them, as the model spells them; no piece spans two."""
    return UNIT.findall(SPACE + text.replace(" ", SPACE)) if text else []


class SubwordDecoder:
    """Texts of ids."""

    def __init__(self, model: SubwordModel) -> None:
        byte_of = {i: bytes([b]) for b, i in model.byte_ids.items()}
        self._bytes = [byte_of.get(i, t.replace(SPACE, " ").encode()) for i, t in enumerate(model.texts)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space that encoding puts first."""
        return b"".join(map(self._bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def _encoded(texts: pd.Series, cache: BatchCache) -> list[np.ndarray]:
    units = [units_of(t or "") for t in texts]
    cache.prepare(chain.from_iterable(units))
    return [np.frombuffer(b"".join(map(cache.__getitem__, u)), dtype=np.int32) for u in units]


def subword_ids(text: Column | str, model_file: bytes) -> Column:
    """The ids of a text column as an array; null and empty texts have none."""
    shared = SparkSession.active().sparkContext.broadcast(SubwordModel(model_file))  # a few MB

    @F.pandas_udf("array<int>")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cache = known_words(shared.value)
        for batch in texts:
            for at in range(0, len(batch), ROWS):
                yield pd.Series(_encoded(batch.iloc[at : at + ROWS], cache), dtype=object)

    return encode(text)


def subword_round_trip(text: Column | str, model_file: bytes) -> Column:
    """The ids of a text column, and whether decoding them gives the text back, in one pass."""
    shared = SparkSession.active().sparkContext.broadcast(SubwordModel(model_file))  # a few MB

    @F.pandas_udf("ids array<int>, restored boolean")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        cache, decoder = known_words(shared.value), SubwordDecoder(shared.value)
        for batch in texts:
            for at in range(0, len(batch), ROWS):
                rows = batch.iloc[at : at + ROWS]
                ids = _encoded(rows, cache)
                restored = [decoder.decode(i) == (t or "") for i, t in zip(ids, rows, strict=True)]
                yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "restored": restored})

    return encode(text)


def subword_text(ids: Column | str, model_file: bytes) -> Column:
    """The text of a column of ids; null ids give an empty text."""
    shared = SparkSession.active().sparkContext.broadcast(SubwordModel(model_file))  # a few MB

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = SubwordDecoder(shared.value)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                rows = batch.iloc[at : at + ROWS]
                yield pd.Series(["" if i is None else decoder.decode(i) for i in rows], dtype=object)

    return decode(ids)


def encode_documents(documents: DataFrame, model_file: bytes) -> DataFrame:
    """(doc_id, ids, n_tokens, restored) per row; ``restored``: decoding gives the text back.

    A null text has no ids and counts as an empty one.
    """
    encoded = documents.select("doc_id", subword_round_trip("text", model_file).alias("done"))
    return encoded.select("doc_id", "done.ids", F.size("done.ids").cast("long").alias("n_tokens"), "done.restored")


def document_subwords(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the 32k byte-pair model and check that decoding restores it."""
    return encode_documents(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
