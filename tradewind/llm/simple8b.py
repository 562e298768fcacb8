"""Simple-8b coding of unsigned integers in 64-bit words, vectorised over blocks.

The top four bits of a word select how many values the other 60 bits hold and
how wide each is. Selector 0 is an escape: the next word holds one value of up
to 64 bits as it is. Values are coded in blocks of BLOCK, each starting on a word of
its own, and the block offsets let a reader decode blocks independently.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
# Widths in bits by selector; selector 0 is the escape. 60 // width values fit.
WIDTHS = np.array([64, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
COUNTS = np.array([1, *(60 // WIDTHS[1:])])


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(words, word offset of each block) of an array of unsigned integers."""
    values = np.ascontiguousarray(values, dtype=np.uint64)
    n = len(values)
    n_blocks = -(-n // BLOCK)
    # Each block gets room for the longest word, filled with zeros, behind its values.
    grid = np.zeros((n_blocks, BLOCK + 60), dtype=np.uint64)
    full = n // BLOCK
    grid[:full, :BLOCK] = values[: full * BLOCK].reshape(full, BLOCK)
    grid[full:, : n - full * BLOCK] = values[full * BLOCK :]
    # Comparing widths takes only as many bytes as the values need.
    narrow = grid.astype(np.min_scalar_type(int(values.max()) if n else 0))
    # Where a word of narrow values fits, one of fewer and wider values fits too, so the
    # narrowest selector follows from the number of selectors that fit.
    selector = np.full((n_blocks, BLOCK), len(WIDTHS), dtype=np.uint8)
    for width, count in zip(WIDTHS[:0:-1], COUNTS[:0:-1], strict=True):
        fits = narrow <= (1 << int(width)) - 1 if width < 8 * narrow.itemsize else np.ones(narrow.shape, dtype=bool)
        run = 1
        while run < count:  # whether the next ``run`` values all fit
            step = min(run, count - run)
            fits = fits[:, :-step] & fits[:, step:]
            run += step
        fits = fits[:, :BLOCK]
        if not fits.any():
            break
        selector -= fits
    selector[selector == len(WIDTHS)] = 0
    # All blocks advance together, one word at a time.
    at = np.zeros(n_blocks, dtype=np.int64)
    used = np.zeros(n_blocks, dtype=np.int64)
    end = np.minimum(BLOCK, n - np.arange(n_blocks) * BLOCK)
    steps = []
    live = np.arange(n_blocks)
    while len(live):
        start = at[live]
        kind = selector[live, start]
        steps.append((live, start, kind, used[live]))
        used[live] += 1 + (kind == 0)
        at[live] = start + COUNTS[kind]
        live = live[at[live] < end[live]]
    offsets = np.cumsum(used) - used
    words = np.zeros(int(used.sum()), dtype=np.uint64)
    if not steps:
        return words, offsets
    row, start, kind, place_in_block = (np.concatenate(x) for x in zip(*steps, strict=True))
    to = offsets[row] + place_in_block
    source = row * (BLOCK + 60) + start
    flat = grid.reshape(-1)
    for s in np.flatnonzero(np.bincount(kind)):
        chosen = np.flatnonzero(kind == s)
        begin, w = source[chosen], to[chosen]
        if s == 0:
            words[w + 1] = flat[begin]
            continue
        packed = np.full(len(chosen), np.uint64(s) << np.uint64(60))
        for i in range(COUNTS[s]):
            packed |= flat[begin + i] << np.uint64(i * WIDTHS[s])
        words[w] = packed
    return words, offsets


def decode(words: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values that ``encode`` turned into these words and block offsets."""
    out = np.zeros(n, dtype=np.uint64)
    if not n:
        return out
    kind = (words >> np.uint64(60)).astype(np.int64)
    escapes = np.zeros(len(words), dtype=bool)  # words that hold an escaped value
    candidates = np.flatnonzero(kind == 0)
    if len(candidates):
        # In a run of words whose top bits are 0, escape marks and values alternate; a run
        # starts with a mark unless the word before it, a mark itself, belongs to the run.
        last = -1
        for w in candidates.tolist():
            if w != last:
                last = w + 1
                escapes[w + 1] = True
    heads = np.flatnonzero(~escapes)
    kind = kind[heads]
    block = np.searchsorted(offsets, heads, side="right") - 1
    held = COUNTS[kind]
    before = np.cumsum(held) - held
    first = np.searchsorted(heads, offsets)
    start = block * BLOCK + before - before[first][block]
    stop = np.minimum((block + 1) * BLOCK, n)
    for s in np.unique(kind):
        chosen = np.flatnonzero(kind == s)
        if s == 0:
            out[start[chosen]] = words[heads[chosen] + 1]
            continue
        mask = (np.uint64(1) << np.uint64(WIDTHS[s])) - np.uint64(1)
        payload = words[heads[chosen]]
        for i in range(COUNTS[s]):
            to = start[chosen] + i
            kept = to < stop[chosen]
            out[to[kept]] = (payload[kept] >> np.uint64(i * WIDTHS[s])) & mask
    return out
