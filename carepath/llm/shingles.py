"""Shingle sets of texts as arrays of 64-bit hashes, computed a batch of texts at a time.

Words are runs of characters other than ASCII white space, with A-Z in lower
case. A text's set holds its distinct runs of ``WIDTH`` words; a text with
fewer words has one element, its whole sequence of words. Null text and text
without words have an empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WIDTH = 5

_rng = np.random.default_rng(20240501)
_ODD = lambda n: _rng.integers(0, 1 << 63, n, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE = _rng.integers(0, 1 << 63, 256, np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_PLACE = _ODD(WIDTH)
_BASE = int(_ODD(1)[0])
_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and each text's first word; ``bounds`` are the texts' ends in ``data`` after a 0."""
    inside = np.r_[False, ~_WHITE[data], False]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    # A polynomial over the bytes, from running sums; dividing by the start's power makes it the same everywhere.
    sums = np.r_[np.uint64(0), np.cumsum(_BYTE[data] * powers(_BASE, len(data)), dtype=np.uint64)]
    inverse = powers(pow(_BASE, -1, 1 << 64), len(data) + 1)
    return mixed((sums[ends] - sums[starts]) * inverse[starts]), np.searchsorted(starts, bounds)


def text_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted shingle set of each text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return []
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    words, first = word_hashes(data, bounds - bounds[0])
    runs = np.zeros(max(0, len(words) - WIDTH + 1), np.uint64)
    for k in range(WIDTH):
        runs += words[k:k + len(runs)] * _PLACE[k]
    runs = mixed(runs)

    def one(a: int, b: int) -> np.ndarray:
        if b - a >= WIDTH:
            return np.unique(runs[a:b - WIDTH + 1])
        return mixed(np.sum(words[a:b] * _PLACE[:b - a], keepdims=True, dtype=np.uint64) + np.uint64(b - a))[:b > a]

    return [one(a, b) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]


def least_hashes(sets: list[np.ndarray], orders: np.ndarray) -> np.ndarray:
    """A row for each (non-empty) set: its least element's hash under every order."""
    every, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    return np.column_stack([np.minimum.reduceat(every * order, starts) for order in orders])


def odd_numbers(n: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 63, n, np.uint64) * np.uint64(2) + np.uint64(1)


def id_lists(sets: list[np.ndarray]) -> pa.Array:
    """Sets as an Arrow column of lists of longs."""
    offsets = np.cumsum([0, *map(len, sets)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.empty(0, np.uint64), *sets]).view(np.int64)))


def list_values(column: pa.Array) -> Iterator[np.ndarray]:
    """Each list of an Arrow column of lists of longs."""
    values, offsets = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return (values[a:b] for a, b in zip(offsets[:-1], offsets[1:]))
