"""Deep-shallow sorting of text suffixes.

Suffixes are sorted by multikey quicksort down to ``SHALLOW`` bytes, eight at a
time. Groups that still agree have long common prefixes, and blind tries order
them: one suffix of a group becomes the trie's spine, every other one leaves it
at its first difference, and only that branch (depth and bytes) is compared.
What leaves at the same branch forms a smaller trie. All groups take each step
together, so the work runs in numpy.
"""

from __future__ import annotations

import numpy as np

WORD = 8
SHALLOW = 32


def byte_words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every place on as a number that sorts like them."""
    words = np.zeros(max(0, len(data) - WORD + 1), np.uint64)
    for k in range(WORD):
        words <<= np.uint64(8)
        words |= data[k:len(data) - WORD + 1 + k]
    return words


def split(rank: np.ndarray, members: np.ndarray, keys: list[np.ndarray]) -> np.ndarray:
    """Order each group of equal ``rank`` by ``keys``, the first one foremost; give the members of groups left.

    ``rank`` holds the place of a group's first suffix, so parts of a group find room between groups.
    """
    order = np.lexsort((*reversed(keys), rank[members]))
    members, old = members[order], rank[members][order]
    group = np.r_[True, old[1:] != old[:-1]]
    part = group.copy()
    for key in keys:
        part[1:] |= key[order][1:] != key[order][:-1]
    at = np.arange(len(members))
    rank[members] = old + np.maximum.accumulate(np.where(part, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
    alone = part & np.r_[part[1:], True]
    return members[~alone]


def sort_suffixes(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The place of each suffix in sorted order by its first ``length`` bytes; suffixes equal in these share a place.

    ``words`` comes from ``byte_words``; every start has ``length`` bytes (8 or more) ahead.
    """
    depths = [*range(0, length - WORD, WORD), length - WORD]
    shallow, deep = [d for d in depths if d < SHALLOW], [d for d in depths if d >= SHALLOW]
    rank, members = np.zeros(len(starts), np.int64), np.arange(len(starts))
    for depth in shallow:
        if len(members):
            members = split(rank, members, [words[starts[members] + depth]])
    while len(members) and deep:
        # ``split`` leaves groups together: the middle one of each is its trie's spine.
        first = np.flatnonzero(np.r_[True, rank[members[1:]] != rank[members[:-1]]])
        sizes = np.diff(np.r_[first, len(members)])
        spine = np.repeat(starts[members[first + sizes // 2]], sizes)
        own = starts[members]
        branch, letters = np.full(len(members), len(deep)), np.zeros(len(members), np.uint64)
        together = np.arange(len(members))
        for k, depth in enumerate(deep):
            here = words[own[together] + depth]
            apart = here != words[spine[together] + depth]
            branch[together[apart]], letters[together[apart]] = k, here[apart]
            together = together[~apart]
        on_spine = branch == len(deep)
        spine_letters = words[spine + np.array([*deep, deep[-1]])[branch]]
        side = np.where(on_spine, 0, np.where(letters < spine_letters, -1, 1))
        # Below the spine the earliest branch comes first, above it last.
        left = split(rank, members, [side, -side * branch, letters])
        done = np.zeros(len(starts), bool)
        done[members[on_spine]] = True
        members = left[~done[left]]
    return rank
