"""Suffix arrays over the words of many texts at once, by prefix doubling."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class SuffixArray:
    """Suffixes of words in order, and how they compare by their first 1, 2, 4, 8, ... words.

    ``order`` holds word positions. Two suffixes share their first 2**k words exactly if
    ``levels[k]`` is equal at both (where both are that long).
    """

    order: np.ndarray
    levels: list[np.ndarray]


def sort_suffixes(keys: np.ndarray, ends: np.ndarray, depth: int | None = None) -> SuffixArray:
    """Suffix array of words given as ``keys``; ``ends`` has, for each word, where its text ends.

    Words compare by key, and a text that ends comes before one that goes on. Sorting stops when all
    suffixes differ, or when they are in order by their first ``depth`` words at least. Each step
    doubles the words compared and sorts again only suffixes that were still equal.
    """
    n = len(keys)
    order = np.argsort(keys)
    new = np.ones(n, bool)
    ordered = keys[order]
    new[1:] = ordered[1:] != ordered[:-1]
    slots = np.arange(n)
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, slots, 0))
    levels = [rank.copy()]
    open_ = ~(new & np.append(new[1:], True)) if n else new
    slots, active = slots[open_], order[open_]
    width = 1
    while len(active) and (depth is None or width < depth):
        after = active + width
        inside = after < ends[active]
        follow = np.where(inside, rank[np.where(inside, after, 0)] + 1, 0)
        key = rank[active] * (n + 1) + follow
        by = np.argsort(key)
        active, key = active[by], key[by]
        order[slots] = active
        new = np.ones(len(active), bool)
        new[1:] = key[1:] != key[:-1]
        rank[active] = slots[np.maximum.accumulate(np.where(new, np.arange(len(active)), 0))]
        levels.append(rank.copy())
        open_ = ~(new & np.append(new[1:], True))
        # Suffixes that ended at this width stay equal for good.
        slots, active = slots[open_], active[open_]
        width *= 2
        if len(active) and not (active + width // 2 < ends[active]).any():
            break
    return SuffixArray(order, levels)


def common_prefix(suffixes: SuffixArray, a: np.ndarray, b: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Words that the suffixes at positions ``a`` and ``b`` share from their beginnings."""
    shared = np.zeros(len(a), np.int64)
    for k in range(len(suffixes.levels) - 1, -1, -1):
        width, level = 1 << k, suffixes.levels[k]
        # A level's width may be shared twice over only at the deepest one.
        for _ in range(2 if k == len(suffixes.levels) - 1 else 1):
            i, j = a + shared, b + shared
            fits = (i + width <= ends[a]) & (j + width <= ends[b])
            shared[fits] += width * (level[i[fits]] == level[j[fits]])
    return shared
