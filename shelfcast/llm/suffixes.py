"""Suffix arrays over integer sequences by prefix doubling, in whole-array steps."""

from __future__ import annotations

import numpy as np


def refine(active: np.ndarray, rank: np.ndarray, following: np.ndarray) -> np.ndarray:
    """One doubling step: split groups of equal ``rank`` by what follows.

    ``active`` holds the suffixes of groups with more than one member.  New
    ranks are written into ``rank``; the suffixes still in shared groups return.
    """
    old = rank[active]
    order = np.lexsort((following, old))
    active, old, following = active[order], old[order], following[order]
    n = len(active)
    new_old = np.ones(n, dtype=bool)
    new_old[1:] = old[1:] != old[:-1]
    new = new_old.copy()
    new[1:] |= following[1:] != following[:-1]
    at = np.arange(n)
    group_start = np.maximum.accumulate(np.where(new_old, at, 0))
    split_start = np.maximum.accumulate(np.where(new, at, 0))
    rank[active] = old + split_start - group_start
    shared = ~new
    shared[:-1] |= ~new[1:]
    return active[shared]


def suffix_ranks(keys: np.ndarray, width: int, limit: np.ndarray) -> np.ndarray:
    """Rank of every suffix, its place in the suffix array.

    ``keys[i]`` stands for the first ``width`` symbols of suffix ``i`` (equal
    keys, equal symbols), and ``limit[i]`` is the end of the sequence that holds
    position ``i``.  Suffixes that share a prefix of at least ``width`` symbols
    end up side by side.  No two suffixes may be equal up to their limits.
    """
    n = len(keys)
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    new = np.ones(n, dtype=bool)
    new[1:] = sorted_keys[1:] != sorted_keys[:-1]
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    shared = ~new
    shared[:-1] |= ~new[1:]
    active = order[shared]
    compared = width
    while len(active):
        after = active + compared
        inside = after < np.minimum(limit[active], n)
        following = np.where(inside, rank[np.minimum(after, n - 1)], -1)
        active = refine(active, rank, following)
        compared *= 2
    return rank
