"""Full-text index over integer sequences: backward search through a wavelet matrix.

The index keeps the Burrows-Wheeler transform of the text as bit planes with
running counts, and the suffix positions of every ``SAMPLE``-th place, from
which all other positions are found by stepping backwards.  All queries of a
call advance together.

Symbol 0 separates passages and never occurs in a phrase.  For sorting, every
separator counts as a symbol of its own, so comparisons end with the passage.
"""

from __future__ import annotations

import numpy as np

from shelfcast.llm.suffixes import suffix_ranks

SAMPLE = 8


class PhraseIndex:
    """Index of ``text``, which ends with a separator; phrases use symbols 1 to ``symbols``."""

    def __init__(self, text: np.ndarray, symbols: int):
        n = len(text)
        separator = text == 0
        rank = suffix_ranks(np.where(separator, np.cumsum(separator), text + n), 1, np.full(n, n))
        suffixes = np.argsort(rank)
        bwt = text[suffixes - 1]
        # Passage starts are sampled too, so no step back crosses a separator.
        self.position = np.where((suffixes % SAMPLE == 0) | (bwt == 0), suffixes, -1)
        self.bits = max(1, symbols.bit_length())
        self.planes, self.zeros = [], []
        column = bwt
        for bit in range(self.bits - 1, -1, -1):
            ones = (column >> bit) & 1
            self.planes.append(np.concatenate([[0], np.cumsum(ones)]).astype(np.int32))
            self.zeros.append(n - int(ones.sum()))
            column = np.concatenate([column[ones == 0], column[ones == 1]])
        counts = np.bincount(text, minlength=1 << self.bits)
        self.smaller = np.cumsum(counts) - counts
        self.n = n
        self.bwt = bwt

    def step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """First row of ``symbol`` plus its count in the transform before ``row``."""
        begin = np.zeros_like(row)
        for level, (plane, zeros) in enumerate(zip(self.planes, self.zeros, strict=True)):
            one = (symbol >> (self.bits - 1 - level)) & 1 == 1
            row = np.where(one, zeros + plane[row], row - plane[row])
            begin = np.where(one, zeros + plane[begin], begin - plane[begin])
        return self.smaller[symbol] + row - begin

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase number, text position) of every occurrence of the rows of ``phrases``."""
        which = np.arange(len(phrases))
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), self.n, dtype=np.int64)
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[which, column]
            low, high = self.step(symbol, low), self.step(symbol, high)
            found = high > low
            which, low, high = which[found], low[found], high[found]
        size = high - low
        total = int(size.sum())
        row = np.repeat(low - (np.cumsum(size) - size), size) + np.arange(total)
        return np.repeat(which, size), self.locate(row)

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Text positions of index rows."""
        steps = np.zeros(len(row), dtype=np.int64)
        left = np.flatnonzero(self.position[row] < 0)
        row = row.copy()
        while len(left):
            row[left] = self.step(self.bwt[row[left]], row[left])
            steps[left] += 1
            left = left[self.position[row[left]] < 0]
        return self.position[row] + steps
