"""Range asymmetric numeral system over integer symbols, many lanes at a time.

Lane ``i`` codes symbols ``i``, ``i + LANES``, ... of a block; all lanes advance
together, so each step is a few numpy operations.  A checkpoint holds the state
of every lane and the position in the coded words, so decoding can start there.
"""

from __future__ import annotations

import numpy as np

LANES = 1024
TABLE_BITS = 20
STEPS_PER_CHECKPOINT = 512
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_BITS = np.uint64(TABLE_BITS)


def scale_frequencies(counts: np.ndarray) -> np.ndarray:
    """Integer frequencies that sum to 2**TABLE_BITS, at least 1 for every symbol that occurs."""
    total = int(counts.sum())
    size = 1 << TABLE_BITS
    if not total:
        return np.zeros(len(counts), dtype=np.int64)
    scaled = np.where(counts > 0, np.maximum(1, counts * (size / total)), 0).astype(np.int64)
    excess = int(scaled.sum()) - size
    for i in np.argsort(-scaled, kind="stable"):  # the most frequent symbols absorb the rounding
        change = min(excess, int(scaled[i]) - 1 - int(scaled[i]) // 2) if excess > 0 else excess
        scaled[i] -= change
        excess -= change
        if not excess:
            break
    return scaled


class SymbolTable:
    """Frequencies, cumulative frequencies and the slot-to-symbol table that all blocks share."""

    def __init__(self, frequencies: np.ndarray):
        self.frequency = frequencies.astype(np.uint64)
        self.before = (np.cumsum(frequencies) - frequencies).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(coded words, word position of each checkpoint, lane states of each checkpoint)."""
        steps = -(-len(symbols) // LANES)
        frequency, before = self.frequency[symbols], self.before[symbols]
        state = np.full(LANES, _LOW, dtype=np.uint64)
        chunks, saved, written = [], [], 0
        for step in range(steps - 1, -1, -1):
            at = slice(step * LANES, min((step + 1) * LANES, len(symbols)))
            f, c = frequency[at], before[at]
            x = state[:len(f)]
            full = x >= (f << np.uint64(31 - TABLE_BITS + 32))
            if full.any():
                chunks.append(x[full].astype(np.uint32))
                written += len(chunks[-1])
                x = np.where(full, x >> _WORD, x)
            quotient = x // f
            state[:len(f)] = (quotient << _BITS) + (x - quotient * f) + c
            if step % STEPS_PER_CHECKPOINT == 0:
                saved.append((written, state.copy()))
        words = np.concatenate(chunks[::-1]) if chunks else np.zeros(0, dtype=np.uint32)
        saved.reverse()
        positions = np.array([written - w for w, _ in saved], dtype=np.int64)
        return words, positions, np.array([s for _, s in saved], dtype=np.uint64).reshape(-1, LANES)

    def decode(self, n: int, words: np.ndarray, positions: np.ndarray, states: np.ndarray,
               checkpoint: int = 0) -> np.ndarray:
        """Symbols of a block of ``n`` from the given checkpoint to the end."""
        first = checkpoint * STEPS_PER_CHECKPOINT * LANES
        out = np.empty(max(0, n - first), dtype=np.uint32)
        if not len(out):
            return out
        state, at = states[checkpoint].copy(), int(positions[checkpoint])
        mask = np.uint64((1 << TABLE_BITS) - 1)
        for begin in range(0, len(out), LANES):
            x = state[:len(out) - begin]
            slot = x & mask
            symbol = self.symbol[slot]
            out[begin:begin + len(x)] = symbol
            x = self.frequency[symbol] * (x >> _BITS) + slot - self.before[symbol]
            low = np.flatnonzero(x < _LOW)
            x[low] = (x[low] << _WORD) | words[at:at + len(low)]
            at += len(low)
            state[:len(x)] = x
        return out
