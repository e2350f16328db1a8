"""A full-text index over a sequence of word numbers: suffix order, wavelet-tree ranks and sampled positions."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order.

    Symbol 0 separates runs. Every separator counts as a symbol of its own,
    smaller than all words, so a comparison never goes beyond one run.
    """
    n = len(symbols)
    breaks = symbols == 0
    n_breaks = int(breaks.sum())
    rank = symbols.astype(np.int64) + n_breaks
    rank[breaks] = np.arange(n_breaks)
    step = 1
    while True:
        following = np.zeros(n, np.int64)
        following[:-step] = rank[step:] + 1
        key = rank * (max(n, int(rank.max())) + 2) + following
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        fresh = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        rank = np.empty(n, np.int64)
        rank[order] = fresh
        step *= 2
        if fresh[-1] == n - 1 or step >= n:
            return order


class WaveletTree:
    """How often a symbol occurs before a position, for many (symbol, position) pairs at once.

    Level by level, from the highest bit, symbols are stably split by that bit;
    each level keeps running counts of its ones.
    """

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels: list[tuple[int, int, np.ndarray]] = []
        current = symbols
        for bit in reversed(range(max(1, int(n_symbols - 1).bit_length()))):
            ones = (current >> bit & 1).astype(bool)
            counts = np.concatenate(([0], np.cumsum(ones, dtype=np.int32)))
            self.levels.append((bit, len(current) - int(counts[-1]), counts))
            current = np.concatenate((current[~ones], current[ones]))

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        start = np.zeros_like(position)
        for bit, zeros, counts in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            before, first = counts[position], counts[start]
            position = np.where(one, zeros + before, position - before)
            start = np.where(one, zeros + first, start - first)
        return position - start


class FMIndex:
    """Finds all occurrences of word sequences in ``symbols`` (1 and up; 0 separates runs and begins the sequence)."""

    def __init__(self, symbols: np.ndarray, n_symbols: int, sample_rate: int = 16):
        order = suffix_order(symbols)
        self.size = len(symbols)
        self.before = symbols[order - 1]  # the last column: what stands before each suffix
        self.first = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=n_symbols))))[:n_symbols]
        self.tree = WaveletTree(self.before, n_symbols)
        # Positions are kept for every sample_rate-th suffix and for run starts, so a walk never leaves its run.
        kept = (order % sample_rate == 0) | (self.before == 0)
        self.kept = kept
        self.kept_rank = np.cumsum(kept, dtype=np.int64) - 1
        self.positions = order[kept]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Backward search of equally long phrases (rows): which ones occur, and their suffix ranges [low, high)."""
        which = np.arange(len(phrases))
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.size, np.int64)
        for column in reversed(range(phrases.shape[1])):
            word = phrases[which, column]
            low = self.first[word] + self.tree.rank(word, low)
            high = self.first[word] + self.tree.rank(word, high)
            found = low < high
            which, low, high = which[found], low[found], high[found]
        return which, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back word by word until one with a kept position."""
        rows = rows.copy()
        out = np.empty(len(rows), np.int64)
        left, steps = np.arange(len(rows)), 0
        while len(left):
            at = rows[left]
            done = self.kept[at]
            out[left[done]] = self.positions[self.kept_rank[at[done]]] + steps
            left, at = left[~done], at[~done]
            word = self.before[at]
            rows[left] = self.first[word] + self.tree.rank(word, at)
            steps += 1
        return out
