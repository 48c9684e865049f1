"""A full-text index of one shard of symbols: Burrows-Wheeler transform, wavelet ranks, sampled positions."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the compared length."""
    _, rank = np.unique(symbols, return_inverse=True)
    rank = rank.astype(np.int64)
    step = 1
    while True:
        after = np.zeros(len(rank), np.int64)
        after[:-step] = rank[step:] + 1
        key = rank * (len(rank) + 2) + after
        order = np.argsort(key, kind="stable")
        new = np.zeros(len(rank), np.int64)
        new[1:] = np.cumsum(key[order][1:] != key[order][:-1])
        rank[order] = new
        step *= 2
        if not len(new) or new[-1] == len(new) - 1 or step >= len(new):
            return order


class FmIndex:
    """Counts and locates phrases in a sequence of symbols from 0 to 2**bits - 1; 0 separates texts.

    All methods take arrays and answer many phrases at once. Memory is about 8
    bytes per symbol and bit level.
    """

    def __init__(self, symbols: np.ndarray, sample: int = 8):
        symbols = np.append(symbols, 0).astype(np.int64) + 1
        symbols[-1] = 0  # the end is below every other symbol
        order = suffix_order(symbols)
        last = symbols[order - 1]
        self.size = len(symbols)
        self.bits = max(1, int(symbols.max()).bit_length())
        self.below = np.searchsorted(np.sort(symbols), np.arange((1 << self.bits) + 1))
        self.levels = []
        self.last = last
        for k in reversed(range(self.bits)):
            one = (last >> k & 1).astype(bool)
            ones = np.concatenate([[0], np.cumsum(one)])
            self.levels.append((k, ones, len(last) - int(ones[-1])))
            last = np.concatenate([last[~one], last[one]])
        kept = order % sample == 0
        self.kept, self.place = kept, np.cumsum(kept) - 1
        self.sampled = order[kept]

    def rank(self, symbol: np.ndarray, to: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each place."""
        start = np.zeros_like(to)
        for k, ones, zeros in self.levels:
            one = (symbol >> k & 1).astype(bool)
            start = np.where(one, zeros + ones[start], start - ones[start])
            to = np.where(one, zeros + ones[to], to - ones[to])
        return to - start

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of equally long phrases (a row each): the phrase's row and where it starts."""
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for column in reversed(phrases.T.astype(np.int64) + 1):
            symbol = column[which]
            known = symbol < 1 << self.bits
            which, low, high, symbol = which[known], low[known], high[known], symbol[known]
            low = self.below[symbol] + self.rank(symbol, low)
            high = self.below[symbol] + self.rank(symbol, high)
            found = low < high
            which, low, high = which[found], low[found], high[found]
        n = high - low
        rows = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.repeat(which, n), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of rows of the sorted order, walking back to the next sampled one."""
        out = np.zeros(len(rows), np.int64)
        todo, steps = np.arange(len(rows)), 0
        while len(todo):
            here = self.kept[rows]
            out[todo[here]] = self.sampled[self.place[rows[here]]] + steps
            todo, rows = todo[~here], rows[~here]
            symbol = self.last[rows]
            rows = self.below[symbol] + self.rank(symbol, rows)
            steps += 1
        return out
