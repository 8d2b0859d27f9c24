"""A compressed full-text index over sequences of numbers, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


class BitRank:
    """A bit vector in 64-bit words with a running count per word."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)[:-1]].astype(np.int32)
        self.zeros = len(bits) - int(bits.sum())

    def ones(self, i: np.ndarray) -> np.ndarray:
        """How many of the first i bits are set."""
        word = i >> 6
        mask = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class WaveletTree:
    """Counts a symbol in any beginning of a sequence, one bit of the symbol per level."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        for bit in range(max(1, int(n_symbols - 1).bit_length()) - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, BitRank(ones)))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        every = np.arange(n_symbols)
        self.begins = self._descend(every, np.zeros(n_symbols, np.int64))

    def _descend(self, symbols: np.ndarray, i: np.ndarray) -> np.ndarray:
        for bit, rank in self.levels:
            ones = rank.ones(i)
            i = np.where(symbols >> bit & 1, rank.zeros + ones, i - ones)
        return i

    def count(self, symbols: np.ndarray, i: np.ndarray) -> np.ndarray:
        """How often each symbol is among the first i of the sequence."""
        return self._descend(symbols, i) - self.begins[symbols]


class FMIndex:
    """Index over several sequences of symbols from 1 on; no match crosses their ends."""

    def __init__(self, sequences: np.ndarray, lengths: np.ndarray, n_symbols: int):
        ends = np.cumsum(lengths)
        text = np.insert(sequences, ends, 0)  # 0 closes each sequence
        n = len(text)
        stops = ends + np.arange(len(ends))
        left = np.repeat(stops, lengths + 1) - np.arange(n)  # symbols up to the closing 0
        # Suffixes are ordered by ever longer beginnings; equal ones keep the order of their places.
        rank, width, order = text.astype(np.int64), 1, np.argsort(text, kind="stable")
        while width <= left.max(initial=0):
            later = np.where(left >= width, rank[np.minimum(np.arange(n) + width, n - 1)] + 1, 0)
            key = rank * (n + n_symbols + 2) + later
            order = np.argsort(key, kind="stable")
            rank[order] = np.cumsum(np.r_[False, key[order][1:] != key[order][:-1]])
            width *= 2
        self.places = order
        self.tree = WaveletTree(text[order - 1], n_symbols)
        self.first = np.r_[0, np.cumsum(np.bincount(text, minlength=n_symbols))]
        self.size = n

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ``patterns`` the range of suffixes that begin with it, found from its end."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size, np.int64)
        for column in patterns.T[::-1]:
            low = self.first[column] + self.tree.count(column, low)
            high = self.first[column] + self.tree.count(column, high)
        return low, high
