"""Full-text index of a sequence of words (as numbers): finds where phrases occur.

The text is kept as its Burrows-Wheeler transform in a wavelet matrix. A phrase
is searched from its last word to its first with two rank look-ups a word; the
places of its occurrences come from suffix positions that are stored for every
16th word of the text. All look-ups work on many phrases at once.
"""

from __future__ import annotations

import numpy as np

END, SEPARATOR, FIRST_WORD = 0, 1, 2
SAMPLED_EVERY = 16


def sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the length that is compared."""
    n = len(text)
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    length = 1
    while True:
        after = np.zeros(n, dtype=np.int64)
        after[: n - length] = rank[length:] + 1
        pair = rank * (n + 1) + after
        order = np.argsort(pair, kind="stable")
        fresh = np.empty(n, dtype=np.int64)
        fresh[order] = np.cumsum(np.concatenate([[False], pair[order][1:] != pair[order][:-1]]))
        rank, length = fresh, length * 2
        if rank[order[-1]] == n - 1 or length >= n:
            return order


class FmIndex:
    """Index of ``text``, whose words are numbers from FIRST_WORD on, parts set apart by SEPARATOR."""

    def __init__(self, text: np.ndarray, n_words: int) -> None:
        text = np.append(text, END).astype(np.int64)
        suffixes = sorted_suffixes(text)
        self.size = len(text)
        self.transform = text[suffixes - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_words))])
        self.sampled = np.where(suffixes % SAMPLED_EVERY == 0, suffixes, -1)
        self.levels = []  # of each bit from the highest: ones before each place, number of zeros
        symbols = self.transform
        for shift in range(int(n_words).bit_length() - 1, -1, -1):
            bits = (symbols >> shift) & 1
            self.levels.append((shift, np.concatenate([[0], np.cumsum(bits)]), int(len(bits) - bits.sum())))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])

    def rank(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each word stands in the transform before each end."""
        first, last = np.zeros_like(ends), ends
        for shift, ones, zeros in self.levels:
            bit = (words >> shift) & 1 == 1
            first = np.where(bit, zeros + ones[first], first - ones[first])
            last = np.where(bit, zeros + ones[last], last - ones[last])
        return last - first

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that begin with each phrase; phrases fill their rows from the right."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        for step in range(phrases.shape[1]):
            at = np.flatnonzero((lengths > step) & (low < high))
            words = phrases[at, phrases.shape[1] - 1 - step]
            low[at] = self.before[words] + self.rank(words, low[at])
            high[at] = self.before[words] + self.rank(words, high[at])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, found by stepping back to a stored one."""
        found = np.full(len(rows), -1, dtype=np.int64)
        rows, left = rows.copy(), np.arange(len(rows))
        for steps in range(SAMPLED_EVERY):
            known = self.sampled[rows] >= 0
            found[left[known]] = self.sampled[rows[known]] + steps
            rows, left = rows[~known], left[~known]
            if not len(rows):
                break
            words = self.transform[rows]
            rows = self.before[words] + self.rank(words, rows)
        return found
