"""An FM-index over word ids: count and locate phrases by backward search.

The text is a row of runs. Runs end in separators that are all different and smaller than any
word, so phrases never match across runs and suffixes are told apart at the end of their run
at the latest. Ranks come from a wavelet matrix, positions from sampled suffixes. All
operations take arrays of phrases or rows at once.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The suffix array of ``text``, in which 0 marks separators, by prefix doubling."""
    separators = np.flatnonzero(text == 0)
    rank = text.astype(np.int64) + len(separators)
    rank[separators] = np.arange(len(separators))
    size, ahead = len(text), 1
    order = np.argsort(rank, kind="stable")
    while True:
        key = np.zeros(size, np.int64)
        key[:size - ahead] = rank[ahead:] + 1
        key += rank * (int(rank.max()) + 2)
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(size, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        ahead *= 2
        if int(rank[order[-1]]) == size - 1 or ahead >= size:
            return order


class FMIndex:
    """Index of a text of word ids from 1 to ``words``; 0 separates runs and ends the text."""

    def __init__(self, text: np.ndarray, words: int):
        order = suffix_order(text)
        before = text[order - 1]  # the word before each suffix; the text's last separator for the first
        counts = np.bincount(text, minlength=words + 1)
        self.first_row = np.concatenate([[0], np.cumsum(counts)])[:words + 1]
        starts = np.flatnonzero(np.concatenate([[True], text[:-1] == 0]))
        run_start = np.repeat(starts, np.diff(np.append(starts, len(text))))
        sampled = ((np.arange(len(text)) - run_start) % SAMPLE_EVERY == 0)[order]
        self.sampled, self.sample_rank, self.samples = sampled, np.cumsum(sampled) - 1, order[sampled]
        self.before, self.levels = before, []
        symbols = np.arange(words + 1)
        self.origin = np.zeros(words + 1, np.int64)  # where each word's rank counts start after the last level
        for bit in range(int(words).bit_length() - 1, -1, -1):
            ones = (before >> bit) & 1
            ranks = np.concatenate([[0], np.cumsum(ones)])
            zeros = len(ones) - int(ranks[-1])
            self.levels.append((bit, ranks, zeros))
            self.origin = self._descend(self.origin, symbols, self.levels[-1])
            before = np.concatenate([before[ones == 0], before[ones == 1]])

    @staticmethod
    def _descend(rows: np.ndarray, words: np.ndarray, level: tuple[int, np.ndarray, int]) -> np.ndarray:
        bit, ranks, zeros = level
        ones = ranks[rows]
        return np.where((words >> bit) & 1, zeros + ones, rows - ones)

    def _step(self, rows: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The row reached by putting ``words`` in front: first row of the word plus its rank."""
        for level in self.levels:
            rows = self._descend(rows, words, level)
        return self.first_row[words] + rows - self.origin[words]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges ``[low, high)`` of phrases of one length, one phrase in each row of the array."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.before), np.int64)
        alive = np.arange(len(phrases))
        for column in range(phrases.shape[1] - 1, -1, -1):
            words = phrases[alive, column]
            low[alive], high[alive] = self._step(low[alive], words), self._step(high[alive], words)
            alive = alive[low[alive] < high[alive]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows, by walking back to the nearest sampled suffix."""
        positions, rows, pending, steps = np.empty(len(rows), np.int64), rows.copy(), np.arange(len(rows)), 0
        while len(pending):
            at = rows[pending]
            found = self.sampled[at]
            positions[pending[found]] = self.samples[self.sample_rank[at[found]]] + steps
            pending, at = pending[~found], at[~found]
            rows[pending] = self._step(at, self.before[at])
            steps += 1
        return positions
