"""A bidirectional FM-index (Lam et al., 2009) for vectorized pattern search over one task's vocabulary partition.

The indexed text is circular and consists of the words, each preceded by a delimiter. A pattern is represented by
a suffix array *interval*: the rank of its first matching suffix in the forward text, the same rank in the reversed
text, and its occurrence count. Keeping both ranks in sync allows a pattern to be extended in either direction.
"""

from __future__ import annotations

import numpy as np

from seisframe.llm.texts import lengths_to_offsets

DELIMITER = 0
# Row indices into an interval array. LEFT and RIGHT also identify the side on which a pattern is extended.
LEFT, RIGHT, SIZE = range(3)


class BidirectionalIndex:
    """An FM-index of distinct words, encoded as small positive integers with a ``DELIMITER`` before each word."""

    def __init__(self, text: np.ndarray) -> None:
        starts = np.flatnonzero(text == DELIMITER)
        lengths = np.diff(starts, append=len(text))
        position_to_word = np.repeat(np.arange(len(starts)), lengths)
        self._length = len(text)
        self._neighbours = []
        self._words = []
        for symbols, word_ids in (
            (text, position_to_word),
            (text[::-1], position_to_word[::-1]),
        ):
            suffix_array = _sort_rotations(symbols, lengths.max() + 1)
            self._neighbours.append(_WaveletMatrix(symbols[suffix_array - 1]))
            self._words.append(
                word_ids.take(suffix_array[: len(starts)] + 1, mode="wrap")
            )

    def everything(self, n_patterns: int) -> np.ndarray:
        """Return the intervals of ``n_patterns`` empty patterns, each covering the whole text."""
        return np.tile([[0], [0], [self._length]], n_patterns)

    def extend(
        self, intervals: np.ndarray, symbols: np.ndarray, side: int
    ) -> np.ndarray:
        """Extend each pattern by one symbol on ``side`` and return the new intervals."""
        extended = np.empty_like(intervals)
        extended[side], extended[SIZE], n_smaller = self._neighbours[side].rank(
            *_interval_bounds(intervals, side), symbols
        )
        extended[1 - side] = intervals[1 - side] + n_smaller
        return extended

    def continuations(
        self, intervals: np.ndarray, side: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct symbols that can extend each pattern on ``side``, as ``(pattern_indices, symbols)``."""
        return self._neighbours[side].distinct(*_interval_bounds(intervals, side))

    def words(self, intervals: np.ndarray, side: int) -> np.ndarray:
        """Return the word ids of patterns delimited at both ends, where the last delimiter was added on ``side``."""
        return self._words[side][intervals[side]]


class _WaveletMatrix:
    """Counts symbols in ranges of a Burrows-Wheeler transform, with one step per bit of a symbol."""

    def __init__(self, symbols: np.ndarray) -> None:
        counts, self._levels = np.bincount(symbols), []
        for bit in reversed(range((len(counts) - 1).bit_length())):
            is_zero = (symbols >> bit) & 1 == 0
            self._levels.append((bit, lengths_to_offsets(is_zero).astype(np.int32)))
            symbols = np.concatenate([symbols[is_zero], symbols[~is_zero]])
        unique_symbols, first_indices = np.unique(symbols, return_index=True)
        self._to_suffix_rank = lengths_to_offsets(counts)[:-1]
        self._to_suffix_rank[unique_symbols] -= first_indices

    def rank(
        self, start: np.ndarray, stop: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Given one symbol per range, return its first suffix rank, its count, and the count of smaller symbols."""
        n_smaller = np.zeros_like(start)
        for bit, zeros_before in self._levels:
            is_one = (symbols >> bit) & 1 == 1
            start_zeros = zeros_before[start]
            stop_zeros = zeros_before[stop]
            n_smaller += is_one * (stop_zeros - start_zeros)
            start = np.where(
                is_one, zeros_before[-1] + start - start_zeros, start_zeros
            )
            stop = np.where(is_one, zeros_before[-1] + stop - stop_zeros, stop_zeros)
        return start + self._to_suffix_rank[symbols], stop - start, n_smaller

    def distinct(
        self, start: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct symbols in each range, as ``(range_indices, symbols)``."""
        range_indices = np.arange(len(start))
        symbols = np.zeros_like(start)
        for bit, zeros_before in self._levels:
            n_zeros = zeros_before[-1]
            start, stop = (
                np.append(zeros_before[pos], n_zeros + pos - zeros_before[pos])
                for pos in (start, stop)
            )
            branches = np.stack(
                [
                    start,
                    stop,
                    np.tile(range_indices, 2),
                    np.append(symbols, symbols | 1 << bit),
                ]
            )
            start, stop, range_indices, symbols = branches[:, start < stop]
        return range_indices, symbols


def _interval_bounds(intervals: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray]:
    return intervals[side], intervals[side] + intervals[SIZE]


def _sort_rotations(text: np.ndarray, depth: int) -> np.ndarray:
    """Argsort the rotations of ``text`` by at least their first ``depth`` symbols, using prefix doubling."""
    ranks, prefix_length = text.astype(np.int64), 1
    while prefix_length < depth:
        ranks = np.unique(
            ranks * (ranks.max() + 1) + np.roll(ranks, -prefix_length),
            return_inverse=True,
        )[1]
        prefix_length *= 2
    return np.argsort(ranks)
