"""Byte-pair encoding (BPE) using dynamic programming over prefixes.

Removing the last token from an encoding leaves the encoding of the remaining prefix. A DP table
that stores the last token of every prefix therefore determines the encodings, and the exact token
counts, of all prefixes.

Each entry is computed from earlier ones, starting with the prefix's final symbol and merging leftwards.
Until a merge crosses the boundary, the preceding text is encoded independently, and its last token
moves up the right spine of its entry's merge tree, each token existing until its parent is created.
The lowest-ranked merge whose left token still exists is applied.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd

# Sentinel that terminates each word in a symbol array.
WORD_END = -1

# Below this many unfinished words, a vectorised step costs more than processing each word individually.
_SMALL_BATCH_WORDS = 200


class PrefixBpe:
    """Encoder for a BPE model. Tokens are indexed in merge order, so a token's index is also its merge rank.

    ``symbols`` maps base tokens (those no merge produces, including special tokens) to their indices.
    """

    def __init__(self, model: Mapping, special_ids: Mapping[str, int]) -> None:
        suffix = model["end_of_word_suffix"] or ""
        ids = {**model["vocab"], **special_ids}
        base_tokens = [
            token
            for token in ids
            if len(token.removesuffix(suffix)) == 1 or token in special_ids
        ]
        self.symbols = {token: rank for rank, token in enumerate(base_tokens)}
        self._final_form = np.array(
            [
                self.symbols.get(token + suffix, rank)
                for token, rank in self.symbols.items()
            ]
        )

        ranks = dict(self.symbols)
        lengths = [1] * len(base_tokens)
        right_parts = [WORD_END] * len(base_tokens)
        pairs = []
        for merge in model["merges"]:
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            if first + second in ranks:
                raise ValueError(f"Two merges make '{first + second}'")
            left, right = ranks[first], ranks[second]
            ranks[first + second] = len(ranks)
            pairs.append(left << 32 | right)
            lengths.append(lengths[left] + lengths[right])
            right_parts.append(right)
        # A packed (left, right) pair's position is the merged token's rank; base tokens get negative placeholders.
        self._parts = pd.Index([*range(-len(base_tokens), 0), *pairs])
        self._length = np.array(lengths)
        self._right_part = np.array(right_parts)
        self._ids = np.array([ids[token] for token in ranks], np.int32)

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``WORD_END``-terminated words and return the token ids and their end positions."""
        table = symbols.astype(np.int32)
        ends = np.flatnonzero(symbols == WORD_END)
        table[ends - 1] = self._final_form[table[ends - 1]]
        self._fill(table, np.append(0, ends + 1)[:-1], ends)

        is_token_end = np.zeros(len(table), bool)
        positions = ends - 1
        while len(positions):
            is_token_end[positions] = True
            positions = positions - self._length[table[positions]]
            positions = positions[table[positions] != WORD_END]
        return self._ids[table[is_token_end]], np.flatnonzero(is_token_end)

    def prefix_counts(self, word: list[int]) -> list[int]:
        """Return the token count of each prefix of ``word`` when encoded as a complete word."""
        table = [*word, WORD_END]
        mid_word_counts = [0] * (len(word) + 1)
        whole_word_counts = []
        for pos, symbol in enumerate(word):
            whole_word_counts.append(
                mid_word_counts[
                    pos
                    - self._length[
                        self._last_token(table, pos, self._final_form[symbol])
                    ]
                ]
                + 1
            )
            table[pos] = self._last_token(table, pos, symbol)
            mid_word_counts[pos] = mid_word_counts[pos - self._length[table[pos]]] + 1
        return whole_word_counts

    def _fill(self, table: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Replace each symbol with its prefix's last token, one position at a time, deduplicating shared prefixes."""
        positions = starts
        prefix_ids = np.zeros(len(starts), np.int64)
        while len(positions) > _SMALL_BATCH_WORDS:
            prefix_ids, unique_prefixes = pd.factorize(
                prefix_ids * len(self.symbols) + table[positions]
            )
            representatives = np.empty(len(unique_prefixes), np.int64)
            representatives[prefix_ids] = positions
            self._grow(table, representatives)
            table[positions] = table[representatives][prefix_ids]
            unfinished = table[positions + 1] != WORD_END
            positions = positions[unfinished] + 1
            prefix_ids = prefix_ids[unfinished]
        for start, end in zip(positions, ends[np.searchsorted(ends, positions)]):
            for pos in range(start, end):
                table[pos] = self._last_token(table, pos, table[pos])

    def _last_token(self, table, pos: int, symbol: int) -> int:
        """Return the last token of the prefix that ends with ``symbol`` at ``pos``."""
        token, next_token = None, int(symbol)
        while next_token != token:
            token = next_token
            left = int(table[pos - self._length.item(token)])
            rank_limit = len(self._ids)
            while left != WORD_END:
                if (pair := left << 32 | token) in self._parts and (
                    merged := self._parts.get_loc(pair)
                ) < rank_limit:
                    next_token = merged
                left, rank_limit = self._right_part.item(left), left
        return token

    def _grow(self, table: np.ndarray, positions: np.ndarray) -> None:
        """Apply a vectorised ``_last_token`` to prefixes of many words, updating ``table`` in place."""
        while len(positions):
            tokens = table[positions]
            rows = np.arange(len(positions))
            left = table[positions - self._length[tokens]].astype(np.int64)
            rank_limit = np.full(len(positions), len(self._ids))
            while len(active := np.flatnonzero(left != WORD_END)):
                rows = rows[active]
                left = left[active]
                rank_limit = rank_limit[active]
                merged = self._parts.get_indexer(left << 32 | tokens[rows])
                mergeable = np.flatnonzero((merged >= 0) & (merged < rank_limit))
                table[positions[rows[mergeable]]] = merged[mergeable]
                left, rank_limit = self._right_part[left], left
            positions = positions[table[positions] != tokens]
