"""Compute exact token counts for documents and all their prefixes.

Whitespace-separated *chunks* are encoded independently, so the count for any prefix is the running
total of the preceding chunks plus an entry in the prefix table of the chunk it ends in. Each distinct
chunk is encoded once per batch. No shuffle is required.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, transform, when

from seisframe.llm.texts import (
    Texts,
    Words,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
)
from seisframe.llm.tokenizer import Tokenizer

PART_BYTES = 2 << 20


class Encoding(NamedTuple):
    """The chunks of a batch of texts, and the cumulative token count before each chunk."""

    chunks: Words
    strings: pa.DictionaryArray
    tokens_before: np.ndarray

    @classmethod
    def of(cls, texts: Texts, tokenizer: Tokenizer) -> Encoding:
        """Encode a batch of texts."""
        chunks = texts.spaced_words()
        strings = chunks.strings().dictionary_encode()
        ids = tokenizer.encode(strings.dictionary)
        return cls(
            chunks,
            strings,
            lengths_to_offsets(ids.value_lengths().take(strings.indices).to_numpy()),
        )

    def offsets(self) -> np.ndarray:
        """Return each text's starting token offset, followed by the end offset of the last text."""
        return self.tokens_before[self.chunks.offsets]


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, budget: int) -> DataFrame:
    """Return ``n_bytes``, ``n_tokens`` and the longest prefix within the token budget for each row.

    ``left(text, fit_chars)`` is that prefix, and ``fit_tokens`` is its exact count. It may end inside a
    word, but not inside a special token or grapheme cluster. No BOS or EOS tokens are added.
    Null or empty texts have zero bytes and tokens; duplicate rows are preserved.
    Texts are never truncated, other columns are ignored, and empty input produces no rows.
    """
    if budget < 0:
        raise ValueError(f"budget must not be negative, not {budget}")

    def compute_token_counts(column: pa.Array) -> dict:
        texts = Texts.of(column)
        encoding = Encoding.of(texts, tokenizer)
        is_char_start = texts.starts_character()
        offsets = encoding.offsets()
        n_tokens = np.diff(offsets)
        fit_tokens = np.diff(offsets)
        fit_chars = texts.count(is_char_start)
        for row in np.flatnonzero(n_tokens > budget):
            # Counts can decrease within a chunk but never below the preceding total, so only one chunk needs checking.
            chunk_id = (
                np.searchsorted(encoding.tokens_before, offsets[row] + budget, "right")
                - 1
            )
            tokens_used = encoding.tokens_before[chunk_id] - offsets[row]
            counts = np.array(
                [0, *tokenizer.prefix_counts(encoding.strings[chunk_id].as_py())]
            )
            cutoff = np.flatnonzero((counts >= 0) & (counts <= budget - tokens_used))[
                -1
            ]
            fit_chars[row] = (
                np.count_nonzero(
                    is_char_start[texts.offsets[row] : encoding.chunks.starts[chunk_id]]
                )
                + cutoff
            )
            fit_tokens[row] = tokens_used + counts[cutoff]
        n_bytes = np.diff(texts.offsets)
        return {
            "n_bytes": n_bytes,
            "n_tokens": n_tokens,
            "fit_chars": fit_chars,
            "fit_tokens": fit_tokens,
        }

    schema = "n_bytes long, n_tokens long, fit_chars long, fit_tokens long"
    return map_texts(docs, compute_token_counts, schema, part_bytes=PART_BYTES)


def prefix_token_counts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return a ``counts`` array per row, where element ``i`` is the token count of the first ``i`` characters.

    Once stored, these let ``longest_prefix`` evaluate any budget without the text or tokenizer. Elements
    inside a special token or grapheme cluster are null. A null or empty text yields ``[0]``.
    """

    def compute_prefix_counts(column: pa.Array) -> dict:
        texts = Texts.of(column)
        chunks = texts.spaced_words()
        char_offsets = lengths_to_offsets(texts.starts_character())
        strings = chunks.strings().dictionary_encode()
        prefix_tables = pa.array(
            map(tokenizer.prefix_counts, strings.dictionary.to_pylist()),
            pa.list_(pa.int64()),
        )
        prefix_tables = prefix_tables.take(strings.indices)
        local_counts = prefix_tables.flatten().to_numpy()
        lengths = prefix_tables.value_lengths().to_numpy()

        # Each text has one entry per character, plus one for the empty prefix.
        offsets = char_offsets[texts.offsets] + np.arange(len(column) + 1)
        chunk_starts = char_offsets[chunks.starts] + chunks.owners() + 1
        increments = np.zeros(offsets[-1] + 1, np.int64)
        increments[chunk_starts + lengths] = local_counts[np.cumsum(lengths) - 1]
        counts = np.cumsum(increments[:-1])
        null_mask = np.zeros(offsets[-1], bool)
        counts -= np.repeat(counts[offsets[:-1]], np.diff(offsets))
        counts[concat_ranges(chunk_starts, lengths)] += local_counts
        null_mask[concat_ranges(chunk_starts, lengths)] = local_counts < 0
        return {
            "counts": pa.ListArray.from_arrays(
                offsets.astype(np.int32), pa.array(counts, pa.int32(), null_mask)
            )
        }

    return map_texts(docs, compute_prefix_counts, "counts array<int>")


def longest_prefix(counts: Column, budget: Column | int) -> Column:
    """Return the character length of the longest prefix within a token budget, given ``prefix_token_counts`` output."""
    return array_max(
        transform(
            counts, lambda count, n_characters: when(count <= budget, n_characters)
        )
    )
