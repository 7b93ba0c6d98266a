"""Vectorised word splitting and hashing for batches of texts, computed directly on Arrow byte buffers."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seisframe.operators.arrays import as_lists

# Character class bit flags. Upper-case letters have both CAPITAL and LETTER set.
LETTER, CAPITAL, MARK, DIGIT, SPACE, PUNCTUATION, SYMBOL = (
    1 << bit for bit in range(7)
)

_PART_BYTES = 1 << 20
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def split_batches(
    batches: Iterable[pa.RecordBatch], part_bytes: int = _PART_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into about ``part_bytes`` of text each, to bound NumPy's temporary arrays."""
    for batch in batches:
        part_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // part_bytes
        )
        starts = np.flatnonzero(np.diff(part_ids, prepend=-1))
        for start, length in zip(starts, np.diff(starts, append=len(batch))):
            yield batch.slice(start, length)
    # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()


def map_texts(
    docs: DataFrame,
    compute: Callable[[pa.Array], Mapping],
    schema: str,
    keep: Iterable[str | Column] = ("doc_id",),
    part_bytes: int = _PART_BYTES,
) -> DataFrame:
    """Return each document's ``keep`` columns plus the ``schema`` columns that ``compute`` derives from its text."""
    input_df = docs.select(*keep, sanitized_text().alias("text"))
    output_schema = StructType(
        [*input_df.schema[:-1], *StructType.fromDDL(schema)]
    ).toNullable()
    derived_fields = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in split_batches(batches, part_bytes):
            values = compute(part["text"])
            columns = [
                pa.array(values[field.name], field.type) for field in derived_fields
            ]
            yield pa.record_batch([*part.columns[:-1], *columns], output_schema.names)

    return input_df.mapInArrow(process_batches, output_schema)


def derive_text_column(
    compute: Callable[[pa.Array], np.ndarray], result_type: str
) -> Column:
    """Return a numeric or array column by applying ``compute`` to each document's text in an Arrow UDF."""

    @arrow_udf(result_type)
    def compute_udf(texts: pa.Array) -> pa.Array:
        parts = split_batches([pa.record_batch([texts], ["text"])])
        return as_lists(np.concatenate([compute(part["text"]) for part in parts]))

    return compute_udf(sanitized_text())


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def rolling_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hash the window of ``length`` values starting at each position, truncating windows at the end of the array."""
    values = values.astype(np.uint64, copy=False)
    hashes = values.copy()
    for step in range(1, min(length, len(values))):
        hashes[:-step] *= _ODD_MULTIPLIER
        hashes[:-step] += values[step:]
    return splitmix64(hashes)


def hash_shingles(
    values: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every shingle of ``length`` values in each segment; a shorter, non-empty segment is one shingle."""
    sizes = np.diff(offsets)
    hashes = rolling_hashes(values, length)
    for segment in np.flatnonzero((sizes > 0) & (sizes < length)):
        hashes[offsets[segment]] = rolling_hashes(
            values[offsets[segment] : offsets[segment + 1]], length
        )[0]
    n_shingles = np.maximum(sizes - length + 1, np.minimum(sizes, 1))
    return hashes[concat_ranges(offsets[:-1], n_shingles)], lengths_to_offsets(
        n_shingles
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segmented_reduce(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, dtype=None
) -> np.ndarray:
    """Reduce each segment between consecutive offsets with ``ufunc``; empty segments yield 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    result = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    result[non_empty] = ufunc.reduceat(values, offsets[non_empty], dtype=result.dtype)
    return result


def segmented_unique(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment; return the remaining values and their offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, offsets)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the bytes of each segment into one Arrow binary value."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int64)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(column: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """View a binary or string column as a flat numeric array with segment offsets."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


@dataclass(frozen=True)
class Texts:
    """The UTF-8 bytes of a batch of texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Create a zero-copy view of a string column."""
        return cls(*from_binary(column))

    def ascii_lower(self) -> Texts:
        """Lower-case ASCII letters only."""
        return Texts(
            self.data | (self._between("A", "Z").view(np.uint8) << 5), self.offsets
        )

    def kinds(self) -> np.ndarray:
        """Return, for each byte, the class flags of the character it belongs to."""
        classes = np.array(
            [_classify_character(chr(code)) for code in range(256)], np.uint8
        ).take(self.data)
        non_ascii = np.flatnonzero(self.data >= 128)
        if len(non_ascii):
            code_points = decode_code_points(self.data[non_ascii])
            class_lookup = np.zeros(code_points.max() + 1, np.uint8)
            distinct_codes = np.flatnonzero(np.bincount(code_points))
            class_lookup[distinct_codes] = [
                _classify_character(chr(code)) for code in distinct_codes
            ]
            classes[non_ascii] = class_lookup[code_points][
                np.cumsum(self.data[non_ascii] >= 0xC0) - 1
            ]
        return classes

    def starts_character(self) -> np.ndarray:
        """Return a mask of the bytes that start a UTF-8 character."""
        return (self.data & 0xC0) != 0x80

    def any_of(self, characters: str) -> np.ndarray:
        """Return a mask of the bytes that match any of a small set of ASCII characters."""
        return np.logical_or.reduce(
            [self.data == code for code in characters.encode("ascii")]
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return segmented_reduce(
            np.add, mask.view(np.uint8), self.offsets, np.int32
        ).astype(np.int64)

    def runs(self, mask: np.ndarray) -> Words:
        """Split each text into words, one per maximal run of bytes selected by ``mask``."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return Words(self.data, starts, ends, np.searchsorted(starts, self.offsets))

    def spaced_words(self) -> Words:
        """Split on ASCII whitespace."""
        return self.runs(~(self._between("\t", "\r") | (self.data == ord(" "))))

    def plain_words(self) -> Words:
        """Extract runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased."""
        lower = self.ascii_lower()
        return lower.runs(
            lower._between("a", "z") | lower._between("0", "9") | (lower.data >= 128)
        )

    def _between(self, first: str, last: str) -> np.ndarray:
        return (self.data >= ord(first)) & (self.data <= ord(last))


@dataclass(frozen=True)
class Words:
    """Word ``j`` is ``data[starts[j]:ends[j]]``; text ``i`` has the words from ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def per_text(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.per_text())

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.offsets[1:], self.per_text()) - np.arange(
            len(self.starts)
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes``, stable across batches and machines."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = np.minimum(self.ends - self.starts, max_bytes or len(padded))
        hashes = splitmix64(
            windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)

        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) // 8
        word_ids = np.repeat(long_words, n_tail_blocks)
        offsets = 8 * concat_ranges(np.ones_like(n_tail_blocks), n_tail_blocks)
        blocks = (
            windows[self.starts[word_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_ids] - offsets, 8)]
        )
        hashes[long_words] += segmented_reduce(
            np.add,
            splitmix64(splitmix64(blocks) + offsets.astype(np.uint64)),
            lengths_to_offsets(n_tail_blocks),
        )
        return splitmix64(hashes)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        boundaries = np.zeros(len(self.data) + 1, np.int8)
        boundaries[self.starts] = 1
        boundaries[self.ends] -= 1
        in_word = np.cumsum(boundaries[:-1], dtype=np.int8).view(bool)
        return to_binary(
            self.data[in_word], lengths_to_offsets(self.ends - self.starts)
        ).view(pa.string())

    def phrases(self, start_indices: np.ndarray, n_words: np.ndarray) -> pa.Array:
        """Join ``n_words`` words from each start index into a string, with one space after each word."""
        word_ids = concat_ranges(start_indices, n_words)
        widths = self.ends[word_ids] - self.starts[word_ids] + 1
        boundaries = lengths_to_offsets(widths)
        phrase_bytes = self.data.take(
            concat_ranges(self.starts[word_ids], widths), mode="clip"
        )
        phrase_bytes[boundaries[1:] - 1] = ord(" ")
        return to_binary(phrase_bytes, boundaries[lengths_to_offsets(n_words)]).view(
            pa.string()
        )


def decode_code_points(utf8: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into an array of Unicode code points."""
    return np.frombuffer(utf8.tobytes().decode().encode("utf-32-le"), "<u4")


def _classify_character(character: str) -> int:
    if character.isspace():
        return SPACE
    category = unicodedata.category(character)
    char_class = {"L": LETTER, "M": MARK, "N": DIGIT, "P": PUNCTUATION}.get(
        category[0], SYMBOL
    )
    return char_class | CAPITAL if category == "Lu" else char_class
