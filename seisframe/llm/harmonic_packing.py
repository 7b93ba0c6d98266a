"""Pack documents into training sequences with Harmonic bin packing (Lee and Lee, 1985), avoiding a full shuffle.

A piece longer than ``capacity / (k + 1)`` and at most ``capacity / k`` belongs to size class ``k``, and
any ``k`` pieces of that class complete a sequence. This needs no search or coordination, so each task
packs its own partition and keeps one open sequence per class.

A piece at the lower bound of its class can waste up to half its slot, so documents are split when the
padding saved outweighs the cost of the cut. Pieces from incomplete sequences are pooled across tasks and
packed by the same rule. The final remainders of all classes are packed together by first-fit decreasing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    shiftleft,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from seisframe.llm.text_encoder import TextEncoder
from seisframe.llm.texts import split_batches, sanitized_text
from seisframe.operators.ordering import with_running_total
from seisframe.storage.scratch import stage

TOKEN_TYPE = np.dtype("<u4")

_NUMERIC_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "size_class",
    "sequence_id",
    "offset",
)
_PLACED_PIECE_SCHEMA = pa.schema(
    {**dict.fromkeys(_NUMERIC_COLUMNS, pa.int64()), "tokens": pa.binary()}
)
_PART_BYTES = 4 << 20
# The high bits of a sequence id identify its packer: 0 for first-fit, then the pooled size classes, then the tasks.
_PARTITION_ID_SHIFT = 32


@dataclass(frozen=True)
class HarmonicSettings:
    """Sequence length in tokens, end-of-document token id, and the penalty for splitting a document.

    A cut must save more than ``cut_cost`` tokens of padding. With ``math.inf``, only documents that are
    longer than a sequence are split.
    """

    capacity: int = 1_024
    end_id: int = 0
    cut_cost: float = 8.0

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.end_id < 0 or not self.cut_cost >= 0:
            raise ValueError(
                "capacity must be positive, and end_id and cut_cost must not be negative"
            )


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    size_class: int
    tokens: bytes

    def at(self, sequence_id: int | None, offset: int | None) -> tuple:
        return *self[:-1], sequence_id, offset, self.tokens


def pack_harmonic(
    docs: DataFrame,
    encoder: TextEncoder,
    settings: HarmonicSettings = HarmonicSettings(),
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its source and sequence positions.

    ``tokens`` holds ``length`` little-endian uint32 ids, taken from position ``start`` of document ``doc_id``,
    which has ``doc_tokens`` in total. The piece is placed at ``offset`` in sequence ``sequence_id``, with no gaps
    between pieces. ``size_class`` is the number of pieces of this length that fit in a sequence.

    Every token is placed exactly once, including those of duplicate rows and rows with a null ``doc_id``. A null
    or empty text yields only the end-of-document token. Pieces in a class are packed in input order, so sequence
    assignment depends on the partitioning, but the pieces themselves do not. Texts are never truncated, other
    columns are ignored, and empty input returns no rows.
    """
    sanitized_docs = docs.select(
        col("doc_id").cast("long"), sanitized_text().alias("text")
    )
    pack = partial(
        _pack_partition,
        encoder,
        settings,
        compute_first_cuts(settings.capacity, settings.cut_cost),
    )
    pieces = stage(
        sanitized_docs.mapInArrow(pack, from_arrow_schema(_PLACED_PIECE_SCHEMA))
    )
    packed_leftovers = _pack_leftovers(
        pieces.where("sequence_id IS NULL"), settings.capacity
    )
    return pieces.where("sequence_id IS NOT NULL").unionByName(packed_leftovers)


def assemble_padded_sequences(
    pieces: DataFrame, settings: HarmonicSettings = HarmonicSettings()
) -> DataFrame:
    """Concatenate pieces into one row per sequence, padding ``tokens`` to capacity with the end-of-document token.

    ``n_tokens`` is the unpadded length; ``doc_ids`` and ``offsets`` give the boundaries for attention masks.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "tokens"))
    ).alias("pieces")
    concatenated = aggregate(
        "pieces.tokens", lit(b""), lambda acc, tokens: concat(acc, tokens)
    )
    padded = rpad(
        concatenated,
        settings.capacity * TOKEN_TYPE.itemsize,
        lit(_to_token_bytes(settings.end_id)),
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    boundary_columns = col("pieces.doc_id").alias("doc_ids"), col(
        "pieces.offset"
    ).alias("offsets")
    return sequences.select(
        "sequence_id", *boundary_columns, "n_tokens", padded.alias("tokens")
    )


def compute_first_cuts(capacity: int, cut_cost: float) -> list[int]:
    """For each length up to ``capacity``, return the length of the first piece in its minimum-cost split.

    The cost is the padding in the pieces' slots plus ``cut_cost`` for each cut. Only cuts that produce a
    piece of the maximum length for its size class can reduce the cost.
    """
    lengths = np.arange(1, capacity + 1)
    padding = np.append(0, capacity / (capacity // lengths) - lengths)
    class_max_lengths = np.unique(capacity // lengths)[::-1]
    costs = padding.copy()
    first_cuts = list(range(capacity + 1))
    for length in np.flatnonzero(padding > cut_cost):
        candidate_cuts = class_max_lengths[class_max_lengths < length]
        candidate_costs = (
            padding[candidate_cuts] + cut_cost + costs[length - candidate_cuts]
        )
        if candidate_costs.min() < costs[length]:
            costs[length], first_cuts[length] = candidate_costs.min(), int(
                candidate_cuts[candidate_costs.argmin()]
            )
    return first_cuts


def _pack_partition(
    encoder: TextEncoder,
    settings: HarmonicSettings,
    cuts: list[int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit sequences as they are completed, then flush the leftover pieces with a null sequence id and offset."""
    encode = encoder.for_task()
    end_token = _to_token_bytes(settings.end_id)
    open_sequences = defaultdict(list)
    sequence_ids = count(
        (settings.capacity + 1 + TaskContext.get().partitionId()) << _PARTITION_ID_SHIFT
    )
    for chunk in split_batches(batches, _PART_BYTES):
        (token_ids, offsets), packed_rows = encode(chunk["text"]), []
        for doc_id, start, stop in zip(
            chunk["doc_id"].to_pylist(), offsets, offsets[1:]
        ):
            for piece in _split_into_pieces(
                doc_id, _to_token_bytes(token_ids[start:stop]) + end_token, cuts
            ):
                sequence = open_sequences[piece.size_class]
                sequence.append(piece)
                if len(sequence) == piece.size_class:
                    packed_rows += _assign_offsets(
                        open_sequences.pop(piece.size_class), next(sequence_ids)
                    )
        yield _to_record_batch(packed_rows)
    yield _to_record_batch(
        [
            piece.at(None, None)
            for sequence in open_sequences.values()
            for piece in sequence
        ]
    )


def _split_into_pieces(
    doc_id: int | None, tokens: bytes, cuts: list[int]
) -> Iterator[_Piece]:
    width = TOKEN_TYPE.itemsize
    capacity = len(cuts) - 1
    start = 0
    n_tokens = len(tokens) // width
    while length := cuts[min(n_tokens - start, capacity)]:
        yield _Piece(
            doc_id,
            start,
            length,
            n_tokens,
            capacity // length,
            tokens[start * width : (start + length) * width],
        )
        start += length


def _pack_leftovers(pieces: DataFrame, capacity: int) -> DataFrame:
    """Rank the leftover pieces from all tasks within each size class, and derive sequence ids from the ranks."""
    sort_keys = ["doc_id", "start", "length"]
    ranked = with_running_total(
        pieces, "rank", lit(1), order=sort_keys, keys=["size_class"], grand_total="n"
    )
    ranked = stage(ranked)
    in_full_sequence = expr("rank div size_class < n div size_class")
    preceding_rows = (
        Window.partitionBy("sequence_id")
        .orderBy("rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    packed_by_class = (
        ranked.where(in_full_sequence)
        .withColumn(
            "sequence_id",
            shiftleft("size_class", _PARTITION_ID_SHIFT) + expr("rank div size_class"),
        )
        .withColumn("offset", coalesce(F.sum("length").over(preceding_rows), lit(0)))
    )
    # A single partition is safe: less than one sequence per class remains, regardless of corpus size.
    remainder = ranked.where(~in_full_sequence).select(*_Piece._fields).coalesce(1)
    packed_remainder = remainder.mapInArrow(
        lambda batches: _pack_first_fit_decreasing(batches, capacity), pieces.schema
    )
    return packed_by_class.select(pieces.columns).unionByName(packed_remainder)


def _pack_first_fit_decreasing(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Assign pieces of any size class, longest first, to the first sequence with enough free space."""
    pieces = [_Piece(**row) for batch in batches for row in batch.to_pylist()]
    sequences = defaultdict(list)
    free_space = [capacity] * len(pieces)
    for piece in sorted(
        pieces,
        key=lambda piece: (-piece.length, piece.doc_id or 0, piece.start, piece.tokens),
    ):
        sequence_id = next(
            i for i, available in enumerate(free_space) if available >= piece.length
        )
        sequences[sequence_id].append(piece)
        free_space[sequence_id] -= piece.length
    yield _to_record_batch(
        [
            row
            for i, sequence in sequences.items()
            for row in _assign_offsets(sequence, i)
        ]
    )


def _assign_offsets(sequence: list[_Piece], sequence_id: int) -> Iterator[tuple]:
    offset = 0
    for piece in sequence:
        yield piece.at(sequence_id, offset)
        offset += piece.length


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        [[row[i] for row in rows] for i in range(len(_PLACED_PIECE_SCHEMA))],
        schema=_PLACED_PIECE_SCHEMA,
    )


def _to_token_bytes(token_ids: np.ndarray | int) -> bytes:
    return np.asarray(token_ids, TOKEN_TYPE).tobytes()
