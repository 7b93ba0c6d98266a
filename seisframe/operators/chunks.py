"""Signal chunks: batches of consecutive samples that may arrive duplicated, malformed or out of order.

A chunk has ``run_id``, ``first_idx``, ``received_at`` and two aligned arrays. Rows with the same run
and first index are exact duplicates; otherwise the chunks of a run do not overlap.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    count,
    expr,
    flatten,
    inline_outer,
    posexplode,
)

from seisframe.columns import AMPLITUDE, CHUNK_KEY, LABEL, SEGMENT_FEATURES, SEGMENT_KEY
from seisframe.functions.numbers import finite_or_null
from seisframe.operators.segments import (
    segment_features,
    with_wave_features,
    with_wave_totals,
)

# Output schema of ``merge_pieces``: complete segments have features, open segments have their buffered
# ``pieces``, and invalid segments have an empty ``pieces`` array.
SEGMENT_STATE_SCHEMA = (
    f"run_id long, segment_id long, {', '.join(f'{name} double' for name in (*SEGMENT_FEATURES, LABEL))},"
    " received_at timestamp, pieces array<struct<start: int, amplitudes: array<smallint>>>"
)

_WAVE_HAS_NO_NULLS = "NOT exists(wave, value -> value IS NULL)"


def is_aligned() -> Column:
    """Check that both of a chunk's arrays are present and of equal length. The result is never null."""
    return (array_size(AMPLITUDE) == array_size(LABEL)).eqNullSafe(True)


def check_chunks(chunks: DataFrame) -> DataFrame:
    """Return one row per distinct chunk with its occurrence count, array lengths and validation status."""
    return (
        _with_status(chunks)
        .groupBy(*CHUNK_KEY, "n_amplitudes", "n_labels", "status")
        .agg(count("*").alias("n_copies"))
        .select(*CHUNK_KEY, "n_copies", "n_amplitudes", "n_labels", "status")
    )


def misaligned_chunks(chunks: DataFrame) -> DataFrame:
    """Keep the chunks with a missing array or arrays of unequal length, adding their ``status``."""
    return _with_status(chunks.filter(~is_aligned())).select(*chunks.columns, "status")


def explode_chunks(chunks: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode aligned chunks into one row per sample, preserving the values and the ``keep`` columns."""
    exploded = chunks.select(
        *CHUNK_KEY,
        *keep,
        posexplode(arrays_zip(AMPLITUDE, LABEL)).alias("offset", "sample"),
    )
    return exploded.selectExpr(
        "run_id", "first_idx + offset AS sample_idx", "sample.*", *keep
    )


def split_at_segment_boundaries(chunks: DataFrame, size: int) -> DataFrame:
    """Split aligned chunks at segment boundaries, keeping their other columns.

    Each piece has its ``start`` offset within the segment, its ``amplitudes`` and, if it ends the segment,
    the label. All other labels, four fifths of a chunk's bytes, are dropped before any shuffle.
    """
    passthrough_cols = [
        name for name in chunks.columns if name not in (*CHUNK_KEY, AMPLITUDE, LABEL)
    ]
    segment_ids = f"sequence(first_idx div {size}, (first_idx + (size({AMPLITUDE}) - 1)) div {size})"
    label = expr(f"CASE WHEN stop = {size} THEN get({LABEL}, stop - shift - 1) END")
    return (
        chunks.selectExpr(
            "*",
            f"explode(CASE WHEN size({AMPLITUDE}) > 0 THEN {segment_ids} END) AS segment_id",
        )
        .selectExpr("*", f"int(first_idx - segment_id * {size}) AS shift")
        .selectExpr(
            "*",
            "greatest(shift, 0) AS start",
            f"least(shift + size({AMPLITUDE}), {size}) AS stop",
        )
        .select(
            *SEGMENT_KEY,
            "start",
            expr(f"slice({AMPLITUDE}, start - shift + 1, stop - start) AS amplitudes"),
            finite_or_null(label).alias(LABEL),
            *passthrough_cols,
        )
    )


def chunk_features(
    chunks: DataFrame,
    size: int,
    extra: Mapping[str, Column] | None = None,
    *,
    has_copies: bool = False,
) -> DataFrame:
    """Compute ``segment_features`` from aligned chunks, exploding only the amplitudes.

    Set ``has_copies`` to deduplicate the chunks, at the cost of shuffling the amplitudes.
    """
    samples = (
        _distinct_pieces(chunks, size, has_copies)
        .select(
            *SEGMENT_KEY,
            "start",
            LABEL,
            posexplode("amplitudes").alias("offset", AMPLITUDE),
        )
        .withColumn("sample_idx", expr(f"segment_id * {size} + start + offset"))
    )
    return segment_features(samples, size, extra)


def chunk_waveforms(
    chunks: DataFrame, size: int, *, has_copies: bool = False
) -> DataFrame:
    """Build the same rows as ``segment_waveforms`` by slicing and concatenating aligned chunks, without exploding."""
    waveforms = (
        _distinct_pieces(chunks, size, has_copies)
        .groupBy(*SEGMENT_KEY)
        .agg(
            expr(
                "flatten(sort_array(collect_list((start, amplitudes))).amplitudes) AS wave"
            ),
            F.max(LABEL).alias(LABEL),
        )
    )
    return with_wave_totals(
        waveforms.filter(f"size(wave) = {size} AND {_WAVE_HAS_NO_NULLS}")
    )


def merge_pieces(pieces: DataFrame, open_segments: DataFrame, size: int) -> DataFrame:
    """Merge new pieces into the open segments and return all segments in ``SEGMENT_STATE_SCHEMA``.

    Pieces are deduplicated. ``received_at`` comes from a segment's latest chunk. A null amplitude permanently
    invalidates a segment: its samples are dropped immediately, and its empty ``pieces`` array acts as a
    tombstone so that later pieces are discarded.
    """
    buffered_pieces = open_segments.select(
        *SEGMENT_KEY, inline_outer("pieces"), LABEL, "received_at"
    )
    merged = (
        pieces.select(*buffered_pieces.columns)
        .unionByName(buffered_pieces)
        .groupBy(*SEGMENT_KEY)
        .agg(
            expr("sort_array(collect_set((start, amplitudes))) AS pieces"),
            expr(
                "any(amplitudes IS NULL OR exists(amplitudes, value -> value IS NULL)) AS spoiled"
            ),
            F.max(LABEL).alias(LABEL),
            F.max("received_at").alias("received_at"),
        )
        .withColumn("joined", flatten("pieces.amplitudes"))
        .withColumn(
            "wave",
            expr(f"CASE WHEN NOT spoiled AND size(joined) = {size} THEN joined END"),
        )
    )
    return (
        with_wave_features(with_wave_totals(merged))
        .withColumn(
            "pieces",
            expr("CASE WHEN spoiled THEN array() WHEN wave IS NULL THEN pieces END"),
        )
        .select(*SEGMENT_KEY, *SEGMENT_FEATURES, LABEL, "received_at", "pieces")
    )


def first_missing_idx(size: int) -> Column:
    """Return the first sample index missing from an open segment's ``pieces``, relative to the start of the run."""
    offset = "aggregate(pieces, 0, (reach, piece) -> if(piece.start = reach, reach + size(piece.amplitudes), reach))"
    return expr(f"segment_id * {size} + {offset}")


def _distinct_pieces(chunks: DataFrame, size: int, has_copies: bool) -> DataFrame:
    pieces = split_at_segment_boundaries(chunks, size)
    return pieces.dropDuplicates([*SEGMENT_KEY, "start"]) if has_copies else pieces


def _with_status(chunks: DataFrame) -> DataFrame:
    status = expr(
        "CASE WHEN n_amplitudes IS NULL OR n_labels IS NULL THEN 'missing_list'"
        " WHEN n_amplitudes != n_labels THEN 'length_mismatch'"
        " WHEN n_amplitudes = 0 THEN 'empty' ELSE 'ok' END"
    )
    lengths = {"n_amplitudes": array_size(AMPLITUDE), "n_labels": array_size(LABEL)}
    return chunks.withColumns(lengths).withColumn("status", status)
