"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The fingerprint of a word window is its minimum k-gram hash. Adjacent windows usually share a fingerprint,
so each text has few of them. Identical windows always have the same fingerprint, so no overlap of at least
one window is missed. Fingerprints that pass a Bloom filter on the benchmark are expanded into candidate
windows, which are joined to the benchmark windows on their exact words. Hits are then merged into spans.

Many benchmark items can share a passage, such as an instruction. To avoid join fan-out, each window refers
to its item set by a digest, so a document window matches at most one row. The union of item sets is computed
once for all documents that match the same combination of sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sha2,
    shiftright,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seisframe.llm.summaries import stage_aggregate, join_with_aggregate
from seisframe.llm.texts import (
    Texts,
    Words,
    split_batches,
    concat_ranges,
    rolling_hashes,
    sanitized_text,
)
from seisframe.operators.partitioning import MAX_BROADCAST_BYTES, broadcast_if_small
from seisframe.storage.scratch import stage

_WINDOW_COLUMNS = "start long, length long, fingerprint long, words string"
_WINDOW_KEY = ["fingerprint", "length", "words"]
_WINDOWS_PER_BATCH = 20_000
_MAX_FILTER_CELLS = 1 << 22
# Fingerprint bit offsets: four fields select the Bloom filter bits to set, and the higher bits select the cell.
_BIT_SHIFTS, _CELL_SHIFT = (0, 6, 12, 18), 24


@dataclass(frozen=True)
class OverlapSettings:
    """Settings for contamination detection.

    A document is contaminated if benchmark windows of ``window_words`` cover at least ``min_percent`` of its words.
    ``gram_words`` trades fingerprint count against false-positive candidates and does not affect the results.
    """

    window_words: int = 13
    gram_words: int = 8
    min_percent: int = 5

    def __post_init__(self) -> None:
        if min(self.window_words, self.gram_words) < 1:
            raise ValueError("window_words and gram_words must be positive")


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Return ``n_words``, ``n_hit``, ``contaminated`` and the matching ``spans`` and ``item_ids`` for each row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lower-cased. An item shorter than a window is treated as a single window, and an item with
    no words matches nothing. Items with a null id still match but are omitted from ``item_ids``.

    Spans are zero-based word offsets with an exclusive ``end``. A null text has no words. Each row is evaluated
    independently, regardless of its ``doc_id``. Texts are never truncated, other columns are ignored, and empty
    input returns no rows.
    """
    item_windows = stage_aggregate(_benchmark_windows(benchmark, settings).distinct())
    digest = struct(
        *[
            bit_xor(xxhash64(lit(half), "item_id")).alias(half)
            for half in ("low", "high")
        ]
    )
    windows = stage_aggregate(
        item_windows.groupBy(_WINDOW_KEY).agg(digest.alias("item_set"))
    )
    members = (
        item_windows.join(windows, _WINDOW_KEY).select("item_set", "item_id").distinct()
    )

    doc_stats, hits = _find_windows(docs, windows, settings)
    hits = stage(hits)
    matched = hits.groupBy("row").agg(
        sort_array(collect_set("item_set")).alias("item_sets")
    )
    matched = stage_aggregate(
        matched.withColumn("combination", sha2(to_json("item_sets"), 256))
    )
    items = join_with_aggregate(
        matched.drop("item_sets"), _united_items(matched, members), "combination"
    ).drop("combination")
    overlap = (
        _flag_contaminated(doc_stats, hits, settings)
        .join(items, "row", "left")
        .drop("row", "text_hash")
    )
    return overlap.withColumn("item_ids", coalesce("item_ids", array()))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Drop the rows that ``benchmark_overlap`` flags as contaminated, preserving all columns.

    Each row is evaluated on its full text, so duplicate rows are kept or dropped together. Null and blank texts
    are kept, and empty input returns no rows.
    """
    windows = stage_aggregate(
        _benchmark_windows(benchmark, settings).select(_WINDOW_KEY).distinct()
    )
    overlap = _flag_contaminated(*_find_windows(docs, windows, settings), settings)
    flagged = stage(
        overlap.where("contaminated").select("doc_id", "text_hash").distinct()
    )
    flagged = broadcast_if_small(flagged, flagged.count())
    join_condition = docs["doc_id"].eqNullSafe(flagged["doc_id"]) & (
        xxhash64(docs["text"]) == flagged["text_hash"]
    )
    return docs.join(flagged, join_condition, "anti")


def _find_windows(
    docs: DataFrame, windows: DataFrame, settings: OverlapSettings
) -> tuple[DataFrame, DataFrame]:
    """Return document stats and matches against the staged, distinct windows, both keyed by a generated ``row`` id."""
    n_windows, n_bytes, lengths = windows.selectExpr(
        "count(*)", "coalesce(sum(octet_length(words) + 96), 0)", "collect_set(length)"
    ).first()
    scanned = stage(
        _candidate_windows(
            docs, _build_bloom_filter(windows, n_windows), lengths, settings
        )
    )
    doc_stats = scanned.where("words IS NULL").select(
        "row", "doc_id", "text_hash", col("length").alias("n_words")
    )

    windows = (
        broadcast(windows) if n_bytes <= MAX_BROADCAST_BYTES else windows.hint("merge")
    )
    return doc_stats, scanned.join(windows, _WINDOW_KEY).withColumn(
        "end", expr("start + length")
    ).drop(*_WINDOW_KEY)


def _united_items(matched: DataFrame, members: DataFrame) -> DataFrame:
    """Return the sorted union of ``item_ids`` for each distinct ``combination`` of item sets."""
    item_sets = matched.select(
        "combination", explode("item_sets").alias("item_set")
    ).distinct()
    items = join_with_aggregate(stage_aggregate(item_sets), members, "item_set")
    return items.groupBy("combination").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )


def _flag_contaminated(
    doc_stats: DataFrame, hits: DataFrame, settings: OverlapSettings
) -> DataFrame:
    return doc_stats.join(_merged_spans(hits), "row", "left").selectExpr(
        "row",
        "doc_id",
        "text_hash",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        f"coalesce(100 * n_hit >= {settings.min_percent} * n_words, false) AS contaminated",
        "coalesce(spans, array()) AS spans",
    )


def _benchmark_windows(benchmark: DataFrame, settings: OverlapSettings) -> DataFrame:
    def generate_windows(words: Words) -> Iterator[tuple]:
        hashes = words.hashes()
        remaining = words.remaining()
        lengths = np.minimum(words.per_text(), settings.window_words)[words.owners()]
        for length in np.unique(lengths).tolist():
            starts = np.flatnonzero((lengths == length) & (remaining >= length))
            yield from _window_rows(
                words,
                starts,
                length,
                _compute_fingerprints(hashes, length, settings.gram_words),
            )

    items = benchmark.select("item_id", sanitized_text().alias("text"))
    return _map_windows(items, generate_windows).drop("start")


def _candidate_windows(
    docs: DataFrame,
    might_contain: Callable,
    lengths: list[int],
    settings: OverlapSettings,
) -> DataFrame:
    """Return the windows that pass the Bloom filter, plus one word-count row per document with null ``words``."""

    def generate_candidates(words: Words) -> Iterator[tuple]:
        nulls = pa.nulls(len(words.per_text()))
        yield np.arange(len(nulls)), nulls, words.per_text(), nulls, nulls
        hashes = words.hashes()
        remaining = words.remaining()
        for length in lengths if len(hashes) else ():
            fingerprints = _compute_fingerprints(hashes, length, settings.gram_words)
            run_starts = np.flatnonzero(
                np.append(True, fingerprints[1:] != fingerprints[:-1])
            )
            is_candidate = might_contain(fingerprints[run_starts])
            starts = concat_ranges(
                run_starts[is_candidate],
                np.diff(run_starts, append=len(hashes))[is_candidate],
            )
            yield from _window_rows(
                words, starts[remaining[starts] >= length], length, fingerprints
            )

    indexed_docs = docs.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
        sanitized_text().alias("text"),
    )
    return _map_windows(indexed_docs, generate_candidates)


def _map_windows(
    df: DataFrame, window_fn: Callable[[Words], Iterator[tuple]]
) -> DataFrame:
    """Explode the last column, ``text``, into windows. ``window_fn`` yields ``(row_indices, *window_columns)``."""
    window_schema = StructType.fromDDL(_WINDOW_COLUMNS)
    schema = StructType([*df.schema[:-1], *window_schema])
    types = to_arrow_schema(window_schema).types

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            for row_indices, *columns in window_fn(
                Texts.of(chunk["text"]).plain_words()
            ):
                passthrough_columns = [
                    column.take(row_indices) for column in chunk.columns[:-1]
                ]
                yield pa.record_batch(
                    [*passthrough_columns, *map(pa.array, columns, types)], schema.names
                )

    return df.mapInArrow(map_batches, schema)


def _compute_fingerprints(
    word_hashes: np.ndarray, window_words: int, gram_words: int
) -> np.ndarray:
    """Return the minimum k-gram hash of the window starting at each word."""
    gram_hashes = rolling_hashes(word_hashes, min(gram_words, window_words))
    min_hashes = gram_hashes.copy()
    for shift in range(1, min(window_words - gram_words + 1, len(gram_hashes))):
        np.minimum(min_hashes[:-shift], gram_hashes[shift:], out=min_hashes[:-shift])
    return min_hashes.view(np.int64)


def _window_rows(
    words: Words, starts: np.ndarray, length: int, fingerprints: np.ndarray
) -> Iterator[tuple]:
    for offset in range(0, len(starts), _WINDOWS_PER_BATCH):
        positions = starts[offset : offset + _WINDOWS_PER_BATCH]
        row_indices = np.searchsorted(words.offsets, positions, "right") - 1
        lengths = np.full(len(positions), length)
        yield row_indices, positions - words.offsets[
            row_indices
        ], lengths, fingerprints[positions], words.phrases(positions, lengths)


def _build_bloom_filter(
    windows: DataFrame, n_windows: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a Bloom filter of at most 32 MB to prune non-matching windows before the join.

    A saturated filter slows the join down but never drops a match.
    """
    n_cells = min(_MAX_FILTER_CELLS, 1 << n_windows.bit_length())
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(fingerprint, {shift}) & 63))"
        for shift in _BIT_SHIFTS
    )
    cell_index = (
        shiftright("fingerprint", _CELL_SHIFT).bitwiseAND(n_cells - 1).alias("cell")
    )
    nonzero_cells = (
        windows.groupBy(cell_index)
        .agg(bit_or(expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    cells = np.zeros(n_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()

    def might_contain(fingerprints: np.ndarray) -> np.ndarray:
        cell_bits = cells[(fingerprints >> _CELL_SHIFT) & (n_cells - 1)]
        return np.logical_and.reduce(
            [(cell_bits >> ((fingerprints >> shift) & 63)) & 1 for shift in _BIT_SHIFTS]
        )

    return might_contain


def _merged_spans(hits: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent hits into maximal contiguous spans."""
    window_spec = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_start = when(col("start") > coalesce(prev_max_end, lit(-1)), col("start"))
    spans = (
        hits.withColumn("opens", span_start)
        .withColumn("start", F.max("opens").over(window_spec))
        .groupBy("row", "start")
        .agg(F.max("end").alias("end"))
    )
    return spans.groupBy("row").agg(
        expr("sum(end - start) AS n_hit"),
        expr("sort_array(collect_list(struct(start, end))) AS spans"),
    )
