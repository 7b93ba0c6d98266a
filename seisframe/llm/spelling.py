"""Group the spelling variants in a corpus by canonical form.

Two words are neighbours if their edit distance is 1 (one inserted, deleted or substituted code point). The edit
leaves one half of the shorter word intact, so two search schemes find all such pairs (Kucherov et al., 2016):
match the left half exactly, from the middle outwards, then extend across the right half with one edit;
and the same with the sides swapped. Both run on a bidirectional FM-index of the delimited vocabulary.

No task needs the whole vocabulary, since a search can only match words that share its exact-match part.
Words are bucketed by a hash of that part, and a task indexes one batch of buckets at a time. An oversized
bucket is split by repeatedly bisecting the range of possible edit positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    regexp_extract_all,
    translate,
    when,
)

from seisframe.llm.fm_index import DELIMITER, LEFT, RIGHT, SIZE, BidirectionalIndex
from seisframe.llm.summaries import (
    stage_aggregate,
    align_batches_to_groups,
    join_with_aggregate,
)
from seisframe.llm.texts import (
    Texts,
    decode_code_points,
    lengths_to_offsets,
    sanitized_text,
)
from seisframe.storage.scratch import stage, stage_and_cleanup

# Runs of ASCII letters and of the upper quarter of Latin-1.
LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

_STEP_BY_SIDE = {LEFT: -1, RIGHT: 1}


@dataclass(frozen=True)
class SpellingSettings:
    """Vocabulary filters and the minimum frequency ratio (``dominance``) of a canonical form to its variant.

    Buckets with more than ``bucket_words`` words are split; this does not affect the result.
    """

    min_length: int = 6
    min_count: int = 5
    dominance: float = 5
    bucket_words: int = 2_000

    def __post_init__(self) -> None:
        if self.min_length < 1 or self.dominance <= 1:
            raise ValueError("min_length must be positive, and dominance must exceed 1")


def extract_word_occurrences(
    docs: DataFrame, pattern: str = LATIN_WORD_PATTERN
) -> DataFrame:
    """Return a ``doc_id``, ``word`` row for each match of ``pattern`` in the full text, with A-Z lower-cased.

    Null or empty texts produce no rows, duplicate rows are not deduplicated, and other columns are ignored.
    """
    lowered = translate(sanitized_text(), ascii_uppercase, ascii_lowercase)
    return docs.select(
        "doc_id", explode(regexp_extract_all(lowered, lit(pattern), 0)).alias("word")
    )


def group_variants(
    occurrences: DataFrame, settings: SpellingSettings = SpellingSettings()
) -> DataFrame:
    """Return one row per distinct ``word`` that meets the length and count thresholds, with its count ``n``.

    ``n_near`` counts its neighbours. ``form`` is the most frequent neighbour, with ties broken by code-point
    order, provided that its count ``form_n`` is at least ``dominance`` times ``n``; otherwise both are null.
    ``root`` is the end of the chain of ``form`` links and identifies the variant group. Null words and other
    columns are ignored, words are never truncated, and empty input produces no rows.
    """
    spark = occurrences.sparkSession
    forms = stage_and_cleanup(
        spark, partial(_resolve_canonical_forms, occurrences, settings)
    )
    with_roots = forms.join(
        stage_and_cleanup(spark, partial(_roots, forms)), "word", "left"
    )
    return with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def find_near_words(vocabulary: DataFrame, bucket_words: int) -> DataFrame:
    """For each ``word`` with neighbours, return ``n_near``, the most frequent one ``best`` and its count ``best_n``."""
    searches = (
        _plan_searches(vocabulary, bucket_words)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    matches = searches.mapInArrow(
        lambda batches: map(
            _search_buckets, align_batches_to_groups(batches, "bucket")
        ),
        "word string, n_near long, best string, best_n long",
    )
    best_match = expr("min((-best_n AS rarity, best AS word)) AS first")
    totals = matches.groupBy("word").agg(F.sum("n_near").alias("n_near"), best_match)
    return totals.selectExpr(
        "word", "n_near", "first.word AS best", "-first.rarity AS best_n"
    )


def _resolve_canonical_forms(
    occurrences: DataFrame, settings: SpellingSettings
) -> DataFrame:
    counts = (
        occurrences.filter(length("word") >= settings.min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    vocabulary = stage_aggregate(counts.filter(col("n") >= settings.min_count))
    is_variant = col("best_n") >= settings.dominance * col("n")
    return vocabulary.join(
        find_near_words(vocabulary, settings.bucket_words), "word", "left"
    ).select(
        "word",
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        when(is_variant, col("best")).alias("form"),
        when(is_variant, col("best_n")).alias("form_n"),
    )


def _roots(forms: DataFrame) -> DataFrame:
    """Resolve roots by pointer doubling. Counts grow geometrically along a chain, so a few iterations suffice."""
    links = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_links = links.selectExpr("word AS root", "root AS further")
        joined = stage_aggregate(links.join(next_links, "root", "left"))
        links = joined.selectExpr("word", "coalesce(further, root) AS root")
        if joined.filter("further IS NOT NULL").isEmpty():
            return links


def _plan_searches(vocabulary: DataFrame, bucket_words: int) -> DataFrame:
    """Generate each word's searches and assign each search to the ``bucket`` containing all its candidates.

    A search targets words that are ``shorter`` by 0 or 1 and first differ from the query at a position in
    ``[low, high)``. Longer neighbours are covered by their own searches. A bucket is dropped if it has only
    one search, or no word of the target length.
    """
    queries = vocabulary.selectExpr("word", "n", "explode(array(0, 1)) AS shorter")
    pending = queries.selectExpr("*", "0 AS low", "length(word) - shorter AS high")
    planned = []
    bucket_key = "low, high, left(word, low), substr(word, high + shorter + 1)"
    while not planned or not pending.isEmpty():
        halves = (
            pending.selectExpr("*", "int((low + high) div 2) AS middle")
            .selectExpr(
                "word",
                "n",
                "shorter",
                "stack(2, low, middle, middle, high) AS (low, high)",
            )
            .filter("low < high")
            .selectExpr("*", f"xxhash64({bucket_key}) AS bucket")
        )
        sizes = halves.groupBy("bucket").agg(
            count("*").alias("size"), F.min("shorter").alias("least")
        )
        halves = stage(
            join_with_aggregate(
                halves, sizes.filter("size > 1 AND least = 0").drop("least"), "bucket"
            )
        )
        # With only one possible edit position, the alphabet size bounds the bucket size.
        needs_split = expr(f"size > {bucket_words} AND high - low > 1")
        pending = halves.filter(needs_split)
        planned.append(halves.filter(~needs_split).drop("size"))
    return reduce(DataFrame.union, planned)


def _search_buckets(searches: pa.RecordBatch) -> pa.RecordBatch:
    """Index the words in a batch of buckets, run their searches, and aggregate the matches per word."""
    encoded = pc.dictionary_encode(searches["word"])
    words = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    shorter, low, high = (
        searches[name].to_numpy() for name in ("shorter", "low", "high")
    )
    lengths = pc.utf8_length(words).to_numpy()
    symbols = (
        np.unique(decode_code_points(Texts.of(words).data), return_inverse=True)[1] + 1
    )
    text = np.insert(symbols, lengths_to_offsets(lengths), DELIMITER)
    index = BidirectionalIndex(text[:-1])

    starts = lengths_to_offsets(lengths + 1)[word_ids] + 1
    target_length = lengths[word_ids] - shorter
    middle = target_length // 2
    # Deleting the last character is an edit just past the end of the target word.
    edit_range = starts + np.stack([low, high + shorter * (high == target_length)])
    pairs = []
    for side, mask, pivot in (
        (RIGHT, low >= middle, middle),
        (LEFT, low < middle, middle + shorter - 1),
    ):
        rows = np.flatnonzero(mask)
        matches = _search_single_edit(
            index,
            text,
            (starts + pivot)[rows],
            edit_range[:, rows],
            shorter[rows],
            side,
        )
        for search_ids, match_ids in matches:
            query_ids = word_ids[rows[search_ids]]
            is_deletion = shorter[rows[search_ids]] == 1
            pairs += [
                np.stack([query_ids, match_ids]),
                np.stack([match_ids, query_ids])[:, is_deletion],
            ]

    counts = np.zeros(len(words), np.int64)
    counts[word_ids] = searches["n"].to_numpy()
    return _aggregate_matches(
        words, counts, *np.hstack([np.empty((2, 0), np.int64), *pairs])
    )


def _search_single_edit(
    index: BidirectionalIndex,
    text: np.ndarray,
    pivots: np.ndarray,
    edit_range: np.ndarray,
    shorter: np.ndarray,
    side: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Run one search scheme: one edit in the half from ``pivots`` towards ``side``, an exact match in the other.

    All searches advance in lockstep, one character at a time. Yields search indices and matching word indices.
    """
    step = _STEP_BY_SIDE[side]
    search_ids = np.arange(len(pivots))
    cursors = pivots
    exact = np.ones(len(pivots), bool)
    intervals = _match_exact_half(index, text, pivots - step, 1 - side)
    while len(search_ids):
        can_edit = (
            exact
            & (cursors >= edit_range[0, search_ids])
            & (cursors < edit_range[1, search_ids])
        )
        # Deleting any character in a run of repeats gives the same word, so only try the last one.
        ends_run = text[cursors] != text.take(cursors + 1, mode="clip")
        deletions = np.flatnonzero(can_edit & (shorter[search_ids] == 1) & ends_run)
        substitutions = np.flatnonzero(can_edit & (shorter[search_ids] == 0))
        branches, next_symbols = index.continuations(intervals[:, substitutions], side)
        differs = (next_symbols != text[cursors[substitutions[branches]]]) & (
            next_symbols != DELIMITER
        )

        parents = np.concatenate(
            [np.arange(len(search_ids)), deletions, substitutions[branches[differs]]]
        )
        symbols = np.concatenate(
            [text[cursors], text[cursors[deletions] + step], next_symbols[differs]]
        )
        cursors = (
            np.concatenate(
                [
                    cursors,
                    cursors[deletions] + step,
                    cursors[substitutions[branches[differs]]],
                ]
            )
            + step
        )
        exact = np.pad(exact, (0, len(parents) - len(exact)))
        search_ids = search_ids[parents]
        intervals = index.extend(intervals[:, parents], symbols, side)

        has_match = intervals[SIZE] > 0
        at_end = symbols == DELIMITER
        if (hits := has_match & at_end & ~exact).any():
            yield search_ids[hits], index.words(intervals[:, hits], side)
        active = has_match & ~at_end
        search_ids = search_ids[active]
        cursors = cursors[active]
        exact = exact[active]
        intervals = intervals[:, active]


def _match_exact_half(
    index: BidirectionalIndex, text: np.ndarray, cursors: np.ndarray, side: int
) -> np.ndarray:
    """Return the FM-index intervals matching the text from each cursor to the next delimiter on ``side``."""
    intervals = index.everything(len(cursors))
    active = np.arange(len(cursors))
    while len(active):
        intervals[:, active] = index.extend(intervals[:, active], text[cursors], side)
        in_word = text[cursors] != DELIMITER
        active = active[in_word]
        cursors = cursors[in_word] + _STEP_BY_SIDE[side]
    return intervals


def _aggregate_matches(
    words: pa.Array, counts: np.ndarray, word_ids: np.ndarray, match_ids: np.ndarray
) -> pa.RecordBatch:
    """Aggregate (word, match) index pairs into one row per word, with its match count and most frequent match."""
    sort_keys = [("n", "descending"), ("word", "ascending")]
    by_rank = pc.sort_indices(
        pa.record_batch({"n": counts, "word": words}), sort_keys
    ).to_numpy()
    best_ranks = np.full(len(words), len(words))
    np.minimum.at(best_ranks, word_ids, np.argsort(by_rank)[match_ids])
    unique_ids, n_near = np.unique(word_ids, return_counts=True)
    best = by_rank[best_ranks[unique_ids]]
    columns = {
        "word": words.take(unique_ids),
        "n_near": n_near,
        "best": words.take(best),
        "best_n": counts[best],
    }
    return pa.record_batch(columns)
