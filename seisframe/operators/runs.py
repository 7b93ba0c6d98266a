"""Validate, summarise and concatenate runs (whole recordings) without sending a full run to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, explode, expr, isnotnull, lit

from seisframe.columns import AMPLITUDE, LABEL
from seisframe.functions.numbers import finite_or_null
from seisframe.operators.ordering import with_running_total
from seisframe.operators.partitioning import broadcast_if_small
from seisframe.operators.segments import group_by_segment
from seisframe.storage.scratch import materialize

# Sample positions are tracked in a bitmap of 64-bit words and reindexed in blocks of 64 words.
_WORD, _WORDS_PER_BLOCK = 64, 64
# The bitmasks of a block with gaps take as much space as this many gap-free blocks.
_INCOMPLETE_BLOCK_WEIGHT = 24


def concat_runs(samples: DataFrame) -> DataFrame:
    """Concatenate all runs into run 0 in ``run_id`` order, dropping null amplitudes and reindexing without gaps.

    The samples are scanned twice and never sorted. The first scan builds a bitmap of existing positions, and
    only the per-block counts are sorted. The second computes each sample's new index from its block offset,
    using a popcount of the preceding bits if the block has gaps. Beyond a few billion samples the block table
    is no longer broadcast, and the samples are shuffled once, by block.
    """
    order = ["run_id", "block"]
    valid_df = samples.filter(isnotnull(AMPLITUDE)).selectExpr(
        "*",
        f"sample_idx div {_WORD * _WORDS_PER_BLOCK} AS block",
        "xxhash64(run_id, block) AS block_hash",
        f"int(sample_idx div {_WORD} % {_WORDS_PER_BLOCK}) AS word",
        f"shiftleft(1L, int(sample_idx % {_WORD})) AS mark",
    )
    word_masks = valid_df.groupBy(*order, "word").agg(
        bit_or("mark").alias("mask"),
        F.min("sample_idx").alias("lowest"),
        F.max("sample_idx").alias("highest"),
    )
    blocks = materialize(_aggregate_block_bitmaps(word_masks))
    # Spark looks up one long several times faster than two, so use the hash as the join key unless it collides.
    n_blocks, n_hashes, n_incomplete = blocks.selectExpr(
        "count(*)", "count(DISTINCT block_hash)", "count(masks)"
    ).first()
    join_key = ["block_hash"] if n_hashes == n_blocks else order
    offsets = with_running_total(blocks, "start", col("n"), order=order)
    offsets = materialize(
        offsets.select(*join_key, "start", "lowest", "masks", "marks_before")
    )

    rank = f"marks_before[word] + bit_count(masks[word] & ~shiftleft(-1L, int(sample_idx % {_WORD})))"
    return valid_df.join(
        broadcast_if_small(offsets, n_blocks + _INCOMPLETE_BLOCK_WEIGHT * n_incomplete),
        join_key,
    ).selectExpr(
        "0L AS run_id",
        f"start + if(masks IS NULL, sample_idx - lowest, {rank}) AS sample_idx",
        AMPLITUDE,
        LABEL,
    )


def _aggregate_block_bitmaps(word_masks: DataFrame) -> DataFrame:
    """Return each block's sample count and lowest index, plus per-word bitmasks and prefix popcounts if it has gaps."""
    blocks = word_masks.groupBy("run_id", "block").agg(
        expr("sum(bit_count(mask)) AS n"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
        expr("map_from_entries(collect_list((word, mask))) AS by_word"),
    )
    masks = f"transform(sequence(0, {_WORDS_PER_BLOCK - 1}), i -> coalesce(try_element_at(by_word, i), 0))"
    prefix_sums = "transform(masks, (own, i) -> aggregate(slice(masks, 1, i), 0, (sum, mask) -> sum + bit_count(mask)))"
    return blocks.withColumn(
        "masks", expr(f"CASE WHEN highest - lowest + 1 > n THEN {masks} END")
    ).selectExpr(
        "* EXCEPT (by_word, highest)",
        "xxhash64(run_id, block) AS block_hash",
        f"{prefix_sums} AS marks_before",
    )


def check_runs(samples: DataFrame, size: int) -> DataFrame:
    """Count each run's missing positions, missing values, full segments and rows outside any full segment."""
    segments = group_by_segment(samples, size).agg(
        count("*").alias("n_present"),
        count(AMPLITUDE).alias("n_amplitudes"),
        count(finite_or_null(col(LABEL))).alias("n_labels"),
        F.max("sample_idx").alias("last_idx"),
    )
    return segments.groupBy("run_id").agg(
        expr("sum(n_present) AS n_rows"),
        expr("max(last_idx) - sum(n_present) + 1 AS n_missing_positions"),
        expr("sum(n_present - n_amplitudes) AS n_null_amplitudes"),
        expr("sum(n_present - n_labels) AS n_missing_labels"),
        expr(f"count_if(n_amplitudes = {size}) AS n_full_segments"),
        expr(f"sum(if(n_amplitudes = {size}, 0, n_present)) AS n_unused_rows"),
        expr(f"any(n_amplitudes = {size}) AS is_usable"),
    )


def run_percentiles(samples: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Compute exact nearest-rank amplitude percentiles for each run.

    A run of any length has at most 65,536 distinct amplitudes, so counting them is cheaper than a
    quantile sketch and has no approximation error.
    """
    run_window = Window.partitionBy("run_id")
    counts = samples.filter(isnotnull(AMPLITUDE)).groupBy("run_id", AMPLITUDE).count()
    return (
        counts.withColumns(
            {
                "up_to": F.sum("count").over(run_window.orderBy(AMPLITUDE)),
                "n": F.sum("count").over(run_window),
            }
        )
        .withColumn("percent", explode(lit(list(percents))))
        .filter(
            "greatest(1, (n * percent + 99) div 100) BETWEEN up_to - count + 1 AND up_to"
        )
        .select(
            "run_id", "percent", "n", col(AMPLITUDE).cast("double").alias("estimate")
        )
    )
