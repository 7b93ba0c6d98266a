"""Streaming jobs over signal chunks. All of them handle duplicate and out-of-order chunks."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnull

from seisframe.columns import LABEL, SEGMENT_FEATURES, SEGMENT_KEY
from seisframe.config import Settings
from seisframe.errors import InvalidSettingsError
from seisframe.models.boosting import boosting_prediction
from seisframe.models.network import Network
from seisframe.models.trees import Trees
from seisframe.operators.chunks import explode_chunks, is_aligned, misaligned_chunks
from seisframe.operators.metrics import error_metrics
from seisframe.operators.segments import filter_labelled
from seisframe.operators.statistics import standard_features
from seisframe.storage import files
from seisframe.storage.batches import KeyedTable
from seisframe.streaming.feeds import get_chunk_arrivals, deduplicate_chunks
from seisframe.streaming.live_job import (
    LiveJob,
    append_to_table,
    pin_segment_size,
    write_micro_batches,
    create_compacted_table,
    upsert_into_table,
)
from seisframe.streaming.losses import REASON_TIMED_OUT
from seisframe.streaming.segmenter import (
    filter_full_segments,
    compute_segment_features,
    get_piece_arrivals,
    track_segment_progress,
)


def live_features(chunks: DataFrame, output_dir: str, settings: Settings) -> LiveJob:
    """Append each segment's statistics and label to ``features`` as soon as it is full."""
    return _append_full_segments(
        chunks,
        _compute_features(chunks, settings),
        [*SEGMENT_FEATURES, LABEL],
        output_dir,
        "features",
        settings,
    )


def live_open_segments(
    chunks: DataFrame, output_dir: str, settings: Settings
) -> LiveJob:
    """Maintain ``open_segments``, a table of incomplete segments and the first missing sample index of each."""
    spark = chunks.sparkSession
    progress = track_segment_progress(chunks, settings)
    pin_segment_size(spark, output_dir, settings.segment_size)
    table = KeyedTable(
        spark,
        files.join(output_dir, "open_segments"),
        progress.drop(REASON_TIMED_OUT).schema,
        SEGMENT_KEY,
    )
    write_batch = partial(table.upsert, delete_if=isnull("first_missing_idx"))
    arrivals = get_piece_arrivals(chunks, settings)
    return write_micro_batches(
        progress,
        output_dir,
        "open_segments",
        write_batch,
        table.read,
        settings,
        arrivals,
    )


def live_boosting_scores(
    chunks: DataFrame, output_dir: str, settings: Settings, model: Trees
) -> LiveJob:
    """Append a boosted model's prediction to ``boosting_scores`` whenever a segment becomes full."""
    columns = [
        boosting_prediction(model).alias("predicted"),
        col("last_received_at").alias("ready_at"),
    ]
    return _append_full_segments(
        chunks,
        _compute_features(chunks, settings),
        columns,
        output_dir,
        "boosting_scores",
        settings,
    )


def live_network_scores(
    chunks: DataFrame, output_dir: str, settings: Settings, model: Network
) -> LiveJob:
    """Append a network's prediction to ``network_scores`` whenever a segment becomes full."""
    scores = compute_segment_features(
        chunks, settings, lambda wave: model.predict(wave[None]), ["predicted"]
    )
    return _append_full_segments(
        chunks, scores, ["predicted"], output_dir, "network_scores", settings
    )


def live_error_monitor(
    chunks: DataFrame, output_dir: str, settings: Settings, model: Trees
) -> LiveJob:
    """Upsert a boosted model's per-run MAE, RMSE and R2 into ``run_errors``.

    A ``horizon`` is rejected: Spark does not support aggregation after a custom stateful operator with a watermark.
    """
    if settings.horizon:
        raise InvalidSettingsError(
            "The error monitor cannot forget old state; run it without a horizon"
        )
    pin_segment_size(chunks.sparkSession, output_dir, settings.segment_size)
    run_errors = (
        filter_labelled(filter_full_segments(_compute_features(chunks, settings)))
        .withColumn("predicted", boosting_prediction(model))
        .groupBy("run_id")
        .agg(count("*").alias("n_segments"), *error_metrics(LABEL, "predicted"))
    )
    return upsert_into_table(run_errors, output_dir, "run_errors", ["run_id"])


def live_archive(chunks: DataFrame, output_dir: str, settings: Settings) -> LiveJob:
    """Deduplicate chunks, then append their samples to ``samples`` and misaligned chunks to ``quarantined_chunks``."""
    samples_table = create_compacted_table(
        explode_chunks(chunks), output_dir, "samples", settings
    )
    quarantine_table = create_compacted_table(
        misaligned_chunks(chunks), output_dir, "quarantined_chunks", settings
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            samples_table.write(explode_chunks(batch_df.filter(is_aligned())), batch_id)
            quarantine_table.write(misaligned_chunks(batch_df), batch_id)
        finally:
            batch_df.unpersist()

    deduplicated = deduplicate_chunks(chunks, settings.horizon)
    arrivals = get_chunk_arrivals(chunks) if settings.horizon else None
    return write_micro_batches(
        deduplicated,
        output_dir,
        "samples",
        write_batch,
        samples_table.read,
        settings,
        arrivals,
    )


def _append_full_segments(
    chunks: DataFrame,
    segments: DataFrame,
    columns: list[Column | str],
    output_dir: str,
    table_name: str,
    settings: Settings,
) -> LiveJob:
    """Append the key and ``columns`` of each full segment. With a horizon, use a sink that also records dropped data."""

    def select_output(df: DataFrame) -> DataFrame:
        return filter_full_segments(df).select(*SEGMENT_KEY, *columns)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(select_output(batch_df), batch_id)

    pin_segment_size(chunks.sparkSession, output_dir, settings.segment_size)
    if not settings.horizon:
        return append_to_table(select_output(segments), output_dir, table_name)
    table = create_compacted_table(
        select_output(segments), output_dir, table_name, settings
    )
    return write_micro_batches(
        segments,
        output_dir,
        table_name,
        write_batch,
        table.read,
        settings,
        get_piece_arrivals(chunks, settings),
    )


def _compute_features(chunks: DataFrame, settings: Settings) -> DataFrame:
    return compute_segment_features(
        chunks, settings, standard_features, SEGMENT_FEATURES
    )
