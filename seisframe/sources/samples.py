"""Common readers for signal inputs: CSV files, a ``.parquet`` table of file contents or samples, or a sample store.

With ``strict``, raw files are validated up front and the read fails on the first invalid file.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from seisframe.columns import AMPLITUDE, LABEL
from seisframe.operators.chunks import chunk_features, explode_chunks, chunk_waveforms
from seisframe.operators.segments import segment_features, segment_waveforms
from seisframe.sources.signal_csv import (
    check_signal_files,
    read_signal_blocks,
    signal_chunks,
)
from seisframe.sources.signal_scan import scan_signal_folder
from seisframe.sources.tables import read_with_small_splits
from seisframe.sources.text_blocks import is_parquet_table
from seisframe.storage import files
from seisframe.storage.sample_store import SampleStore


def read_samples(spark: SparkSession, path: str, *, strict: bool = False) -> DataFrame:
    """Read a signal as indexed samples."""
    df = _read_samples_or_chunks(spark, path, strict)
    return df if _has_sample_index(df) else explode_chunks(df)


def read_features(
    spark: SparkSession,
    path: str,
    size: int,
    extra: Mapping[str, Column] | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Read a signal and return per-segment features, matching the output of ``segment_features``."""
    if store := _find_sample_store(spark, path, size):
        return store.features(extra)
    df = _read_samples_or_chunks(spark, path, strict)
    return (
        segment_features(df, size, extra)
        if _has_sample_index(df)
        else chunk_features(df, size, extra)
    )


def read_waveforms(
    spark: SparkSession, path: str, size: int, *, strict: bool = False
) -> DataFrame:
    """Read a signal and return per-segment waveforms, matching the output of ``segment_waveforms``."""
    if store := _find_sample_store(spark, path, size):
        return store.waveforms()
    df = _read_samples_or_chunks(spark, path, strict)
    return (
        segment_waveforms(df, size)
        if _has_sample_index(df)
        else chunk_waveforms(df, size)
    )


def _read_samples_or_chunks(spark: SparkSession, path: str, strict: bool) -> DataFrame:
    """Parse whole files stored as table rows into chunks; read all other inputs as samples."""
    files.require_exists(spark, path, "signal input")
    if store := SampleStore.find(spark, path):
        return store.samples().drop("segment_id", "file_no")
    df = (
        read_with_small_splits(spark, lambda session: session.read.parquet(str(path)))
        if is_parquet_table(path)
        else None
    )
    if df is not None and _has_sample_index(df):
        return df.selectExpr(
            "bigint(run_id)", "bigint(sample_idx)", AMPLITUDE, f"double({LABEL})"
        )
    if strict:
        check_signal_files(read_signal_blocks(spark, path), strict=True)
    return (
        signal_chunks(read_signal_blocks(spark, path))
        if is_parquet_table(path)
        else scan_signal_folder(spark, path)
    )


def _has_sample_index(df: DataFrame) -> bool:
    return "sample_idx" in df.columns


def _find_sample_store(spark: SparkSession, path: str, size: int) -> SampleStore | None:
    store = SampleStore.find(spark, path)
    return store if store and store.segment_size == size else None
