"""Helpers for grouped data: stage aggregates, join them back, and align Arrow batches to group boundaries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seisframe.storage.scratch import stage


def stage_aggregate(agg_df: DataFrame) -> DataFrame:
    """Stage an aggregate as one file per core, avoiding a small file per shuffle partition."""
    return stage(agg_df.coalesce(agg_df.sparkSession.sparkContext.defaultParallelism))


def join_with_aggregate(
    df: DataFrame, agg_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with an aggregate on its grouping key, tolerating key skew.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which an
    aggregate does not. Staging the aggregate first satisfies that condition.
    """
    return df.join(stage_aggregate(agg_df), join_key, how)


def align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], group_key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a numeric key so that no group spans two batches."""
    buffered = []
    for batch in batches:
        keys = batch[group_key].to_numpy()
        if last_group_start := int(np.searchsorted(keys, keys[-1])):
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)
