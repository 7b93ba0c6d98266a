"""Choose partition counts and join strategies based on measured data sizes."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

MAX_BROADCAST_BYTES = 64 << 20
_TARGET_FIT_TASKS = 64
_TARGET_SCAN_TASKS = 16


def broadcast_if_small(
    lookup: DataFrame, n_rows: int, value_bytes: int = 8
) -> DataFrame:
    """Add a broadcast hint if the estimated size fits ``MAX_BROADCAST_BYTES``; no value may exceed ``value_bytes``.

    Larger tables get a sort-merge join hint, so adaptive query execution can split skewed keys across tasks.
    """
    row_bytes = 8 + value_bytes * len(lookup.columns)
    return (
        broadcast(lookup)
        if n_rows * row_bytes <= MAX_BROADCAST_BYTES
        else lookup.hint("merge")
    )


def spread(df: DataFrame, key: Sequence[str], source: DataFrame) -> DataFrame:
    """Repartition compute-heavy rows if the ``source`` scan has too few partitions to use all cores or balance load."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if source.isStreaming or source.rdd.getNumPartitions() >= max(
        cores, _TARGET_SCAN_TASKS
    ):
        return df
    return df.repartition(cores, *key)


def repartition_for_training(
    df: DataFrame, key: Sequence[str], n_rows: int, rows_per_task: tuple[int, int]
) -> DataFrame:
    """Repartition and sort training data based only on row count and key, since Spark ML samples per partition.

    This makes a fit independent of storage order and cluster size. Each task adds overhead on every pass, so
    once the target task count is reached, partitions grow from the minimum to the maximum ``rows_per_task``.
    """
    max_tasks, min_tasks = (math.ceil(n_rows / size) for size in rows_per_task)
    n_partitions = max(1, min(max_tasks, _TARGET_FIT_TASKS), min_tasks)
    return df.repartition(n_partitions, *key).sortWithinPartitions(*key)
