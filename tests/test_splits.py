"""Test train/test splits, folds and running aggregates against sort-based reference implementations."""

import hashlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col

from seisframe.operators import splits
from seisframe.operators.ordering import with_running_max, with_running_total
from seisframe.session import create_local_df
from tests.helpers import collect_sorted


def reference_splits(n: int, n_test: int, n_folds: int, seed: int) -> list[tuple]:
    order = sorted(
        range(n), key=lambda key: hashlib.md5(f"{seed}:{key}".encode()).hexdigest()
    )
    train = [
        (key, fold, "train")
        for fold, keys in enumerate(np.array_split(order[n_test:], n_folds))
        for key in keys
    ]
    return sorted([(key, None, "test") for key in order[:n_test]] + train)


@pytest.mark.parametrize(
    ("n", "n_test"), [(0, 0), (1, 1), (2, 1), (5, 1), (6, 2), (15, 3), (20_001, 4_001)]
)
def test_split_and_folds_have_exact_sizes(spark, n, n_test):
    split_df = splits.split_with_folds(spark.range(n, numPartitions=1 + n % 7), ["id"])
    assert collect_sorted(split_df) == reference_splits(n, n_test, 5, 42)


def test_random_split_respects_seed_and_test_share(spark):
    split_df = splits.random_split(spark.range(100), ["id"], test_share=0.07, seed=9)
    assert collect_sorted(split_df) == [
        (key, split) for key, _, split in reference_splits(100, 7, 1, 9)
    ]


def test_finds_split_boundaries_over_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(splits, "_DIGITS_PER_PASS", 1)
    monkeypatch.setattr(splits, "_GROUPS_PER_PASS", 16)
    assert collect_sorted(
        splits.split_with_folds(spark.range(9_999), ["id"], folds=3)
    ) == reference_splits(9_999, 2_000, 3, 42)


def test_duplicate_keys_are_assigned_to_same_split(spark):
    split_df = splits.random_split(
        spark.range(10_000).selectExpr("id % 2 AS key"), ["key"]
    )
    assert split_df.distinct().count() == 2


def test_time_ordered_split_handles_runs_spanning_partitions(spark, many_partitions):
    run_lengths = {1: 1, 2: 1_000, 3: 100, 4: 15}
    rows = [(run, 3 * i) for run, length in run_lengths.items() for i in range(length)]
    split_df = splits.time_ordered_split(
        create_local_df(spark, rows, "run_id long, segment_id long"), 0.07
    )
    n_train = {1: 0, 2: 930, 3: 93, 4: 13}
    assert collect_sorted(split_df) == [
        (run, key, "train" if key // 3 < n_train[run] else "test") for run, key in rows
    ]


def test_running_aggregates_span_partitions_for_skewed_and_null_keys(
    spark, many_partitions
):
    values = np.random.default_rng(3).integers(-50, 50, 900).cumsum().tolist()
    groups = {None: values[:300], "hot": values[300:880], "rare": values[880:]}
    rows = [
        (key, position, value)
        for key, group in groups.items()
        for position, value in enumerate(group)
    ]
    df = create_local_df(spark, rows[::-1], "key string, place int, value long")
    totals = with_running_total(
        df, "before", col("value"), order=["place"], keys=["key"], grand_total="all"
    )
    result = with_running_max(
        totals, "peak", col("value"), order=["place"], keys=["key"]
    )
    assert collect_sorted(result) == [
        (
            key,
            position,
            value,
            prefix_sum,
            sum(group),
            max(group[:position], default=None),
        )
        for key, group in groups.items()
        for position, (value, prefix_sum) in enumerate(
            zip(group, accumulate(group, initial=0))
        )
    ]
