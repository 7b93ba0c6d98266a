"""Exact-size train/test splits and cross-validation folds, reproducible on any cluster.

The pseudo-random row order is defined by the MD5 hex digest of ``'<seed>:<key>'``. No global sort is
needed: digests are uniformly distributed, so a few passes of prefix counts locate the boundary at each
target rank, and assigning a row then takes one comparison. The input is scanned several times but never
shuffled; callers should materialize it first if it is expensive to compute.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat_ws, expr, lit, md5, substring, when

from seisframe.functions.numbers import ceil_fraction
from seisframe.operators.ordering import with_running_total

_DIGEST_LENGTH = 32
_DIGITS_PER_PASS = 3
_GROUPS_PER_PASS = 16**_DIGITS_PER_PASS
_DIGEST_UPPER_BOUND = "g"


def random_split(
    df: DataFrame, key: Sequence[str], test_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add ``split``: 'test' for the first ``ceil(n * test_share)`` rows in hash order, else 'train'."""
    digest = _shuffle_digest(key, seed)
    (train_start,) = _find_split_boundaries(
        df, digest, lambda n: [_test_size(n, test_share)]
    )
    return df.withColumn("split", when(digest < train_start, "test").otherwise("train"))


def split_with_folds(
    df: DataFrame,
    key: Sequence[str],
    folds: int = 5,
    test_share: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Add ``split`` as in ``random_split``, and a ``fold`` that is zero-based for training rows and null for test rows.

    Folds are contiguous in hash order. If the rows do not divide evenly, the first folds get one extra row each.
    """

    def get_split_sizes(n: int) -> list[int]:
        n_test = _test_size(n, test_share)
        fold_size, remainder = divmod(n - n_test, folds)
        return [n_test, *(fold_size + (fold < remainder) for fold in range(folds - 1))]

    digest = _shuffle_digest(key, seed)
    train_start, *fold_boundaries = _find_split_boundaries(df, digest, get_split_sizes)
    fold = when(
        digest >= train_start,
        sum((digest >= boundary).cast("int") for boundary in fold_boundaries),
    )
    return df.withColumns(
        {"fold": fold, "split": when(digest < train_start, "test").otherwise("train")}
    )


def time_ordered_split(segments: DataFrame, test_share: float = 0.2) -> DataFrame:
    """Add ``split``: 'test' for the last ``ceil(m * test_share)`` of each run's m segments, else 'train'."""
    ranked = with_running_total(
        segments,
        "_earlier",
        lit(1),
        order=["segment_id"],
        keys=["run_id"],
        grand_total="_in_run",
    )
    is_test = expr("_in_run - _earlier") <= ceil_fraction(col("_in_run"), test_share)
    return ranked.select(
        *segments.columns, when(is_test, "test").otherwise("train").alias("split")
    )


def training(df: DataFrame) -> DataFrame:
    """Return the rows in the training set."""
    return df.filter("split = 'train'")


def held_out(df: DataFrame) -> DataFrame:
    """Return the rows in the test set."""
    return df.filter("split = 'test'")


def split_summary(
    df: DataFrame, targets: Sequence[str], count_column: str = "n_rows"
) -> DataFrame:
    """Return the row count, minimum, maximum and mean for each split and target."""
    return (
        df.unpivot("split", list(targets), "target", "value")
        .groupBy("split", "target")
        .agg(
            F.count("*").alias(count_column),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
        )
    )


def _shuffle_digest(key: Sequence[str], seed: int) -> Column:
    return md5(concat_ws(":", lit(str(seed)), *key))


class _PrefixSearch(NamedTuple):
    """Search state: the target digest has zero-based ``rank`` among the ``size`` digests starting with ``prefix``."""

    prefix: str
    rank: int
    size: int


def _test_size(n: int, test_share: float) -> int:
    return math.ceil(n * Fraction(str(test_share)))


def _find_split_boundaries(
    df: DataFrame, digest: Column, get_split_sizes: Callable[[int], list[int]]
) -> list[str]:
    """Find the digest prefixes that separate the splits; ``get_split_sizes(n)`` returns all sizes but the last."""
    digests = df.select(digest.alias("digest"))
    prefix_length = _DIGITS_PER_PASS
    counts = _count_prefixes(digests, prefix_length)
    n = sum(count for _, count in counts)
    searches = [
        _narrow_search(_PrefixSearch("", rank, n), counts)
        for rank in accumulate(get_split_sizes(n))
    ]

    # A search ends at rank 0: no digest with its prefix precedes the target, so the prefix is the boundary.
    while (
        pending := [search for search in searches if search.rank]
    ) and prefix_length < _DIGEST_LENGTH:
        candidates = digests.filter(
            substring("digest", 1, prefix_length).isin([s.prefix for s in pending])
        )
        fits_in_one_pass = max(search.size for search in pending) <= _GROUPS_PER_PASS
        prefix_length = (
            _DIGEST_LENGTH if fits_in_one_pass else prefix_length + _DIGITS_PER_PASS
        )
        counts = _count_prefixes(candidates, prefix_length)
        searches = [
            _narrow_search(search, counts) if search.rank else search
            for search in searches
        ]

    return [search.prefix for search in searches]


def _count_prefixes(digests: DataFrame, prefix_length: int) -> list[tuple[str, int]]:
    return sorted(
        map(
            tuple,
            digests.groupBy(substring("digest", 1, prefix_length)).count().collect(),
        )
    )


def _narrow_search(
    search: _PrefixSearch, counts: list[tuple[str, int]]
) -> _PrefixSearch:
    rank = search.rank
    for prefix, count in counts:
        if prefix.startswith(search.prefix):
            if rank < count:
                return _PrefixSearch(prefix, rank, count)
            rank -= count
    return _PrefixSearch(_DIGEST_UPPER_BOUND, 0, 0)
