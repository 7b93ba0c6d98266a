"""Running aggregates over ordered rows that tolerate key skew.

A plain window sends all rows of a key to one task. Here the rows are first range-partitioned into
roughly equal sizes. Windows run within each range, and a key that spans several ranges gets the
aggregate of its preceding ranges from a broadcast table with at most two rows per range.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from seisframe.storage.scratch import materialize


def with_running_total(
    df: DataFrame,
    name: str,
    value: Column,
    *,
    order: Sequence[str],
    keys: Sequence[str] = (),
    grand_total: str | None = None,
) -> DataFrame:
    """Add column ``name`` with the sum of ``value`` over the key's preceding rows, or 0 for its first row.

    ``order`` must be unique within a key. If set, ``grand_total`` names an additional column with
    the sum over all of the key's rows.
    """
    partials = _aggregate_in_ranges(df, value, F.sum, order, keys)
    total_cols = [
        expr("coalesce(_earlier_ranges, 0) + coalesce(_earlier_rows, 0)").alias(name)
    ]
    if grand_total:
        total_cols.append(coalesce("_all_ranges", "_own_range").alias(grand_total))
    return partials.select(*df.columns, *total_cols)


def with_running_max(
    df: DataFrame,
    name: str,
    value: Column,
    *,
    order: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name`` with the maximum ``value`` over the key's preceding rows, or null for its first row."""
    partials = _aggregate_in_ranges(df, value, F.max, order, keys)
    return partials.select(
        *df.columns, greatest("_earlier_ranges", "_earlier_rows").alias(name)
    )


def rank_top_n(
    df: DataFrame, name: str, order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows in ascending ``order``, with a 1-based rank in column ``name``."""
    entry = struct(struct(*order).alias("order"), struct(*df.columns).alias("row"))
    top_rows = (
        df.orderBy(*order)
        .limit(limit)
        .agg(sort_array(collect_list(entry))["row"].alias("rows"))
    )
    return top_rows.select(posexplode("rows")).select(
        (col("pos") + 1).alias(name), "col.*"
    )


def with_period(df: DataFrame, name: str, order: Column, periods: int) -> DataFrame:
    """Add ``name``: which of about equally full, consecutive ranges of a whole-number ``order`` a row is in.

    Ranges count from 0, and rows with equal order share one.
    """
    probs = [i / periods for i in range(1, periods)]
    edges = df.agg(percentile_approx(order, probs, 100)).first()[0] if probs else None
    return df.withColumn(
        name, sum(((order > edge).cast("int") for edge in edges or []), lit(0))
    )


def _aggregate_in_ranges(
    df: DataFrame,
    value: Column,
    agg_func: Callable[[str], Column],
    order: Sequence[str],
    keys: Sequence[str],
) -> DataFrame:
    # Range boundaries are sampled, so materialize the partition assignment to keep both branches consistent.
    # Packing the keys in a struct makes the join null-safe and yields a constant when there are no keys.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumns(
            {
                "_key": struct(lit(0), *keys),
                "_range": spark_partition_id(),
                "_value": value,
            }
        )
    )
    preceding = (Window.unboundedPreceding, -1)
    unbounded = (Window.unboundedPreceding, Window.unboundedFollowing)
    range_window = Window.partitionBy("_key", "_range").orderBy(*order)
    by_range = partitioned.withColumns(
        {
            "_earlier_rows": agg_func("_value").over(
                range_window.rowsBetween(*preceding)
            ),
            "_own_range": agg_func("_value").over(range_window.rowsBetween(*unbounded)),
        }
    )
    if partitioned.rdd.getNumPartitions() <= 1:
        return by_range.selectExpr(
            "*", "NULL AS _earlier_ranges", "NULL AS _all_ranges"
        )

    key_window = Window.partitionBy("_key")
    cross_range_aggs = (
        partitioned.groupBy("_key", "_range")
        .agg(agg_func("_value").alias("_value"))
        .select(
            "_key",
            "_range",
            agg_func("_value")
            .over(key_window.orderBy("_range").rowsBetween(*preceding))
            .alias("_earlier_ranges"),
            agg_func("_value").over(key_window).alias("_all_ranges"),
            count("*").over(key_window).alias("_n_ranges"),
        )
        .filter("_n_ranges > 1")
    )
    return by_range.join(broadcast(cross_range_aggs), ["_key", "_range"], "left")
