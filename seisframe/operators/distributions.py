"""Summary statistics, histograms and densities of numeric columns, keyed by ``column_name``.

Values must be finite or null; nulls are ignored. Most operators scan their input twice: once
for a single row of column statistics, then for the result. Broadcast tables have one row per
column, bin or grid point.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    isnotnull,
    least,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from seisframe.functions.numbers import bin_index, interpolate
from seisframe.operators.ordering import with_running_total
from seisframe.session import create_local_df

HISTOGRAM_BINS = 40
DENSITY_POINTS = 200
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

_SKETCH_ACCURACY = 10_000
_BRACKET_MARGIN = 5 / _SKETCH_ACCURACY

# Beyond 39 bandwidths a Gaussian kernel underflows to 0 in double precision.
_EXACT_KERNEL_CUTOFF = 39.0
_NEGLIGIBLE_DENSITY = 1e-100
# Binning values at 1/40 bandwidth changes a kernel by under 0.7% out to 9 bandwidths. All
# kernels further away add up to less than 0.3% of a single value's peak, for up to 10^15 values.
_BINS_PER_BANDWIDTH = 40
_APPROXIMATE_KERNEL_CUTOFF = 9.0


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact, linearly interpolated quartiles.

    A quantile sketch first brackets each quartile. Values between the brackets are then collapsed,
    which preserves the order statistics inside them, so only 0.3% of the values need sorting.
    """
    probs = [
        prob + sign * _BRACKET_MARGIN for prob in QUARTILES.values() for sign in (-1, 1)
    ]
    profiles = _profile_columns(
        df,
        columns,
        f"percentile_approx({{0}}, array{tuple(probs)}, {_SKETCH_ACCURACY}) AS ends",
    )
    merged = {
        name: _merge_between_brackets(name, profile)
        for name, profile in profiles.items()
    }
    counts = (
        _unpivot_values(df, merged, "value").groupBy("column_name", "value").count()
    )
    ranked = with_running_total(
        counts,
        "below",
        col("count"),
        order=["value"],
        keys=["column_name"],
        grand_total="total",
    )

    def quantile(prob: float) -> Column:
        lower, upper = (
            expr(f"max(value) FILTER (WHERE below <= {func}((total - 1) * {prob}D))")
            for func in ("floor", "ceil")
        )
        return interpolate(expr(f"(max(total) - 1) * {prob}D"), lower, upper)

    quartiles = ranked.groupBy("column_name").agg(
        *[quantile(prob).alias(q) for q, prob in QUARTILES.items()]
    )
    stats = create_local_df(
        df.sparkSession,
        [(name, p.n, p.mean, p.std, p.min, p.max) for name, p in profiles.items()],
        "column_name string, n long, mean double, std double, min double, max double",
    )
    return stats.join(broadcast(quartiles), "column_name", "left").select(
        "column_name", "n", "mean", "std", "min", *QUARTILES, "max"
    )


def approximate_percentiles(
    df: DataFrame, columns: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Estimate percentiles in one pass, with a relative rank error of at most 1/10,000."""
    probs = [percent / 100 for percent in percents]
    sketches = {
        name: struct(
            count(name).alias("n"),
            percentile_approx(name, probs, _SKETCH_ACCURACY).alias("estimates"),
        )
        for name in columns
    }
    wide_df = df.agg(*[sketch.alias(name) for name, sketch in sketches.items()])
    return (
        wide_df.unpivot([], list(columns), "column_name", "sketch")
        .select(
            "column_name",
            "sketch.n",
            posexplode("sketch.estimates").alias("place", "estimate"),
        )
        .select(
            "column_name",
            lit(list(percents))[col("place")].alias("percent"),
            "n",
            "estimate",
        )
    )


def equal_width_edges(low: float, high: float, bins: int) -> list[float]:
    """Return the ``bins + 1`` edges of equal-width bins from ``low`` to ``high``."""
    width = (high - low) / bins
    return [*(low + i * width for i in range(bins)), high]


def histogram(
    df: DataFrame, columns: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count values in equal-width bins ``[lo, hi)`` over each column's range, empty bins included.

    The last bin includes the maximum. A constant column gets a range of width 1 around its value.
    """
    edges = {}
    for name, profile in _profile_columns(df, columns).items():
        if profile.n:
            pad = 0.5 if profile.min == profile.max else 0.0
            edges[name] = equal_width_edges(profile.min - pad, profile.max + pad, bins)
    bins_df = create_local_df(
        df.sparkSession,
        [
            (name, i, col_edges[i], col_edges[i + 1])
            for name, col_edges in edges.items()
            for i in range(bins)
        ],
        "column_name string, bin int, lo double, hi double",
    )
    binned = _unpivot_values(
        df,
        {
            name: when(isnotnull(name), bin_index(name, edges.get(name, [])[1:-1]))
            for name in columns
        },
        "bin",
    )
    counts = binned.groupBy("column_name", "bin").agg(count("*").alias("n"))
    return bins_df.join(broadcast(counts), ["column_name", "bin"], "left").fillna(
        0, "n"
    )


class _DensityGrid(NamedTuple):
    """Evaluation range and kernel parameters for a column's density estimate."""

    low: float
    span: float
    bandwidth: float
    n: int


def kernel_density(
    df: DataFrame,
    columns: Sequence[str],
    *,
    exact: bool = True,
    points: int = DENSITY_POINTS,
) -> DataFrame:
    """Evaluate a Gaussian KDE with Scott's bandwidth at evenly spaced points over each column's range.

    ``scaled_count`` is the density scaled to the default histogram. Rows are first counted by value,
    and each value is exploded only to the grid points within its kernel cutoff. With ``exact=False``,
    nearby values are also binned, and the error stays below 1% of the peak density. Constant columns
    produce no rows.
    """
    grids = {
        name: _DensityGrid(p.min, p.max - p.min, p.std * p.n**-0.2, p.n)
        for name, p in _profile_columns(df, columns).items()
        if p.min != p.max
    }
    parameters = create_local_df(
        df.sparkSession,
        [(name, *grid) for name, grid in grids.items()],
        "column_name string, low double, span double, bandwidth double, n long",
    )
    values = _unpivot_values(
        df, {name: col(name).cast("double") for name in columns}, "value"
    )
    if exact:
        cutoff = _EXACT_KERNEL_CUTOFF
        counts = values.groupBy("column_name", "value").count()
    else:
        cutoff = _APPROXIMATE_KERNEL_CUTOFF
        bin_id = expr(f"floor((value - low) / bandwidth * {_BINS_PER_BANDWIDTH})")
        joined = values.join(broadcast(parameters), "column_name")
        counts = joined.groupBy("column_name", bin_id).agg(
            avg("value").alias("value"), count("*").alias("count")
        )

    max_idx = points - 1
    x = f"low + point_no * span / {max_idx}"
    first_point = f"int(greatest(0, floor((value - {cutoff} * bandwidth - low) / span * {max_idx})))"
    last_point = f"int(least({max_idx}, ceil((value + {cutoff} * bandwidth - low) / span * {max_idx})))"
    kernel_sums = (
        counts.join(broadcast(parameters), "column_name")
        .selectExpr("*", f"explode(sequence({first_point}, {last_point})) AS point_no")
        .selectExpr("*", f"({x} - value) / bandwidth AS z")
        .groupBy("column_name", "point_no")
        .agg(expr("sum(count * exp(-z * z / 2)) AS mass"))
    )
    return (
        parameters.selectExpr("*", f"explode(sequence(0, {max_idx})) AS point_no")
        .join(broadcast(kernel_sums), ["column_name", "point_no"], "left")
        .withColumn("density", expr("mass / n / bandwidth") / math.sqrt(2 * math.pi))
        .withColumn(
            "density", expr(f"if(density >= {_NEGLIGIBLE_DENSITY}, density, 0D)")
        )
        .selectExpr(
            "column_name",
            "point_no",
            f"{x} AS x",
            "density",
            f"density * n * span / {HISTOGRAM_BINS} AS scaled_count",
        )
    )


def correlations(
    df: DataFrame, features: Sequence[str], target: str, count_name: str = "n_rows"
) -> DataFrame:
    """Compute the Pearson correlation of each feature with the target, or null if either is constant."""

    def correlation(feature: str) -> Column:
        pearson = f"try_divide(covar_pop(`{feature}`, `{target}`), stddev_pop(`{feature}`) * stddev_pop(`{target}`))"
        has_variance = (
            f"min(`{feature}`) < max(`{feature}`) AND min(`{target}`) < max(`{target}`)"
        )
        return expr(
            f"CASE WHEN {has_variance} THEN greatest(-1D, least(1D, {pearson})) END"
        ).alias(feature)

    wide_df = df.agg(count("*").alias(count_name), *map(correlation, features))
    return wide_df.unpivot(count_name, list(features), "feature", "correlation").select(
        "feature", count_name, "correlation"
    )


def _profile_columns(
    df: DataFrame, columns: Sequence[str], *extra_aggs: str
) -> dict[str, Row]:
    """Collect statistics for all columns in one pass; ``{0}`` in ``extra_aggs`` is the column placeholder."""
    base_aggs = (
        "count({0}) AS n",
        "avg({0}) AS mean",
        "stddev_samp({0}) AS std",
        "min({0}) AS min",
        "max({0}) AS max",
    )
    template = f"struct({', '.join((*base_aggs, *extra_aggs))})"
    return dict(
        zip(
            columns,
            df.selectExpr(
                *[template.format(f"double(`{name}`)") for name in columns]
            ).first(),
        )
    )


def _unpivot_values(
    df: DataFrame, values: Mapping[str, Column], value_name: str
) -> DataFrame:
    wide_df = df.select(*[value.alias(name) for name, value in values.items()])
    return wide_df.unpivot([], list(values), "column_name", value_name).filter(
        isnotnull(value_name)
    )


def _merge_between_brackets(name: str, profile: Row) -> Column:
    """Keep values inside a bracket; round others down to the previous bracket's upper bound or the column minimum."""
    value = col(name).cast("double")
    if profile.n < _SKETCH_ACCURACY:
        return value
    merged = when(value.isNotNull(), profile.min)
    for low, high in zip(profile.ends[::2], profile.ends[1::2]):
        merged = when(value >= low, least(value, lit(high))).otherwise(merged)
    return merged
