"""Split indexed samples into fixed-size segments and compute their statistics or waveforms.

Samples have ``run_id``, ``sample_idx``, ``acoustic_data`` and ``time_to_failure``. Rows may be in
any order, but ``sample_idx`` must be unique within a run. A segment consists of the samples of one
run with the same ``sample_idx div size``. It is complete if every position has an amplitude;
incomplete segments are dropped without shifting later ones. Its label is the ``time_to_failure``
at its last position, or null if that value is not finite.

Samples are grouped by segment rather than by run, so long runs do not cause skew. Map-side partial
aggregation keeps the shuffle small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    element_at,
    expr,
    floor,
    isnotnull,
    lit,
    percentile,
    posexplode,
    sort_array,
    stddev_pop,
    struct,
)
from pyspark.sql.types import IntegralType

from seisframe.columns import AMPLITUDE, LABEL, SEGMENT_FEATURES, SEGMENT_KEY
from seisframe.config import SEGMENT_SIZE
from seisframe.functions.numbers import (
    finite_or_null,
    interpolate,
    is_finite,
    population_std,
)

QUANTILES = {"median": 0.5, "p01": 0.01, "p99": 0.99}

_SAMPLES_PER_WORD = 4
_WORDS_PER_STRIP = 8
_STRIP = _SAMPLES_PER_WORD * _WORDS_PER_STRIP


def segment_features(
    samples: DataFrame,
    size: int = SEGMENT_SIZE,
    extra: Mapping[str, Column] | None = None,
    within: Sequence[Column | str] = (),
) -> DataFrame:
    """Return one row per complete segment with seven exact statistics, the ``extra`` aggregates and the label.

    Amplitudes may be of any numeric type and are not truncated. ``extra`` and ``within`` behave like
    ``aggregates`` and ``within`` in ``aggregate_segments``::

        segment_features(samples, 150_000, extra={"kurtosis": F.kurtosis("acoustic_data")})
    """
    if extra or samples.isStreaming or not _has_integer_amplitudes(samples):
        _check_name_collisions(extra or {}, SEGMENT_FEATURES)
        return aggregate_segments(
            samples, size, {**_feature_aggregates(), **(extra or {})}, within
        )
    counts = group_by_segment(
        samples.filter(isnotnull(AMPLITUDE)), size, [*within, AMPLITUDE]
    )
    counts = counts.agg(count("*").alias("n"), last_label(size).alias("label"))
    return _features_from_value_counts(
        counts.withColumn("segment_size", lit(size)), within
    ).drop("segment_size")


def aggregate_segments(
    samples: DataFrame,
    size: int,
    aggregates: Mapping[str, Column],
    within: Sequence[Column | str] = (),
) -> DataFrame:
    """Return one row per complete segment with a column for each aggregate and the label.

    Aggregates may reference any input column. The amplitude is cast to double so that its powers do not
    overflow, and non-finite amplitudes are treated as missing. Spark partially aggregates on the map side,
    without assembling waveforms.

    ``within`` lists additional grouping columns that are constant in each segment. If the samples are
    already partitioned by these and ``run_id``, no shuffle is needed.
    """
    _check_name_collisions(aggregates, (*SEGMENT_KEY, LABEL))
    valid_samples = samples.withColumn(AMPLITUDE, col(AMPLITUDE).cast("double")).filter(
        is_finite(AMPLITUDE)
    )
    agg_struct = struct(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    ).alias("named")
    return (
        group_by_segment(valid_samples, size, within)
        .agg(
            count("*").alias("n_samples"),
            agg_struct,
            finite_or_null(last_label(size)).alias(LABEL),
        )
        .filter(col("n_samples") == size)
        .select(*SEGMENT_KEY, "named.*", LABEL)
    )


def segment_features_by_size(samples: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """``segment_features`` of whole-number amplitudes for several sizes from one scan, with their ``segment_size``."""
    sizes = sorted(set(sizes))
    counts = (
        require_integer_amplitudes(samples)
        .filter(isnotnull(AMPLITUDE))
        .groupBy(
            "run_id",
            *[expr(f"sample_idx div {size} AS id_{size}") for size in sizes],
            AMPLITUDE,
        )
        .agg(
            count("*").alias("n"),
            *[last_label(size).alias(f"label_{size}") for size in sizes],
        )
    )
    structs = ", ".join(
        f"({size} AS segment_size, id_{size} AS segment_id, label_{size} AS label)"
        for size in sizes
    )
    return _features_from_value_counts(
        counts.selectExpr("run_id", AMPLITUDE, "n", f"inline(array({structs}))")
    )


def require_integer_amplitudes(samples: DataFrame) -> DataFrame:
    """Return ``samples``, or raise ``TypeError`` for non-integer amplitudes, which integer arithmetic truncates."""
    if not _has_integer_amplitudes(samples):
        dtype = samples.schema[AMPLITUDE].dataType.simpleString()
        raise TypeError(
            f"This operator needs whole-number amplitudes, not {dtype}; segment_features takes any"
        )
    return samples


def with_wave_totals(df: DataFrame) -> DataFrame:
    """Add the count and sum columns of ``segment_totals`` to rows containing a complete ``wave``."""
    return df.selectExpr(
        "*",
        "bigint(size(wave)) AS n_samples",
        "aggregate(wave, 0L, (sum, value) -> sum + value) AS total",
        "aggregate(wave, 0L, (sum, value) -> sum + bigint(value) * value) AS squares",
    )


def with_wave_features(waveforms: DataFrame) -> DataFrame:
    """Add the seven ``segment_features`` statistics to the output of ``segment_waveforms``."""
    summaries = waveforms.withColumn("ordered", sort_array("wave")).select(
        "*", *_order_statistics()
    )
    return summaries.select(*waveforms.columns, *_feature_columns())


def segment_totals(samples: DataFrame, size: int) -> DataFrame:
    """Return each complete segment's label, ``n_samples``, amplitude sum (``total``) and sum of ``squares``.

    This is the cheapest way to list the complete segments.
    """
    return (
        group_by_segment(require_integer_amplitudes(samples), size)
        .agg(finite_or_null(last_label(size)).alias(LABEL), *_sum_aggregates())
        .filter(col("n_samples") == size)
    )


def with_std(totals: DataFrame) -> DataFrame:
    """Add the population standard deviation ``std``, as in ``segment_features``, to ``segment_totals`` output."""
    return totals.select("*", _std())


def segment_waveforms(
    samples: DataFrame, size: int = SEGMENT_SIZE, within: Sequence[str] = ()
) -> DataFrame:
    """Return ``segment_totals`` with a ``wave`` array of 16-bit amplitudes ordered by sample index.

    Collecting individual samples into lists would box and sort each one. Instead, a hash aggregation
    bit-packs 32 consecutive samples into a ``strip`` of eight 64-bit words, and only strips are collected.
    See ``aggregate_segments`` for ``within``.
    """
    offset = f"int(sample_idx % {size})"
    word_columns = [f"word_{i}" for i in range(_WORDS_PER_STRIP)]
    packed = (
        require_integer_amplitudes(samples)
        .filter(isnotnull(AMPLITUDE))
        .selectExpr(
            "*",
            f"sample_idx div {size} AS segment_id",
            f"{offset} div {_STRIP} AS strip",
            f"{offset} % {_STRIP} div {_SAMPLES_PER_WORD} AS word",
            f"shiftleft({AMPLITUDE} & 65535L, 16 * ({offset} % {_SAMPLES_PER_WORD})) AS bits",
        )
        .groupBy(*SEGMENT_KEY, *within, "strip")
        .agg(
            last_label(size).alias(LABEL),
            *_sum_aggregates(),
            *[
                expr(f"bit_or(bits) FILTER (WHERE word = {i}) AS {word}")
                for i, word in enumerate(word_columns)
            ],
        )
    )
    # Sign-extend each sample by shifting it to the high bits of its word and back.
    unpack_sql = ", ".join(
        f"smallint(shiftright(shiftleft({word}, {48 - 16 * lane}), 48))"
        for word in word_columns
        for lane in range(_SAMPLES_PER_WORD)
    )
    return (
        packed.withColumn("amplitudes", expr(f"array({unpack_sql})"))
        .groupBy(*SEGMENT_KEY, *within)
        .agg(
            expr(
                f"slice(flatten(sort_array(collect_list((strip, amplitudes))).amplitudes), 1, {size}) AS wave"
            ),
            finite_or_null(F.max(LABEL)).alias(LABEL),
            *[F.sum(name).alias(name) for name in ("n_samples", "total", "squares")],
        )
        .filter(col("n_samples") == size)
    )


def explode_waveforms(waveforms: DataFrame, size: int) -> DataFrame:
    """Explode waveforms into one row per sample, each with its segment's label."""
    exploded = waveforms.select(
        *SEGMENT_KEY, LABEL, posexplode("wave").alias("offset", AMPLITUDE)
    )
    return exploded.selectExpr(
        "run_id", f"segment_id * {size} + offset AS sample_idx", AMPLITUDE, LABEL
    )


def as_float32(waveforms: DataFrame) -> DataFrame:
    """Select the segment key, ``wave`` and label, casting the last two to float32 for network training."""
    return waveforms.select(
        *SEGMENT_KEY, col("wave").cast("array<float>"), col(LABEL).cast("float")
    )


def filter_labelled(segments: DataFrame) -> DataFrame:
    """Return the segments with a non-null label."""
    return segments.filter(isnotnull(LABEL))


def group_by_segment(
    samples: DataFrame, size: int, within: Sequence[Column | str] = ()
) -> GroupedData:
    """Group samples by ``run_id``, ``segment_id`` and the ``within`` columns."""
    return samples.groupBy(
        "run_id", expr(f"sample_idx div {size} AS segment_id"), *within
    )


def last_label(size: int) -> Column:
    """Return an aggregate that selects the label at a segment's last position, regardless of row order."""
    return expr(f"max(CASE WHEN sample_idx % {size} = {size - 1} THEN {LABEL} END)")


def _has_integer_amplitudes(samples: DataFrame) -> bool:
    return isinstance(samples.schema[AMPLITUDE].dataType, IntegralType)


def _check_name_collisions(
    aggregates: Mapping[str, Column], reserved_names: Sequence[str]
) -> None:
    if collisions := [name for name in aggregates if name.lower() in reserved_names]:
        raise ValueError(
            f"The result has its own columns named {', '.join(collisions)}; choose other names"
        )


def _feature_aggregates() -> dict[str, Column]:
    quantiles = percentile(AMPLITUDE, list(QUANTILES.values()))
    agg_functions = {"mean": avg, "std": stddev_pop, "max": F.max, "min": F.min}
    return {
        **{name: aggregate(AMPLITUDE) for name, aggregate in agg_functions.items()},
        **{name: quantiles[i] for i, name in enumerate(QUANTILES)},
    }


def _features_from_value_counts(
    counts: DataFrame, within: Sequence[Column | str] = ()
) -> DataFrame:
    """Compute segment statistics from the count ``n`` of each distinct amplitude per segment.

    Amplitudes are small, low-cardinality integers. Pre-aggregating by value reduces a segment
    to a few dozen rows, from which all statistics can be computed exactly.
    """
    summaries = (
        counts.withColumn("value", col(AMPLITUDE).cast("long"))
        .groupBy("segment_size", *SEGMENT_KEY, *within)
        .agg(
            expr("sum(n) AS n_samples"),
            expr("sum(n * value) AS total"),
            expr("sum(n * value * value) AS squares"),
            expr("max(value) AS max"),
            expr("min(value) AS min"),
            percentile("value", list(QUANTILES.values()), col("n")).alias("quantiles"),
            finite_or_null(F.max("label")).alias(LABEL),
        )
        .filter("n_samples = segment_size")
    )
    return summaries.select("segment_size", *SEGMENT_KEY, *_feature_columns(), LABEL)


def _sum_aggregates() -> list[Column]:
    return [
        expr(f"count({AMPLITUDE}) AS n_samples"),
        expr(f"sum({AMPLITUDE}) AS total"),
        expr(f"sum(bigint({AMPLITUDE}) * {AMPLITUDE}) AS squares"),
    ]


@cache
def _order_statistics() -> tuple[Column, ...]:
    sorted_values = col("ordered")

    def compute_quantile(probability: float) -> Column:
        rank = (F.size(sorted_values) - 1) * probability
        return interpolate(rank, sorted_values[floor(rank)], sorted_values[ceil(rank)])

    return (
        element_at(sorted_values, -1).alias("max"),
        element_at(sorted_values, 1).alias("min"),
        array(*map(compute_quantile, QUANTILES.values())).alias("quantiles"),
    )


def _std() -> Column:
    return population_std(col("n_samples"), col("total"), col("squares")).alias("std")


@cache
def _feature_columns() -> tuple[Column, ...]:
    return (
        expr("total / n_samples AS mean"),
        _std(),
        expr("double(max) AS max"),
        expr("double(min) AS min"),
        *(expr(f"quantiles[{i}] AS {name}") for i, name in enumerate(QUANTILES)),
    )
