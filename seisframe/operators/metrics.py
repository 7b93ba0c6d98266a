"""Model evaluation metrics as DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    expr,
    inline,
    lit,
    sqrt,
    struct,
    var_pop,
)
from pyspark.sql.types import DoubleType

from seisframe.functions.numbers import bin_index
from seisframe.operators.distributions import HISTOGRAM_BINS, equal_width_edges
from seisframe.operators.splits import held_out, training
from seisframe.session import create_local_df


def error_metrics(actual: str, predicted: str, prefix: str = "") -> list[Column]:
    """Build aggregate expressions for ``mae``, ``rmse`` and ``r2``; ``r2`` is null if the actual values are constant.

    They merge across tasks and micro-batches, so they also work as running metrics in a streaming query.
    """
    actual, error = f"`{actual}`", f"(`{actual}` - `{predicted}`)"
    mse = f"avg({error} * {error})"
    r2 = f"CASE WHEN min({actual}) < max({actual}) THEN 1 - try_divide({mse}, var_pop({actual})) END"
    metrics = {"mae": f"avg(abs({error}))", "rmse": f"sqrt({mse})", "r2": r2}
    return [expr(formula).alias(prefix + name) for name, formula in metrics.items()]


def holdout_metrics(split_df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Return one row with the train and test sizes, the test error metrics and ``baseline_mae``.

    The baseline always predicts the training mean.
    """
    n_train, train_mean = training(split_df).agg(F.count("*"), avg(actual)).first()
    return held_out(split_df).agg(
        lit(n_train).cast("long").alias("n_train"),
        F.count("*").alias("n_test"),
        avg(F.abs(col(actual) - lit(train_mean))).alias("baseline_mae"),
        *error_metrics(actual, predicted),
    )


def target_metrics(
    scored: DataFrame, targets: Sequence[str], **counts: Column
) -> DataFrame:
    """Compute the named ``counts``, the variance of the actual values and error metrics per target and 'overall'.

    A target ``t`` is compared with the column ``predicted_t``. The overall row holds unweighted means over
    the targets, except for ``rmse``, which is the root of the mean MSE rather than the mean of the RMSEs.
    """
    wide_df = scored.agg(
        *[count.alias(name) for name, count in counts.items()],
        *[
            struct(
                var_pop(name).alias("actual_variance"),
                *error_metrics(name, f"predicted_{name}"),
            ).alias(name)
            for name in targets
        ],
    )

    def macro_average(metric: str, power: int = 1) -> Column:
        return sum(expr(f"pow(`{name}`.{metric}, {power})") for name in targets) / len(
            targets
        )

    overall = struct(
        macro_average("actual_variance").alias("actual_variance"),
        macro_average("mae").alias("mae"),
        sqrt(macro_average("rmse", 2)).alias("rmse"),
        macro_average("r2").alias("r2"),
    )
    return (
        wide_df.withColumn("overall", overall)
        .unpivot(list(counts), [*targets, "overall"], "target", "metrics")
        .select("target", *counts, "metrics.*")
    )


def actual_vs_predicted_grid(
    scored: DataFrame,
    predictions: Mapping[str, str],
    count_name: str = "n_rows",
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute a 2D histogram of actual vs. predicted values; ``predictions`` maps actual to predicted column names.

    Both axes share the range of the actual values, so a perfect model fills the diagonal and
    out-of-range predictions fall in the outer bins.
    """
    bounds = scored.agg(
        *[array(F.min(name), F.max(name)) for name in predictions]
    ).first()
    cells = []
    for (actual, predicted), (low, high) in zip(predictions.items(), bounds):
        edges = [] if low is None else equal_width_edges(low, high, bins)[1:-1]
        cells.append(
            struct(
                lit(actual).alias("target"),
                bin_index(actual, edges).alias("actual_bin"),
                bin_index(predicted, edges).alias("predicted_bin"),
                lit(low).cast("double").alias("axis_min"),
                lit(high).cast("double").alias("axis_max"),
            )
        )
    return (
        scored.select(inline(array(*cells)))
        .groupBy("target", "actual_bin", "predicted_bin")
        .agg(
            F.count("*").alias(count_name),
            F.min("axis_min").alias("axis_min"),
            F.max("axis_max").alias("axis_max"),
        )
    )


def ranked_importances(
    spark: SparkSession, importances: Mapping[str, float], n_train: int
) -> DataFrame:
    """Return feature importances ranked in descending order, breaking ties by feature name."""
    ranked = sorted(importances.items(), key=lambda item: (-item[1], item[0]))
    return create_local_df(
        spark,
        [
            (feature, n_train, float(importance), rank)
            for rank, (feature, importance) in enumerate(ranked, 1)
        ],
        "feature string, n_train long, importance double, importance_rank int",
    )


def format_metrics(metrics: DataFrame, decimals: int = 4) -> DataFrame:
    """Cast every double column to a fixed-scale decimal for display."""
    double_cols = [
        field.name for field in metrics.schema if isinstance(field.dataType, DoubleType)
    ]
    return metrics.withColumns(
        {name: col(name).try_cast(f"decimal(38,{decimals})") for name in double_cols}
    )
