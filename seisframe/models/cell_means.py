"""Baseline for the forest model: predict each event from the training mean of its map cell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, count, expr, isnull, lit

from seisframe.models.forest import PREDICTION_COLUMNS
from seisframe.operators.maps import CELL_KEY, with_map_cell
from seisframe.operators.partitioning import broadcast_if_small
from seisframe.storage.scratch import materialize


def with_cell_mean_predictions(
    events: DataFrame, train: DataFrame, degrees: float = 1.0
) -> DataFrame:
    """Add both predictions to ``events``. Cells with no training data use the global mean and set ``is_fallback``."""
    mean_exprs = [
        avg(target_col).alias(prediction_col)
        for target_col, prediction_col in PREDICTION_COLUMNS.items()
    ]
    cell_means = materialize(
        with_map_cell(train, degrees)
        .groupBy(*CELL_KEY)
        .agg(count("*").alias("n_in_cell"), *mean_exprs)
    )
    global_mean_exprs = [
        expr(f"sum({name} * n_in_cell) / sum(n_in_cell)")
        for name in PREDICTION_COLUMNS.values()
    ]
    n_cells, *global_means = cell_means.agg(count("*"), *global_mean_exprs).first()
    return (
        with_map_cell(events, degrees)
        .join(broadcast_if_small(cell_means, n_cells), list(CELL_KEY), "left")
        .select(
            *events.columns,
            *[
                coalesce(name, lit(mean)).alias(name)
                for name, mean in zip(PREDICTION_COLUMNS.values(), global_means)
            ],
            isnull("n_in_cell").alias("is_fallback"),
        )
    )
