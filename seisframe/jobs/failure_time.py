"""Train, evaluate, compare and save time-to-failure models.

The random train/test split depends only on the segment key and seed, so all models share the same test set.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from seisframe.columns import LABEL, SEGMENT_KEY
from seisframe.config import Settings
from seisframe.jobs.signal import cached_features, require_segments
from seisframe.models import boosting, random_kernels
from seisframe.models.network import load_network, network_prediction, save_network
from seisframe.models.network_training import (
    fit_network,
    refit_output_layer,
    with_hidden_outputs,
)
from seisframe.models.trees import save_trees
from seisframe.operators import highlights, metrics, segments, splits
from seisframe.session import run_in_parallel, bind_to_session, with_small_arrow_batches
from seisframe.sources.samples import read_waveforms
from seisframe.storage.scratch import materialize, stage
from seisframe.storage.tables import write_table, write_tables


def split_segments(df: DataFrame, settings: Settings) -> DataFrame:
    """Filter a materialized segment table to labelled rows and add a random train/test ``split`` column."""
    return splits.random_split(
        segments.filter_labelled(df), SEGMENT_KEY, settings.test_share, settings.seed
    )


def split_waveforms(waveforms: DataFrame, settings: Settings) -> DataFrame:
    """Stage the labelled waveforms for reuse across training passes and add a random ``split`` column."""
    return split_segments(stage(segments.filter_labelled(waveforms)), settings)


def train_boosting(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Cache segment features, then fit, save and evaluate boosted trees.

    Returns ``predictions``, one row per labelled segment. Also writes ``model``, ``learning_curve``,
    ``importances`` and the ``evaluate`` output tables.
    """
    split = split_segments(
        cached_features(spark, input_path, output_dir, settings), settings
    )
    fit_result = boosting.fit_boosting(splits.training(split), settings)
    model = boosting.load_boosting(
        spark, save_trees(spark, fit_result.model, output_dir, "model")
    )
    write_tables(
        spark,
        output_dir,
        learning_curve=boosting.learning_curve(split, model),
        importances=metrics.ranked_importances(
            spark, fit_result.importances, fit_result.n_train
        ).coalesce(1),
    )
    return evaluate(split, boosting.boosting_prediction(model), output_dir)


def train_network(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Segment the signal into waveforms, then fit, save and evaluate the convolutional network.

    Returns ``predictions``, one row per labelled segment. Also writes ``model`` (weights and scaler),
    ``learning_curve``, ``example_waveforms`` and the ``evaluate`` output tables.
    """
    waveforms = stage(
        read_waveforms(spark, input_path, settings.segment_size, strict=settings.strict)
    )
    require_segments(waveforms, input_path, settings)
    split = split_segments(waveforms, settings)
    model, learning_curve = fit_network(split, settings)
    network = load_network(spark, save_network(spark, model, output_dir, "model"))
    examples = highlights.explode_selected_waveforms(
        split, highlights.example_keys(split)
    )
    write_tables(
        spark,
        output_dir,
        learning_curve=learning_curve.coalesce(1),
        example_waveforms=examples,
    )
    return bind_to_session(
        evaluate(
            with_small_arrow_batches(split), network_prediction(network), output_dir
        ),
        spark,
    )


def train_kernel_model(
    waveforms: DataFrame, output_dir: str, settings: Settings
) -> DataFrame:
    """Fit the random-kernel model, write ``model`` and ``learning_curve``, and return the test predictions."""
    spark = waveforms.sparkSession
    split = split_waveforms(waveforms, settings)
    model, learning_curve = random_kernels.fit_kernel_model(
        splits.training(split), settings
    )
    write_table(learning_curve.coalesce(1), output_dir, "learning_curve")
    model_path = random_kernels.save_kernel_model(spark, model, output_dir, "model")
    prediction = random_kernels.kernel_prediction(
        random_kernels.load_kernel_model(spark, model_path)
    )
    return splits.held_out(split).select(
        *SEGMENT_KEY, LABEL, prediction.alias("predicted")
    )


def evaluate(split: DataFrame, prediction: Column, output_dir: str) -> DataFrame:
    """Write and return ``predictions``; also write ``test_predictions``, ``test_metrics``, ``actual_vs_predicted``."""
    scored = split.select(*SEGMENT_KEY, LABEL, "split", prediction.alias("predicted"))
    predictions = write_table(scored, output_dir, "predictions")
    test_predictions = splits.held_out(predictions).drop("split")
    write_tables(
        split.sparkSession,
        output_dir,
        test_predictions=test_predictions,
        test_metrics=lambda: metrics.holdout_metrics(predictions, LABEL, "predicted"),
        actual_vs_predicted=lambda: metrics.actual_vs_predicted_grid(
            test_predictions, {LABEL: "predicted"}, "n_segments"
        ),
    )
    return predictions


def compare_models(
    waveforms: DataFrame, output_dir: str, settings: Settings
) -> DataFrame:
    """Train boosted trees and the network on the same segments and return one row of test metrics per model.

    Writes ``test_predictions``, with a column per model, and ``comparison``, rounded for display.
    """
    spark = waveforms.sparkSession
    split = split_waveforms(waveforms, settings)
    features = segments.with_wave_features(split)

    def fit_trees() -> boosting.BoostingFit:
        return boosting.fit_boosting(
            materialize(splits.training(features).drop("wave")), settings
        )

    boosting_fit, (network, _) = run_in_parallel(
        spark, [fit_trees, partial(fit_network, split, settings)]
    )
    predictions = {
        "boosting": boosting.boosting_prediction(boosting_fit.model),
        "network": network_prediction(network),
    }
    scored = (
        splits.held_out(features)
        .withColumns(predictions)
        .select(*SEGMENT_KEY, LABEL, "split", *predictions)
    )
    test_predictions = write_table(scored, output_dir, "test_predictions")
    train_and_test = test_predictions.unionByName(
        splits.training(split).select(LABEL, "split"), allowMissingColumns=True
    )
    comparison = _union_with_label(
        "model",
        {
            name: metrics.holdout_metrics(train_and_test, LABEL, name)
            for name in predictions
        },
    )
    write_table(metrics.format_metrics(comparison), output_dir, "comparison")
    return comparison


def compare_splits(features: DataFrame, settings: Settings) -> DataFrame:
    """Compare boosted-tree test metrics on random and time-ordered splits of materialized features.

    Adjacent segments are correlated, so a much better 'random' row indicates data leakage in the random split.
    """

    def evaluate_split(split: DataFrame) -> DataFrame:
        prediction = boosting.boosting_prediction(
            boosting.fit_boosting(splits.training(split), settings).model
        )
        return metrics.holdout_metrics(
            split.withColumn("predicted", prediction), LABEL, "predicted"
        )

    schemes = {
        "random": split_segments(features, settings),
        "ordered": materialize(
            splits.time_ordered_split(
                segments.filter_labelled(features), settings.test_share
            )
        ),
    }
    results = run_in_parallel(
        features.sparkSession,
        [partial(evaluate_split, split) for split in schemes.values()],
    )
    return _union_with_label("scheme", dict(zip(schemes, results)))


def score_unlabelled(
    features: DataFrame, output_dir: str, settings: Settings
) -> DataFrame:
    """Fit ``model`` on all labelled rows of materialized features and write ``predictions`` for the unlabelled rows."""
    spark = features.sparkSession
    fit_result = boosting.fit_boosting(segments.filter_labelled(features), settings)
    model = boosting.load_boosting(
        spark, save_trees(spark, fit_result.model, output_dir, "model")
    )
    prediction = boosting.boosting_prediction(model).alias("predicted")
    scored = features.filter(isnull(LABEL)).select(*SEGMENT_KEY, "std", prediction)
    return write_table(scored, output_dir, "predictions")


def adapt_boosting(
    features: DataFrame, model_path: str, output_dir: str, settings: Settings
) -> DataFrame:
    """Refit a pretrained model's leaves on materialized features, save it as ``model`` and return its learning curve."""
    spark = features.sparkSession
    split = split_segments(features, settings)
    pretrained = boosting.load_boosting(spark, model_path)
    model = boosting.refit_leaves(
        splits.training(split), pretrained, settings.boosting.learning_rate
    )
    save_trees(spark, model, output_dir, "model")
    return boosting.learning_curve(split, model)


def adapt_network(
    waveforms: DataFrame, model_path: str, output_dir: str, settings: Settings
) -> DataFrame:
    """Retrain a pretrained network's output layer, save it as ``model`` and return its learning curve."""
    spark = waveforms.sparkSession
    pretrained = load_network(spark, model_path)
    split = split_segments(
        materialize(
            with_hidden_outputs(segments.filter_labelled(waveforms), pretrained)
        ),
        settings,
    )
    network, learning_curve = refit_output_layer(split, pretrained, settings.network)
    save_network(spark, network, output_dir, "model")
    return learning_curve


def _union_with_label(label: str, tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        [df.select(lit(name).alias(label), "*") for name, df in tables.items()],
    )
