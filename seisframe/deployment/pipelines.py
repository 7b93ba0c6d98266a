"""Package each model as a self-contained scoring artifact that includes no training data.

``pipeline.transform(df)`` takes raw batch or streaming input and returns predictions.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession

from seisframe.config import Settings
from seisframe.deployment import stages
from seisframe.errors import InvalidModelError
from seisframe.models import boosting, trees
from seisframe.models.forest import load_forest
from seisframe.models.network import load_network
from seisframe.operators.feature_definitions import parse_formulas
from seisframe.storage import files
from seisframe.storage.tables import safe_overwrite

_PIPELINE_MARKER_GLOB = "{metadata,stages}"


def fit_boosting_pipeline(train_df: DataFrame, settings: Settings) -> PipelineModel:
    """Fit boosted trees on stored, labelled segment features and prepend a segment featurizer.

    The model uses native Spark ML trees, so batch scoring runs no Python. An empty training set gives null predictions.
    """
    return prepend_featurizer(fit_feature_scorer(train_df, settings), settings)


def fit_feature_scorer(train_df: DataFrame, settings: Settings) -> PipelineModel:
    """Fit a pipeline that adds ``predicted`` to rows with the seven standard features and ``extra_features``.

    Undefined extra features, such as the kurtosis of a stuck sensor, are imputed with their training mean.
    """
    names = list(parse_formulas(settings.extra_features))
    n_train, *means = train_df.selectExpr(
        "count(*)", *[f"coalesce(avg(`{name}`), 0D)" for name in names]
    ).first()
    if not n_train:
        return PipelineModel(
            [
                stages.BoostingScorer(
                    trees.make_untrained_trees(boosting.BOOSTING_LAYOUT, 1)
                )
            ]
        )

    imputed_cols = [f"_{name}" for name in names]
    impute_sql = ", ".join(
        f"coalesce(`{name}`, double('{mean!r}')) AS _{name}"
        for name, mean in zip(names, means)
    )
    imputers = (
        [SQLTransformer(statement=f"SELECT *, {impute_sql} FROM __THIS__")]
        if names
        else []
    )
    regressor = boosting.fit_regressor(
        PipelineModel(imputers).transform(train_df), n_train, settings, imputed_cols
    )
    drop_inputs = SQLTransformer(
        statement=f"SELECT * EXCEPT ({', '.join(['features', *imputed_cols])}) FROM __THIS__"
    )
    return PipelineModel(
        [*imputers, boosting.feature_assembler(imputed_cols), regressor, drop_inputs]
    )


def prepend_featurizer(scorer: PipelineModel, settings: Settings) -> PipelineModel:
    """Prepend a segment featurizer to the stages returned by ``fit_feature_scorer``."""
    options = {
        "segmentSize": settings.segment_size,
        "extraFeatures": list(settings.extra_features),
    }
    return PipelineModel([stages.SegmentFeaturizer(**options), *scorer.stages])


def build_pipeline_from_saved_model(
    spark: SparkSession, model_path: str, settings: Settings
) -> PipelineModel:
    """Build a pipeline for a saved forest, boosted model or network, inferring the model type from its schema."""
    files.require_exists(spark, model_path, "model")
    columns = spark.read.parquet(str(model_path)).columns
    if "tree_no" in columns:
        cleaner = stages.EventCleaner(looseUntil=settings.loose_until)
        return PipelineModel(
            [cleaner, stages.ForestScorer(load_forest(spark, model_path))]
        )
    if "round_no" in columns:
        featurizer = stages.SegmentFeaturizer(segmentSize=settings.segment_size)
        return PipelineModel(
            [
                featurizer,
                stages.BoostingScorer(boosting.load_boosting(spark, model_path)),
            ]
        )
    if "conv1_weight" in columns:
        return PipelineModel(
            [
                stages.NetworkScorer(
                    load_network(spark, model_path), segmentSize=settings.segment_size
                )
            ]
        )
    raise InvalidModelError(
        f"'{model_path}' holds neither a forest, nor boosted trees, nor a network"
    )


def save_pipeline(
    spark: SparkSession, pipeline: PipelineModel, output_dir: str, name: str
) -> str:
    """Save a pipeline as ``name`` in ``output_dir`` and return its path. Overwrite semantics match those of tables."""
    safe_overwrite(
        spark,
        output_dir,
        name,
        pipeline.write().session(spark).save,
        _PIPELINE_MARKER_GLOB,
    )
    return files.join(output_dir, name)


def load_pipeline(spark: SparkSession, path: str) -> PipelineModel:
    """Read a saved pipeline."""
    files.require_exists(spark, files.join(path, "stages"), "saved pipeline")
    return PipelineModel.read().session(spark).load(str(path))


def get_segment_size(pipeline: PipelineModel) -> int | None:
    """Return the pipeline's segment size, or None for a catalog pipeline."""
    return next(
        (
            stage.getSegmentSize()
            for stage in pipeline.stages
            if isinstance(stage, stages.HasSegmentSize)
        ),
        None,
    )


def get_extra_features(pipeline: PipelineModel) -> tuple[str, ...]:
    """Return the definitions of the features the pipeline computes in addition to the seven standard ones."""
    featurizers = [
        stage
        for stage in pipeline.stages
        if isinstance(stage, stages.SegmentFeaturizer)
    ]
    return tuple(
        definition
        for featurizer in featurizers
        for definition in featurizer.getExtraFeatures()
    )


def get_source_table(pipeline: PipelineModel) -> str:
    """Return the name of the table whose schema matches the pipeline's streaming input."""
    return "signal_chunks" if get_segment_size(pipeline) else "quake_catalog"
