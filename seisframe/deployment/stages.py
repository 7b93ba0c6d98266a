"""Custom Spark ML stages that can be combined with built-in stages and persisted in a ``PipelineModel``.

Signal stages detect whether their input is a batch of samples, a batch of chunks or a stream of chunks.
Chunks are deduplicated and are never dropped for arriving late.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any, ClassVar

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame

from seisframe.columns import LABEL, REPORT_KEY, SEGMENT_FEATURES, SEGMENT_KEY
from seisframe.config import SEGMENT_SIZE, Settings
from seisframe.errors import InvalidSettingsError
from seisframe.models.boosting import boosting_prediction, load_boosting
from seisframe.models.forest import load_forest, with_forest_predictions
from seisframe.models.network import load_network, network_prediction, save_network
from seisframe.models.trees import save_trees
from seisframe.operators.chunks import chunk_features, chunk_waveforms, is_aligned
from seisframe.operators.cleaning import clean_events
from seisframe.operators.feature_definitions import parse_aggregates
from seisframe.operators.segments import segment_features, segment_waveforms
from seisframe.operators.statistics import standard_features
from seisframe.storage import files
from seisframe.streaming.segmenter import filter_full_segments, compute_segment_features


class HasSegmentSize(Params):
    """Mixin for stages that segment a signal. A model is only valid for the segment size it was trained on."""

    segmentSize = Param(
        Params._dummy(), "segmentSize", "samples per segment", TypeConverters.toInt
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(segmentSize=SEGMENT_SIZE)

    def getSegmentSize(self) -> int:
        """Return the number of samples per segment."""
        return self.getOrDefault(self.segmentSize)


class _Stage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._set(**params)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        type(self.instance).save_model(
            self.sparkSession, self.instance.model, path, "data"
        )


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> _Scorer:
        scorer = super().load(path)
        scorer.model = type(scorer).load_model(
            self.sparkSession, files.join(path, "data")
        )
        return scorer


class _Scorer(_Stage):
    """Base class for stages that persist a model, in its own table format, alongside their params."""

    save_model: ClassVar[Callable]
    load_model: ClassVar[Callable]

    def __init__(self, model: Any = None, **params: Any) -> None:
        super().__init__(**params)
        self.model = model

    def write(self) -> _ModelWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> _ModelReader:
        return _ModelReader(cls)


class SegmentFeaturizer(_Stage, HasSegmentSize):
    """Converts a signal to one row per full segment with the seven standard features, ``extraFeatures`` and label.

    Spark does not allow aggregation after a custom stateful operator, so use ``live_pipeline_scores``
    to compute extra features on a stream.
    """

    extraFeatures = Param(
        Params._dummy(),
        "extraFeatures",
        "named SQL aggregates",
        TypeConverters.toListString,
    )

    def __init__(self, **params: Any) -> None:
        super().__init__(**params)
        self._setDefault(extraFeatures=[])

    def getExtraFeatures(self) -> list[str]:
        """Return the definitions of the features computed in addition to the seven standard ones."""
        return self.getOrDefault(self.extraFeatures)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        size = self.getSegmentSize()
        extra_aggs = parse_aggregates(dataset.sparkSession, self.getExtraFeatures())
        if dataset.isStreaming and extra_aggs:
            raise InvalidSettingsError(
                "This stage has extra features; apply its pipeline with live_pipeline_scores"
            )
        if dataset.isStreaming:
            features_df = compute_segment_features(
                dataset,
                Settings(segment_size=size),
                standard_features,
                SEGMENT_FEATURES,
            )
            return filter_full_segments(features_df).drop("last_received_at")
        if "sample_idx" in dataset.columns:
            return segment_features(dataset, size, extra_aggs)
        return chunk_features(
            dataset.filter(is_aligned()), size, extra_aggs, has_copies=True
        )


class BoostingScorer(_Scorer):
    """Adds ``predicted`` to rows with the seven standard features, using boosted trees in the library's format."""

    save_model, load_model = save_trees, load_boosting

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("predicted", boosting_prediction(self.model))


class NetworkScorer(_Scorer, HasSegmentSize):
    """Scores a signal with a network and its scaler, returning the label and ``predicted`` for each full segment."""

    save_model, load_model = save_network, load_network

    def _transform(self, dataset: DataFrame) -> DataFrame:
        network, size = self.model, self.getSegmentSize()
        if dataset.isStreaming:
            settings = Settings(segment_size=size)
            scored_df = compute_segment_features(
                dataset,
                settings,
                lambda wave: network.predict(wave[None]),
                ["predicted"],
            )
            return filter_full_segments(scored_df).select(
                *SEGMENT_KEY, LABEL, "predicted"
            )
        if "sample_idx" in dataset.columns:
            waveforms = segment_waveforms(dataset, size)
        else:
            waveforms = chunk_waveforms(
                dataset.filter(is_aligned()), size, has_copies=True
            )
        return waveforms.select(
            *SEGMENT_KEY, LABEL, network_prediction(network).alias("predicted")
        )


class EventCleaner(_Stage):
    """Converts batch or streaming catalog reports into clean events."""

    keepCols = Param(
        Params._dummy(),
        "keepCols",
        "columns that identify a report",
        TypeConverters.toListString,
    )
    looseUntil = Param(
        Params._dummy(),
        "looseUntil",
        "the last year that a free-form date may mean, if any are read",
    )

    def __init__(self, **params: Any) -> None:
        super().__init__(**params)
        self._setDefault(keepCols=list(REPORT_KEY), looseUntil=None)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return clean_events(
            dataset,
            self.getOrDefault(self.keepCols),
            self.getOrDefault(self.looseUntil),
        )


class ForestScorer(_Scorer):
    """Adds random forest predictions of magnitude and depth to clean events."""

    save_model, load_model = save_trees, load_forest

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_forest_predictions(dataset, self.model)
