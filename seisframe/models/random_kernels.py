"""A lightweight waveform model: random convolutional kernels and robust linear regression on their pooled responses.

As in ROCKET (Dempster, Petitjean and Webb, 2020), the kernels are sampled rather than learned, so the
waveforms are read once and the solver iterates over only a few dozen features per segment.
"""

from __future__ import annotations

import logging
import math
from dataclasses import asdict, dataclass, replace

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession

from seisframe.columns import LABEL, SEGMENT_KEY
from seisframe.config import Settings
from seisframe.models.store import read_model_table
from seisframe.operators.arrays import map_rows
from seisframe.operators.partitioning import repartition_for_training
from seisframe.operators.scaling import fit_scaler
from seisframe.session import create_local_df
from seisframe.storage import files
from seisframe.storage.scratch import materialize
from seisframe.storage.tables import write_table

logger = logging.getLogger(__name__)

_SCHEMA = (
    "scale_mean double, scale_std double, dilations array<int>, kernels array<array<array<double>>>,"
    " coefficients array<double>, intercept double"
)
_N_POOLING_STATS = 3
_SEGMENTS_PER_TASK = (20_000, 500_000)


@dataclass(frozen=True)
class KernelModel:
    """Scaler statistics, ``kernels`` grouped by dilation, and a linear model of their pooled responses."""

    scale_mean: float
    scale_std: float
    dilations: list[int]
    kernels: list[list[list[float]]]
    coefficients: list[float]
    intercept: float = math.nan

    def pooled_responses(self, waves: np.ndarray) -> np.ndarray:
        """Return the log mean, log max and inverse mean of each kernel's absolute response."""
        scaled = ((waves - self.scale_mean) / self.scale_std).astype(np.float32)
        # An epsilon of one quantization step keeps the features of a stuck sensor finite and moderate.
        epsilon, pooled = 1 / self.scale_std, []
        for dilation, filter_bank in zip(
            self.dilations, np.array(self.kernels, np.float32)
        ):
            max_offset = (filter_bank.shape[1] - 1) * dilation
            shifted = sliding_window_view(scaled, scaled.shape[1] - max_offset, axis=1)[
                :, ::dilation
            ]
            responses = np.abs(filter_bank @ np.ascontiguousarray(shifted))
            mean = responses.mean(axis=2) + epsilon
            peak = responses.max(axis=2) + epsilon
            pooled += [np.log(mean), np.log(peak), epsilon / mean]
        return np.concatenate(pooled, axis=1, dtype=np.float64)

    def predict(self, waves: np.ndarray) -> np.ndarray:
        """Predict the time to failure from raw waveforms."""
        return (
            self.pooled_responses(waves) @ np.array(self.coefficients) + self.intercept
        )


def fit_kernel_model(
    train_df: DataFrame, settings: Settings
) -> tuple[KernelModel, DataFrame]:
    """Fit on stored, labelled waveforms with Huber loss and return the model and the loss per iteration."""
    options = settings.kernels
    spark = train_df.sparkSession
    shape = (len(options.dilations), options.kernels_per_dilation, options.width)
    kernels = np.random.default_rng(settings.seed).normal(size=shape)
    kernels -= kernels.mean(axis=2, keepdims=True)
    scaler = fit_scaler(train_df).first()
    zero_coefs = [0.0] * (_N_POOLING_STATS * shape[0] * shape[1])
    model = KernelModel(
        scaler.mean or 0.0,
        scaler.std or 1.0,
        list(options.dilations),
        kernels.tolist(),
        zero_coefs,
    )

    losses = []
    if scaler.n_segments:
        responses = array_to_vector(
            map_rows(model.pooled_responses, "wave", "array<double>")
        )
        features_df = train_df.select(*SEGMENT_KEY, responses.alias("features"), LABEL)
        fit_df = materialize(
            repartition_for_training(
                features_df, SEGMENT_KEY, scaler.n_segments, _SEGMENTS_PER_TASK
            )
        )
        lr_model = LinearRegression(
            labelCol=LABEL,
            loss="huber",
            maxIter=options.max_iterations,
            tol=options.tolerance,
            regParam=options.ridge,
        ).fit(fit_df)
        if lr_model.summary.totalIterations >= options.max_iterations:
            logger.warning(
                "The kernel model had not converged after %d iterations",
                options.max_iterations,
            )
        model = replace(
            model,
            coefficients=lr_model.coefficients.toArray().tolist(),
            intercept=lr_model.intercept,
        )
        losses = lr_model.summary.objectiveHistory
    return model, create_local_df(
        spark, enumerate(losses), "iteration int, loss double"
    )


def kernel_prediction(model: KernelModel) -> Column:
    """Return a prediction column computed from each row's raw ``wave``."""
    return map_rows(model.predict, "wave", "double")


def save_kernel_model(
    spark: SparkSession, model: KernelModel, folder: str, name: str
) -> str:
    """Write kernels, scaler and coefficients as the one-row table ``name`` in ``folder`` and return its path."""
    write_table(
        create_local_df(spark, [tuple(asdict(model).values())], _SCHEMA), folder, name
    )
    return files.join(folder, name)


def load_kernel_model(spark: SparkSession, path: str) -> KernelModel:
    """Load a saved kernel model."""
    return KernelModel(**read_model_table(spark, path, _SCHEMA).first().asDict())
