"""Inference and persistence for the convolutional network that predicts time to failure from a waveform.

Two stages of convolution, ReLU and max pooling feed a dense ReLU layer and a linear output. The model
is saved as a single-row table that includes the scaler, because the weights depend on it. Weights are
flattened in (filter, kernel position, input channel) order for the convolutions and in
(unit, position, filter) order for the dense layer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession

from seisframe.columns import SEGMENT_KEY
from seisframe.config import NetworkSettings
from seisframe.errors import InvalidModelError
from seisframe.models.store import read_model_table
from seisframe.operators.arrays import as_lists, as_matrix, map_rows, row_slices
from seisframe.storage import files
from seisframe.storage.tables import write_table

CONVOLUTIONS = ("conv1", "conv2")

_LAYERS = (*CONVOLUTIONS, "dense")
_WEIGHT_NAMES = (
    *(f"{layer}_{param}" for layer in _LAYERS for param in ("weight", "bias")),
    "out_weight",
)
_SCHEMA = (
    "model_name string, scale_mean double, scale_std double, out_bias double, pools array<long>, "
    + ", ".join(f"{name} array<double>" for name in _WEIGHT_NAMES)
)


@dataclass(frozen=True)
class Network:
    """Network weights and input scaler. Each ``<layer>_weight`` has one row per entry of ``<layer>_bias``."""

    name: str
    scale_mean: float
    scale_std: float
    pools: tuple[int, int]
    weights: dict[str, np.ndarray]

    def scaled(self, waves: np.ndarray) -> np.ndarray:
        """Standardise raw waveforms, cast them to the weights' dtype and add a channel axis."""
        return ((waves - self.scale_mean) / self.scale_std).astype(
            self.weights["out_bias"].dtype
        )[:, :, None]

    def convolve(
        self, layer: str, signal: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply an unpadded convolution, ReLU and max pooling to an input of shape (waveform, position, channel).

        Returns the pooled output, plus the input windows and filter responses needed for backpropagation, both
        indexed by (offset within pool, pool). Pooling runs before the bias and ReLU, which is equivalent and cheaper.
        """
        weight = self.weights[f"{layer}_weight"]
        pool_size = self.pools[CONVOLUTIONS.index(layer)]
        batch_size, _, channels = signal.shape
        receptive_field = weight.shape[1] + (pool_size - 1) * channels
        pool_inputs = sliding_window_view(
            signal.reshape(batch_size, -1), receptive_field, axis=1
        )[:, :: pool_size * channels]
        windows = sliding_window_view(
            pool_inputs.copy().reshape(-1, receptive_field), weight.shape[1], axis=1
        )
        windows = windows[:, ::channels].swapaxes(0, 1)
        responses = windows @ weight.T.copy()
        pooled = np.maximum(responses.max(axis=0) + self.weights[f"{layer}_bias"], 0)
        return pooled.reshape(batch_size, -1, len(weight)), windows, responses

    def dense(self, signal: np.ndarray) -> np.ndarray:
        """Apply the dense layer to the output of the second convolution."""
        weight = self.weights["dense_weight"]
        flat = signal.reshape(len(signal), -1)
        if flat.shape[1] != weight.shape[1]:
            raise InvalidModelError(
                f"Network '{self.name}' was trained for another segment size"
            )
        return np.maximum(flat @ weight.T + self.weights["dense_bias"], 0)

    def hidden(self, waves: np.ndarray) -> np.ndarray:
        """Compute the dense layer's activations for raw waveforms."""
        signal = self.scaled(waves)
        for layer in CONVOLUTIONS:
            signal = self.convolve(layer, signal)[0]
        return self.dense(signal)

    def output(self, hidden: np.ndarray) -> np.ndarray:
        """Apply the linear output layer to the dense layer's activations."""
        return hidden @ self.weights["out_weight"] + self.weights["out_bias"]

    def predict(self, waves: np.ndarray) -> np.ndarray:
        """Predict time to failure for raw waveforms, using the network's scaler and no dropout."""
        return self.output(self.hidden(waves))


def load_network(spark: SparkSession, path: str) -> Network:
    """Load a saved network, falling back to the default pool sizes if ``pools`` is missing."""
    table = read_model_table(spark, path, _SCHEMA).toArrow()
    if len(table) != 1:
        raise InvalidModelError(f"Expected one network at '{path}', found {len(table)}")
    weights = {name: table[name][0].values.to_numpy() for name in _WEIGHT_NAMES}
    for layer in _LAYERS:
        weights[f"{layer}_weight"] = weights[f"{layer}_weight"].reshape(
            len(weights[f"{layer}_bias"]), -1
        )
    return Network(
        name=table["model_name"][0].as_py(),
        scale_mean=float(table["scale_mean"].to_numpy()[0]),
        scale_std=float(table["scale_std"].to_numpy()[0]),
        pools=tuple(table["pools"][0].as_py() or NetworkSettings.pools),
        weights={**weights, "out_bias": table["out_bias"].to_numpy()},
    )


def save_network(spark: SparkSession, network: Network, folder: str, name: str) -> str:
    """Write the weights and scaler to the table ``name`` in ``folder`` and return its path."""
    arrays = {
        "scale_mean": np.array([network.scale_mean]),
        "scale_std": np.array([network.scale_std]),
        **{
            weight_name: network.weights[weight_name].reshape(1, -1)
            for weight_name in _WEIGHT_NAMES
        },
        "out_bias": network.weights["out_bias"],
    }
    columns = {
        column: as_lists(values.astype(np.float64)) for column, values in arrays.items()
    }
    table = pa.table(
        {"model_name": [network.name], **columns, "pools": [list(network.pools)]}
    )
    write_table(spark.createDataFrame(table), folder, name)
    return files.join(folder, name)


def network_prediction(network: Network) -> Column:
    """Return a column expression that predicts time to failure from the raw ``wave`` column."""
    return map_rows(network.predict, "wave", "double")


def first_layer_responses(waveforms: DataFrame, network: Network) -> DataFrame:
    """Return the first convolution's ``pooled`` activations, with one row per segment and ``filter_no``."""

    def compute_activations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            waves = as_matrix(batch.column("wave"))
            for chunk in row_slices(len(waves), waves.shape[1]):
                pooled = network.convolve("conv1", network.scaled(waves[chunk]))[
                    0
                ].swapaxes(1, 2)
                segment, filter_no = np.indices(pooled.shape[:2], np.int32).reshape(
                    2, -1
                )
                keys = {
                    name: batch.column(name)[chunk].take(segment)
                    for name in SEGMENT_KEY
                }
                yield pa.record_batch(
                    {
                        **keys,
                        "filter_no": filter_no,
                        "pooled": as_lists(pooled[segment, filter_no]),
                    }
                )

    # The output is six times the size of the input, so it is yielded in small batches.
    schema = "run_id long, segment_id long, filter_no int, pooled array<double>"
    return waveforms.select(*SEGMENT_KEY, "wave").mapInArrow(
        compute_activations, schema
    )
