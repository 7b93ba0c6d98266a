"""Train the waveform network across Spark tasks, minimising absolute error with Adam.

Training uses local SGD with periodic averaging (Stich, 2019). The training segments are partitioned into
shards once. In each epoch, every task starts from the same weights and runs mini-batch updates on its
shard; Spark then averages the weights and optimizer state, weighted by shard size. Each epoch is one
job over checkpointed input with seeded randomness, so failed tasks can be retried safely.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, xxhash64

from seisframe.columns import LABEL, SEGMENT_KEY
from seisframe.config import NetworkSettings, Settings
from seisframe.errors import NotEnoughDataError
from seisframe.models.network import Network, network_prediction
from seisframe.operators.arrays import as_matrix, map_rows, sum_over_partitions
from seisframe.operators.scaling import fit_scaler
from seisframe.operators.splits import held_out, training
from seisframe.session import run_in_parallel, with_small_arrow_batches, create_local_df
from seisframe.storage.scratch import materialize

logger = logging.getLogger(__name__)

_MAX_SAMPLES_PER_SHARD = 1 << 30


class Adam(NamedTuple):
    """Adam optimizer state: flattened parameters with first and second moment estimates (Kingma and Ba, 2015)."""

    parameters: np.ndarray
    mean: np.ndarray
    square: np.ndarray
    steps: float

    @classmethod
    def start(cls, parameters: np.ndarray) -> Adam:
        """Create the initial optimizer state."""
        return cls(parameters, np.zeros_like(parameters), np.zeros_like(parameters), 0)

    def step(self, gradient: np.ndarray, learning_rate: float) -> Adam:
        """Apply one update and return the new state."""
        steps = self.steps + 1
        first_moment = 0.9 * self.mean + 0.1 * gradient
        second_moment = 0.999 * self.square + 0.001 * gradient**2
        update = (
            learning_rate
            * (first_moment / (1 - 0.9**steps))
            / (np.sqrt(second_moment / (1 - 0.999**steps)) + 1e-7)
        )
        return Adam(self.parameters - update, first_moment, second_moment, steps)


def fit_network(waveforms: DataFrame, settings: Settings) -> tuple[Network, DataFrame]:
    """Train all layers on the training split of materialized, labelled waveforms.

    Returns the network with its scaler, and a per-epoch history of the split sizes, mean training loss
    and end-of-epoch test MAE. The test split is used only for monitoring.
    """
    spark = waveforms.sparkSession
    train = training(waveforms)
    test = held_out(waveforms)
    summary_jobs = [fit_scaler(train).first, train.agg(avg(LABEL)).first, test.count]
    scaler, (mean_label,), n_test = run_in_parallel(spark, summary_jobs)
    n_train = scaler.n_segments
    epochs = range(1, settings.network.epochs + 1)
    schema = "epoch int, n_train long, n_test long, train_mae double, test_mae double"
    if not n_train:
        untrained = _initial_network(settings, 0.0, 1.0, math.nan)
        return untrained, create_local_df(
            spark, [(epoch, 0, n_test, None, None) for epoch in epochs], schema
        )

    network = _initial_network(settings, scaler.mean, scaler.std or 1.0, mean_label)
    shards = _shuffle_into_shards(train, n_train, settings)
    test = with_small_arrow_batches(materialize(test.select("wave", LABEL)))
    adam = Adam.start(_flatten(network, network.weights).astype(np.float32))
    history = []
    for epoch in epochs:
        train_shard = partial(
            _train_on_shard,
            _with_parameters(network, adam.parameters),
            adam,
            settings,
            epoch,
        )
        means = (
            sum_over_partitions(
                shards, train_shard, 2 + 3 * len(adam.parameters), np.float32
            )
            / n_train
        )
        train_mae, steps = means[:2].tolist()
        adam = Adam(*np.split(means[2:].astype(np.float32), 3), steps)
        network = _with_parameters(network, adam.parameters.astype(np.float64))
        test_mae = test.select(
            avg(F.abs(col(LABEL) - network_prediction(network)))
        ).first()[0]
        logger.info("Epoch %d: train MAE %s, test MAE %s", epoch, train_mae, test_mae)
        history.append((epoch, n_train, n_test, train_mae, test_mae))
    return network, create_local_df(spark, history, schema)


def refit_output_layer(
    waveforms: DataFrame, network: Network, options: NetworkSettings
) -> tuple[Network, DataFrame]:
    """Fine-tune only the output layer on rows from ``with_hidden_outputs``, with one full-batch Adam step per epoch.

    Returns the fine-tuned network and a per-epoch history of train and test MAE, measured after each step.
    """
    features_df = waveforms.select("hidden", LABEL, expr("split = 'train' AS is_train"))
    adam = Adam.start(
        np.append(network.weights["out_weight"], network.weights["out_bias"])
    )

    def evaluate() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sums = sum_over_partitions(
            features_df,
            partial(_output_layer_sums, adam.parameters),
            4 + len(adam.parameters),
        )
        return sums[:2], sums[2:4], sums[4:]

    counts, _, gradient = evaluate()
    history = []
    for epoch in range(1, options.epochs + 1):
        maes = [None, None]
        if counts[0]:
            adam = adam.step(gradient / counts[0], options.learning_rate)
            _, errors, gradient = evaluate()
            maes = [
                float(error / count) if count else None
                for error, count in zip(errors, counts)
            ]
        history.append((epoch, *maes))

    head_weights = {
        "out_weight": adam.parameters[:-1],
        "out_bias": adam.parameters[-1:],
    }
    schema = "epoch int, train_mae double, test_mae double"
    fine_tuned = replace(network, weights=network.weights | head_weights)
    return fine_tuned, create_local_df(waveforms.sparkSession, history, schema)


def with_hidden_outputs(waveforms: DataFrame, network: Network) -> DataFrame:
    """Replace ``wave`` with ``hidden``, the dense layer's activations, so the frozen layers run only once."""
    return waveforms.select(
        *SEGMENT_KEY,
        map_rows(network.hidden, "wave", "array<double>").alias("hidden"),
        LABEL,
    )


def loss_gradients(
    network: Network, waves: np.ndarray, labels: np.ndarray, dropout_mask: np.ndarray
) -> tuple[float, dict[str, np.ndarray]]:
    """Compute a mini-batch's mean absolute error and its gradient with respect to every weight."""
    weights = network.weights
    conv1, *conv1_cache = network.convolve("conv1", network.scaled(waves))
    conv2, *conv2_cache = network.convolve("conv2", conv1)
    hidden = network.dense(conv2) * dropout_mask
    output = network.output(hidden)

    d_output = (np.sign(output - labels) / len(labels)).astype(hidden.dtype)
    d_dense = np.outer(d_output, weights["out_weight"]) * dropout_mask * (hidden > 0)
    gradients = {
        "out_weight": d_output @ hidden,
        "out_bias": d_output.sum(keepdims=True),
        "dense_weight": d_dense.T @ conv2.reshape(len(labels), -1),
        "dense_bias": d_dense.sum(axis=0),
    }

    def backprop_conv_pool(
        layer: str, d_pooled: np.ndarray, windows: np.ndarray, responses: np.ndarray
    ) -> np.ndarray:
        """Backpropagate through max pooling and record the layer's weight and bias gradients.

        Tied maxima share the gradient equally. Overwrites ``responses`` to reuse its buffer.
        """
        d_responses = np.equal(responses, responses.max(axis=0), out=responses)
        d_responses *= d_pooled.reshape(responses.shape[1:]) / d_responses.sum(axis=0)
        gradients[f"{layer}_weight"] = (d_responses.swapaxes(1, 2) @ windows).sum(
            axis=0
        )
        gradients[f"{layer}_bias"] = d_pooled.sum(axis=(0, 1))
        return d_responses

    d_conv2 = (d_dense @ weights["dense_weight"]).reshape(conv2.shape) * (conv2 > 0)
    d_unpooled = (
        backprop_conv_pool("conv2", d_conv2, *conv2_cache)
        .swapaxes(0, 1)
        .reshape(-1, conv2.shape[2])
    )
    d_conv1 = np.zeros_like(conv1)
    channels = conv1.shape[2]
    for tap, tap_weight in enumerate(
        weights["conv2_weight"].reshape(conv2.shape[2], -1, channels).swapaxes(0, 1)
    ):
        d_tap = (d_unpooled @ tap_weight).reshape(len(labels), -1, channels)
        d_conv1[:, tap : tap + d_tap.shape[1]] += d_tap
    backprop_conv_pool("conv1", d_conv1 * (conv1 > 0), *conv1_cache)
    return float(np.abs(output - labels).mean()), gradients


def _initial_network(
    settings: Settings, scale_mean: float, scale_std: float, mean_label: float
) -> Network:
    """Initialise a network with Glorot-uniform weights, zero hidden biases and the mean label as the output bias."""
    options = settings.network
    rng = np.random.default_rng(settings.seed)
    weights = {}

    def add_layer(name: str, n_outputs: int, kernel_size: int, n_inputs: int) -> None:
        limit = math.sqrt(6 / (kernel_size * (n_inputs + n_outputs)))
        weights[f"{name}_weight"] = rng.uniform(
            -limit, limit, (n_outputs, kernel_size * n_inputs)
        )
        weights[f"{name}_bias"] = np.zeros(n_outputs)

    length, channels = settings.segment_size, 1
    for name, filters, kernel_size, pool_size in zip(
        ("conv1", "conv2"), options.filters, options.widths, options.pools
    ):
        add_layer(name, filters, kernel_size, channels)
        length = (length - kernel_size + 1) // pool_size
        channels = filters
    if length < 1:
        raise NotEnoughDataError(
            f"Segments of {settings.segment_size} samples are too short for the network's layers"
        )
    add_layer("dense", options.dense_units, 1, length * channels)
    add_layer("out", 1, 1, options.dense_units)
    weights.update(out_weight=weights["out_weight"][0], out_bias=np.array([mean_label]))
    return Network("waveform_network", scale_mean, scale_std, options.pools, weights)


def _shuffle_into_shards(
    train: DataFrame, n_train: int, settings: Settings
) -> DataFrame:
    """Shuffle the training waveforms into a fixed number of shards, independent of data and cluster size."""
    n_shards = settings.network.shards
    recommended_shards = math.ceil(
        n_train * settings.segment_size / _MAX_SAMPLES_PER_SHARD
    )
    if recommended_shards > n_shards:
        logger.warning(
            "Training in only %d tasks; set network.shards to %d or more for this data",
            n_shards,
            recommended_shards,
        )
    hashed_df = train.select(
        "wave", LABEL, xxhash64(lit(settings.seed), *SEGMENT_KEY).alias("draw")
    )
    return materialize(
        hashed_df.repartition(n_shards, "draw")
        .sortWithinPartitions("draw")
        .drop("draw")
    )


def _train_on_shard(
    network: Network,
    adam: Adam,
    settings: Settings,
    epoch: int,
    batches: Iterator[pa.RecordBatch],
) -> np.ndarray:
    """Train on a shard for one epoch.

    Returns the mean loss, step count, parameters and Adam moments, all multiplied by the shard size.
    """
    options = settings.network
    rng = np.random.default_rng([settings.seed, epoch, TaskContext.get().partitionId()])
    n_rows, total_loss = 0, 0.0
    for waves, labels in _mini_batches(batches, options.batch_size, rng):
        keep_mask = rng.random((len(labels), options.dense_units)) >= options.dropout
        dropout_mask = keep_mask.astype(np.float32) / (1 - options.dropout)
        loss, gradients = loss_gradients(
            _with_parameters(network, adam.parameters), waves, labels, dropout_mask
        )
        adam = adam.step(_flatten(network, gradients), options.learning_rate)
        n_rows = n_rows + len(labels)
        total_loss = total_loss + loss * len(labels)
    return np.append(
        total_loss, np.concatenate([[adam.steps], *adam[:3]], dtype=np.float64) * n_rows
    )


def _mini_batches(
    batches: Iterator[pa.RecordBatch], size: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield mini-batches, shuffling within each Arrow batch so the whole shard never has to fit in memory."""
    buffer = []
    for batch in batches:
        waves = as_matrix(batch.column("wave"))
        labels = batch.column(LABEL).to_numpy()
        for i in rng.permutation(len(labels)):
            buffer.append((waves[i], labels[i]))
            if len(buffer) == size:
                yield tuple(map(np.array, zip(*buffer)))
                buffer = []
    if buffer:
        yield tuple(map(np.array, zip(*buffer)))


def _output_layer_sums(
    parameters: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    """Return the train and test row counts, their summed absolute errors, and the summed training gradient."""
    sums = np.zeros(4 + len(parameters))
    for batch in batches:
        inputs = np.column_stack(
            [as_matrix(batch.column("hidden")), np.ones(len(batch))]
        )
        error = inputs @ parameters - batch.column(LABEL).to_numpy()
        is_train = batch.column("is_train").to_numpy(zero_copy_only=False)
        masks = np.array([is_train, ~is_train], dtype=np.float64)
        sums += np.concatenate(
            [
                masks.sum(axis=1),
                masks @ np.abs(error),
                (np.sign(error) * is_train) @ inputs,
            ]
        )
    return sums


def _flatten(network: Network, arrays: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([arrays[name].ravel() for name in network.weights])


def _with_parameters(network: Network, parameters: np.ndarray) -> Network:
    chunks = np.split(
        parameters, np.cumsum([weight.size for weight in network.weights.values()])[:-1]
    )
    weights = {
        name: chunk.reshape(weight.shape)
        for (name, weight), chunk in zip(network.weights.items(), chunks)
    }
    return replace(network, weights=weights)
