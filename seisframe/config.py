"""Configuration shared by all jobs."""

from __future__ import annotations

import json
from contextlib import suppress
from dataclasses import dataclass, field, replace
from pathlib import Path

SEGMENT_SIZE = 150_000


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for the random forests that predict magnitude and depth.

    Magnitude depends only weakly on time and location, so deep trees would overfit. Each leaf contains
    at least ``min_leaf_events``, and a split must reduce its node's variance by at least ``min_gain_share``
    of the target variance. Each feature is discretized into ``max_bins`` equal-frequency bins.
    """

    n_trees: int = 100
    candidate_sizes: tuple[int, ...] = (10, 20, 50, 100, 200, 500)
    folds: int = 5
    magnitude_levels: int = 4
    depth_levels: int = 8
    min_leaf_events: int = 10
    min_gain_share: float = 0.003
    max_bins: int = 128


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for the boosted trees that predict time to failure from segment features."""

    n_rounds: int = 100
    learning_rate: float = 0.1
    max_depth: int = 5
    max_bins: int = 64


@dataclass(frozen=True)
class NetworkSettings:
    """Hyperparameters for the convolutional network that predicts time to failure from waveforms.

    ``filters``, ``widths`` and ``pools`` have one value for each of the two convolutional layers.
    Training segments are partitioned into ``shards`` that train in parallel, with weights averaged after each
    epoch. The shard count affects the learned weights and is never adjusted automatically; increase it for
    large datasets.
    """

    filters: tuple[int, int] = (16, 32)
    widths: tuple[int, int] = (10, 10)
    pools: tuple[int, int] = (10, 10)
    dense_units: int = 64
    dropout: float = 0.3
    epochs: int = 10
    batch_size: int = 16
    learning_rate: float = 0.001
    shards: int = 4


@dataclass(frozen=True)
class KernelSettings:
    """Hyperparameters for fixed random kernels and the robust linear model fitted on their pooled outputs.

    Training stops when the loss improves by less than ``tolerance`` and warns if it reaches ``max_iterations`` first.
    """

    width: int = 9
    dilations: tuple[int, ...] = (1, 2, 4, 8)
    kernels_per_dilation: int = 6
    tolerance: float = 1e-5
    max_iterations: int = 2_000
    ridge: float = 0.001


@dataclass(frozen=True)
class BurstSettings:
    """Settings for STA/LTA burst detection using mean squared amplitude over short and long trailing windows.

    A sample is active when the short-term average exceeds ``active_ratio`` times the long-term average.
    Consecutive active samples form a burst if the ratio exceeds ``burst_ratio`` at least once.
    """

    short_window: int = 20
    long_window: int = 500
    active_ratio: float = 1.5
    burst_ratio: float = 3.0

    def __post_init__(self) -> None:
        if not (
            0 < self.short_window < self.long_window
            and 0 < self.active_ratio <= self.burst_ratio
        ):
            raise ValueError(
                "Bursts need 0 < short_window < long_window and 0 < active_ratio <= burst_ratio"
            )


@dataclass(frozen=True)
class AftershockSettings:
    """Time and distance limits for classifying a later, weaker event as an aftershock."""

    days: float = 30
    kilometres: float = 100

    def __post_init__(self) -> None:
        if not (self.days > 0 and self.kilometres > 0):
            raise ValueError(
                "The time and distance limits of aftershocks must be positive"
            )


@dataclass(frozen=True)
class MonitorSettings:
    """Settings for sliding windows over arrival time. ``patience`` is the watermark delay for late chunks."""

    window_seconds: float = 5
    step_seconds: float = 1
    patience: str = "1 minute"

    def __post_init__(self) -> None:
        if not 0 < self.step_seconds <= self.window_seconds:
            raise ValueError("The monitor needs 0 < step_seconds <= window_seconds")


@dataclass(frozen=True)
class Settings:
    """All settings that, together with the input, determine a job's result.

    With ``strict``, an invalid raw file fails the job instead of being reported and skipped.
    With ``loose_dates``, catalog jobs also parse dates such as 'Jan 2 1965' or '2.1.65'. A two-digit
    year resolves to the most recent matching year no later than ``latest_year``.

    By default, streaming signal jobs wait for chunks and retain state indefinitely. A ``horizon``
    such as '30 days' bounds that state: jobs drop chunks whose ``received_at`` is that far behind
    the latest in the stream, expire segments that have been idle for that long, and record both in
    the ``dropped`` table. ``max_lag`` is the allowed lateness, in samples, for jobs that measure lateness
    by position. Tables written per micro-batch are compacted to ``max_pieces`` directories.

    A sensor's offset is its mean over the last ``baseline_samples`` positions. Approximate quantiles from sketches
    are within ``rank_error`` of the requested rank. A new sample store has ``store_buckets`` buckets; by
    default, the count is derived from its first input.

    ``extra_features`` are SQL aggregates such as 'kurtosis(acoustic_data) AS kurtosis'. New pipelines train
    on them in addition to the seven standard features, and the extended feature jobs compute them.

    A prediction of at most ``warning_seconds`` raises an alarm, which is timely if a failure occurs within that time.
    """

    seed: int = 42
    test_share: float = 0.2
    segment_size: int = SEGMENT_SIZE
    max_lag: int = 3_000
    horizon: str | None = None
    strict: bool = False
    loose_dates: bool = False
    latest_year: int = 2064
    warning_seconds: float = 2.0
    max_pieces: int = 16
    baseline_samples: int = 2_000
    rank_error: float = 0.005
    store_buckets: int | None = None
    extra_features: tuple[str, ...] = ()
    forest: ForestSettings = field(default_factory=ForestSettings)
    boosting: BoostingSettings = field(default_factory=BoostingSettings)
    network: NetworkSettings = field(default_factory=NetworkSettings)
    kernels: KernelSettings = field(default_factory=KernelSettings)
    bursts: BurstSettings = field(default_factory=BurstSettings)
    aftershocks: AftershockSettings = field(default_factory=AftershockSettings)
    monitor: MonitorSettings = field(default_factory=MonitorSettings)

    def __post_init__(self) -> None:
        if self.segment_size < 1:
            raise ValueError(f"segment_size must be positive, not {self.segment_size}")
        if not 0 < self.test_share < 1:
            raise ValueError(
                f"test_share must lie between 0 and 1, not {self.test_share}"
            )
        if self.max_lag < 0:
            raise ValueError(f"max_lag must not be negative, not {self.max_lag}")
        if self.baseline_samples < 1:
            raise ValueError(
                f"baseline_samples must be positive, not {self.baseline_samples}"
            )

    @property
    def loose_until(self) -> int | None:
        """The cutoff year for free-form dates, or None if free-form parsing is disabled."""
        return self.latest_year if self.loose_dates else None

    def with_json(self, path: str) -> Settings:
        """Override settings from a JSON file, such as ``{"seed": 7, "forest": {"folds": 3}}``."""
        return _apply_overrides(
            self, json.loads(Path(path).read_text(encoding="utf-8"))
        )

    def with_assignment(self, assignment: str) -> Settings:
        """Override one setting from a text such as ``bursts.long_window=800``; the value is JSON, or else a string."""
        key_path, _, value = assignment.partition("=")
        with suppress(json.JSONDecodeError):
            value = json.loads(value)
        for name in reversed(key_path.split(".")):
            value = {name: value}
        return _apply_overrides(self, value)


def _apply_overrides(settings, overrides: dict):
    def convert_value(name: str, value):
        if isinstance(value, dict):
            return _apply_overrides(getattr(settings, name, None), value)
        return tuple(value) if isinstance(value, list) else value

    return replace(
        settings,
        **{name: convert_value(name, value) for name, value in overrides.items()},
    )
