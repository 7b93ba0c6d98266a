"""Command-line interface with one subcommand per job, each reading ``--input`` and writing to ``--output``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from seisframe.config import Settings
from seisframe.deployment.pipelines import get_source_table, load_pipeline
from seisframe.errors import SeisframeError
from seisframe.jobs import (
    catalog,
    deployment,
    detection,
    detrended,
    early_warning,
    exports,
    extended_features,
    failure_time,
    forest,
    ingest,
    scoring,
    signal,
)
from seisframe.jobs.daily_features import DailyFeatureCache
from seisframe.models.boosting import load_boosting
from seisframe.models.forest import load_forest
from seisframe.models.network import load_network
from seisframe.plans.registry import all_queries
from seisframe.session import build_session
from seisframe.sources.samples import read_waveforms
from seisframe.sources.tables import read_with_schema
from seisframe.storage.tables import write_table
from seisframe.streaming import catalog as live_catalog
from seisframe.streaming import signal as live_signal
from seisframe.streaming.bounded_wait import live_lateness
from seisframe.streaming.extended import live_extended_features
from seisframe.streaming.feeds import read_csv_file_stream, read_parquet_stream
from seisframe.streaming.live_job import LiveJob
from seisframe.streaming.scoring import live_pipeline_scores
from seisframe.streaming.segmenter import saved_open_segments
from seisframe.streaming.state import state_sizes
from seisframe.streaming.windows import (
    live_monitor,
    live_window_features,
    saved_open_windows,
)

_PREVIEW_ROWS = 10
_SETTING_OPTIONS = (
    "segment_size",
    "seed",
    "test_share",
    "strict",
    "loose_dates",
    "warning_seconds",
)
# Maps each job parameter that takes a saved model path to its CLI option and help text.
_MODEL_PATH_OPTIONS = {
    "model_path": ("--model", "the saved model"),
    "boosting_path": ("--boosting-model", "the saved boosted trees"),
    "network_path": ("--network-model", "the saved network"),
}


def _compare_models(
    spark: SparkSession, input_path: str, output_dir: str, settings: Settings
) -> DataFrame:
    """Train boosted trees and the network on the same segments and compare their test metrics."""
    waveforms = read_waveforms(
        spark, input_path, settings.segment_size, strict=settings.strict
    )
    return failure_time.compare_models(waveforms, output_dir, settings)


def _upsert_revisions(
    spark: SparkSession, input_path: str, output_dir: str, _: Settings
) -> DataFrame:
    """Upsert a Parquet batch of catalog reports, keeping the latest report per event."""
    return catalog.upsert_revisions(
        read_with_schema(spark, input_path, "quake_catalog"), output_dir
    )


def _refresh_features(
    spark: SparkSession, input_path: str, output_dir: str, settings: Settings
) -> DataFrame:
    """Merge each completed day from a Parquet table of signal chunks into the daily feature table."""
    cache = DailyFeatureCache(spark, output_dir, settings.segment_size)
    return cache.refresh(
        read_with_schema(spark, input_path, "signal_chunks"),
        before=datetime.now(timezone.utc).date(),
    )


_JOBS: dict[str, Callable[..., DataFrame]] = {
    "load-catalog": catalog.load_catalog,
    "export-catalog": exports.export_catalog,
    "upsert-revisions": _upsert_revisions,
    "explore-catalog": catalog.explore_catalog,
    "decluster": detection.decluster_catalog,
    "train-forest": forest.train_tuned_forest,
    "score-catalog": scoring.score_catalog,
    "index-signal": signal.index_signal,
    "ingest-signal": ingest.ingest_signal,
    "repack-store": ingest.repack_store,
    "extend-features": extended_features.extend_features,
    "try-features": extended_features.try_features,
    "cache-features": signal.cached_features,
    "export-features": exports.export_features,
    "refresh-features": _refresh_features,
    "load-waveforms": signal.load_waveforms,
    "explore-signal": signal.explore_signal,
    "detrend-features": detrended.extract_detrended_features,
    "sketch-signal": detrended.sketch_signal,
    "find-bursts": detection.catalog_bursts,
    "train-boosting": failure_time.train_boosting,
    "train-network": failure_time.train_network,
    "compare-models": _compare_models,
    "score-features": scoring.score_features,
    "score-waveforms": scoring.score_waveforms,
    "backtest-warnings": early_warning.backtest_warnings,
    "deploy-boosting": deployment.deploy_boosting,
    "package-model": deployment.package_model,
    "score": deployment.score_with_pipeline,
}

# Maps each streaming job to (source type, job builder, model loader). The source type is None when it depends on
# the model.
_STREAMS = {
    "clean-events": ("catalog_files", live_catalog.live_clean_events, None),
    "drop-report": ("quake_catalog", live_catalog.live_drop_report, None),
    "forest-scores": ("quake_catalog", live_catalog.live_forest_scores, load_forest),
    "features": ("signal_chunks", live_signal.live_features, None),
    "extended-features": ("signal_chunks", live_extended_features, None),
    "open-segments": ("signal_chunks", live_signal.live_open_segments, None),
    "bounded-wait": ("signal_chunks", live_lateness, None),
    "archive": ("signal_chunks", live_signal.live_archive, None),
    "boosting-scores": (
        "signal_chunks",
        live_signal.live_boosting_scores,
        load_boosting,
    ),
    "network-scores": ("signal_chunks", live_signal.live_network_scores, load_network),
    "error-monitor": ("signal_chunks", live_signal.live_error_monitor, load_boosting),
    "monitor": ("signal_chunks", live_monitor, None),
    "window-features": ("acoustic_samples", live_window_features, None),
    "scores": (None, live_pipeline_scores, load_pipeline),
}

_STATE_VIEWS = {
    "open-segments": saved_open_segments,
    "open-windows": saved_open_windows,
    "sizes": state_sizes,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, preview its result and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "stream" and _STREAMS[args.name][-1] and not args.model:
        parser.error(f"the stream '{args.name}' needs --model")
    try:
        settings = _resolve_settings(args)
    except (OSError, TypeError, ValueError) as error:
        parser.error(f"invalid settings: {error}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("seisframe").setLevel(logging.INFO)
    conf = dict(option.partition("=")[::2] for option in args.conf)
    try:
        args.run(build_session(args.master, conf), args, settings).show(_PREVIEW_ROWS)
    except SeisframeError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--input", required=True, help="the file, folder or table to read"
    )
    common.add_argument(
        "--output", required=True, help="the folder that receives the job's tables"
    )
    common.add_argument("--config", help="a JSON file of settings")
    common.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="e.g. bursts.long_window=800",
    )
    common.add_argument("--segment-size", type=int, help="samples per segment")
    common.add_argument("--seed", type=int, help="seed of all splits and fits")
    common.add_argument(
        "--test-share", type=float, help="share of rows held out for testing"
    )
    common.add_argument(
        "--strict",
        action="store_true",
        default=None,
        help="fail on an invalid raw file",
    )
    common.add_argument(
        "--loose-dates",
        action=argparse.BooleanOptionalAction,
        help="read dates like 'Jan 2 1965'",
    )
    common.add_argument(
        "--warning-seconds",
        type=float,
        help="the predicted time to failure that raises an alarm",
    )
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    common.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark option; repeatable",
    )

    parser = argparse.ArgumentParser(prog="seisframe", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in _JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        command = commands.add_parser(
            name,
            parents=[common],
            help=description.splitlines()[0],
            description=description,
        )
        command.set_defaults(run=_run_job, **dict.fromkeys(_MODEL_PATH_OPTIONS))
        for param, (option, help_text) in _filter_supported_kwargs(
            job, **_MODEL_PATH_OPTIONS
        ).items():
            command.add_argument(option, dest=param, required=True, help=help_text)

    query = commands.add_parser(
        "query",
        parents=[common],
        help="Run a ready-made query over a folder of tables.",
    )
    query.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="one of %(choices)s"
    )
    query.add_argument(
        "--format",
        choices=["parquet", "csv"],
        default="parquet",
        help="format of the result table",
    )
    query.set_defaults(run=_run_query)

    stream = commands.add_parser(
        "stream",
        parents=[common],
        help="Run a live job on a folder in which files arrive.",
    )
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument("--model", help="the saved model, for the jobs that score")
    stream.add_argument(
        "--files-per-batch", type=int, help="the most files to take in one batch"
    )
    stream.add_argument(
        "--follow",
        metavar="INTERVAL",
        help="keep running, e.g. '10 seconds'; else catch up and stop",
    )
    stream.set_defaults(run=_run_stream)

    state = commands.add_parser(
        "state",
        parents=[common],
        help="Read the saved state in a live job's output folder.",
    )
    state.add_argument("name", choices=_STATE_VIEWS)
    state.add_argument(
        "--job",
        default="features",
        help="the name of the table that the live job writes",
    )
    state.add_argument(
        "--batch", type=int, help="the batch after which to look; by default the last"
    )
    state.set_defaults(run=_read_state)
    return parser


def _resolve_settings(args: argparse.Namespace) -> Settings:
    """Return the job or query defaults, overridden by the config file and then by CLI options."""
    func = (
        all_queries()[args.name] if args.command == "query" else _JOBS.get(args.command)
    )
    params = inspect.signature(func).parameters.values() if func else ()
    settings = next(
        (param.default for param in params if isinstance(param.default, Settings)),
        Settings(),
    )
    if args.config:
        settings = settings.with_json(args.config)
    settings = reduce(Settings.with_assignment, args.set, settings)
    overrides = {name: getattr(args, name) for name in _SETTING_OPTIONS}
    return replace(
        settings,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _run_job(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    job = _JOBS[args.command]
    model_paths = {param: getattr(args, param) for param in _MODEL_PATH_OPTIONS}
    return job(
        spark,
        args.input,
        args.output,
        settings,
        **_filter_supported_kwargs(job, **model_paths),
    )


def _run_query(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    query = all_queries()[args.name]
    options = _filter_supported_kwargs(
        query, output_dir=args.output, settings=settings, strict=settings.strict
    )
    return write_table(
        query(spark, args.input, **options),
        args.output,
        args.name,
        file_format=args.format,
    )


def _run_stream(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    job = _build_streaming_job(spark, args, settings)
    if args.follow:
        job.follow(args.follow).awaitTermination()
    else:
        job.catch_up()
    return job.result()


def _build_streaming_job(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> LiveJob:
    table, build, load_model = _STREAMS[args.name]
    model = load_model(spark, args.model) if load_model else None
    if table == "catalog_files":
        stream_df = read_csv_file_stream(spark, args.input, args.files_per_batch)
    else:
        stream_df = read_parquet_stream(
            spark, args.input, table or get_source_table(model), args.files_per_batch
        )
    return build(
        stream_df,
        args.output,
        **_filter_supported_kwargs(
            build, settings=settings, model=model, csv_folder=args.input
        ),
    )


def _read_state(
    spark: SparkSession, args: argparse.Namespace, _: Settings
) -> DataFrame:
    view = _STATE_VIEWS[args.name]
    state_df = view(
        spark,
        args.input,
        **_filter_supported_kwargs(view, job=args.job, batch=args.batch),
    )
    return write_table(state_df, args.output, f"state_{args.name.replace('-', '_')}")


def _filter_supported_kwargs(func: Callable, **kwargs) -> dict:
    """Return the keyword arguments that appear in the signature of ``func``."""
    return {
        name: value
        for name, value in kwargs.items()
        if name in inspect.signature(func).parameters
    }
