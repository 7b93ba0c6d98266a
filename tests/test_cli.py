"""Tests for the CLI and shared configuration."""

import json

import pytest

from seisframe.cli import main
from seisframe.config import BurstSettings, ForestSettings, Settings
from seisframe.sources.tables import table_path


def test_json_config_overrides_only_specified_settings(tmp_path):
    path = tmp_path / "settings.json"
    path.write_text(json.dumps({"seed": 7, "forest": {"candidate_sizes": [3, 5]}}))
    expected = Settings(
        seed=7, max_lag=1, forest=ForestSettings(candidate_sizes=(3, 5))
    )
    assert Settings(max_lag=1).with_json(str(path)) == expected


def test_assignment_overrides_single_setting():
    updated = (
        Settings()
        .with_assignment("bursts.long_window=800")
        .with_assignment("horizon=3 days")
    )
    assert updated == Settings(horizon="3 days", bursts=BurstSettings(long_window=800))


@pytest.mark.parametrize(
    "settings",
    [{"test_share": 1.5}, {"segment_size": 0}, {"sede": 1}, {"forest": {"tres": 1}}],
)
def test_invalid_settings_exit_with_usage_error(tmp_path, capsys, settings):
    path = tmp_path / "settings.json"
    path.write_text(json.dumps(settings))
    with pytest.raises(SystemExit):
        main(
            ["load-catalog", "--input", "in", "--output", "out", "--config", str(path)]
        )
    assert "invalid settings" in capsys.readouterr().err


def test_job_uses_path_and_segment_size_options(spark, tiny_tables, tmp_path):
    input_path = table_path(tiny_tables, "signal_files")
    assert (
        main(
            [
                "load-waveforms",
                "--input",
                input_path,
                "--output",
                str(tmp_path),
                "--segment-size",
                "700",
            ]
        )
        == 0
    )
    summary = spark.read.parquet(str(tmp_path / "waveform_summary")).first()
    assert (
        summary.length == 700
        and summary.n_waveforms
        == spark.read.parquet(str(tmp_path / "waveforms")).count()
    )


@pytest.mark.parametrize(
    ("command", "table", "model", "written"),
    [
        ("explore-catalog", "catalog_files", None, "summary"),
        ("score-catalog", "catalog_files", "forest_trees", "predictions"),
        ("score-features", "acoustic_samples", "boosted_trees", "predictions"),
        ("upsert-revisions", "quake_catalog", None, "current_events/*"),
        ("export-catalog", "catalog_files", None, "drop_report"),
        ("decluster", "catalog_files", None, "mainshocks"),
        ("ingest-signal", "signal_files", None, "waveforms"),
        ("detrend-features", "signal_files", None, "detrended_features"),
        ("find-bursts", "signal_files", None, "bursts"),
        ("refresh-features", "signal_chunks", None, "daily_features/*/*"),
    ],
)
def test_commands_write_output_tables(
    spark, tiny_tables, tmp_path, command, table, model, written
):
    options = [
        "--input",
        table_path(tiny_tables, table),
        "--output",
        str(tmp_path),
        "--segment-size",
        "1500",
    ]
    assert (
        main(
            [
                command,
                *options,
                *(["--model", table_path(tiny_tables, model)] if model else []),
            ]
        )
        == 0
    )
    assert not spark.read.parquet(f"{tmp_path}/{written}").isEmpty()


def test_query_supports_csv_output(spark, tiny_tables, tmp_path):
    assert (
        main(
            [
                "query",
                "catalog_clean",
                "--input",
                tiny_tables,
                "--output",
                str(tmp_path),
                "--format",
                "csv",
            ]
        )
        == 0
    )
    header = (
        next((tmp_path / "catalog_clean").glob("*.csv")).read_text().splitlines()[0]
    )
    assert header == "row_id,epoch_seconds,latitude,longitude,magnitude,depth"


@pytest.mark.parametrize(
    "query", ["segment_features_full_size", "segment_waveforms_full_size"]
)
def test_query_uses_its_default_segment_size(spark, small_tables, tmp_path, query):
    assert (
        main(["query", query, "--input", small_tables, "--output", str(tmp_path)]) == 0
    )
    n_samples = (
        spark.read.parquet(table_path(small_tables, "acoustic_samples"))
        .dropna(subset="acoustic_data")
        .count()
    )
    assert spark.read.parquet(str(tmp_path / query)).count() == n_samples // 150_000 > 0


@pytest.mark.parametrize("query", ["catalog_load_job", "signal_file_index"])
def test_strict_flag_propagates_to_load_queries(
    spark, odd_tables, tmp_path, capsys, query
):
    assert (
        main(
            [
                "query",
                query,
                "--input",
                odd_tables,
                "--output",
                str(tmp_path),
                "--strict",
            ]
        )
        == 1
    )
    assert " file '" in capsys.readouterr().err


def test_backtest_accepts_two_models_and_warning_horizon(spark, tiny_tables, tmp_path):
    input_path, boosting_path, network_path = (
        table_path(tiny_tables, t)
        for t in ("signal_files", "boosted_trees", "saved_network")
    )
    options = [
        "--input",
        input_path,
        "--output",
        str(tmp_path),
        "--segment-size",
        "1500",
        "--warning-seconds",
        "1e9",
    ]
    assert (
        main(
            [
                "backtest-warnings",
                *options,
                "--boosting-model",
                boosting_path,
                "--network-model",
                network_path,
            ]
        )
        == 0
    )
    n_alarms, n_predictions = (
        spark.read.parquet(str(tmp_path / name)).count()
        for name in ("alarms", "predictions")
    )
    assert n_alarms == 2 * n_predictions > 0


def test_stream_processes_available_data_and_stops(spark, tiny_tables, tmp_path):
    feed_dir = str(tmp_path / "feed")
    output_dir = str(tmp_path / "out")
    spark.read.parquet(table_path(tiny_tables, "signal_chunks")).repartition(
        2
    ).write.parquet(feed_dir)
    options = [
        "--input",
        feed_dir,
        "--output",
        output_dir,
        "--segment-size",
        "1500",
        "--files-per-batch",
        "1",
    ]
    assert (
        main(
            [
                "stream",
                "network-scores",
                *options,
                "--model",
                table_path(tiny_tables, "saved_network"),
            ]
        )
        == 0
    )
    assert not spark.read.parquet(f"{output_dir}/network_scores").isEmpty()


def test_missing_input_prints_error_and_returns_nonzero_exit_code(
    spark, tmp_path, capsys
):
    assert (
        main(
            [
                "train-forest",
                "--input",
                str(tmp_path / "nowhere"),
                "--output",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert "No catalog input at" in capsys.readouterr().err
