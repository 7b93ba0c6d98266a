"""Tests for the physical plan properties that the operators rely on at scale."""

import re

import pytest

from seisframe.operators import cleaning, partitioning, runs
from seisframe.operators.chunks import chunk_features, chunk_waveforms
from seisframe.plans import catalog, failure_time, forest, signal, waveforms
from seisframe.sources.catalog_csv import parse_catalog_records, read_catalog_blocks
from seisframe.sources.signal_csv import read_signal_blocks, signal_chunks
from seisframe.sources.tables import read_table, table_path
from tests.helpers import with_row_counter


@pytest.fixture
def plan_of(conf, capsys):
    conf("spark.sql.debug.maxToStringFields", 1_000)
    conf("spark.sql.maxMetadataStringLength", 10_000)

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [signal.segment_features, waveforms.waveform_max_pool, signal.top_spike_segments],
)
def test_samples_are_scanned_once_and_hash_aggregated_before_any_shuffle(
    spark, tiny_tables, plan_of, query
):
    plan = plan_of(query(spark, tiny_tables))
    first_stage = plan.rsplit("Exchange", 1)[1]
    assert (
        plan.count("FileScan") == 1
        and " HashAggregate" in first_stage
        and "Window" not in plan
    )


def test_cleaning_prunes_columns_and_parses_each_date_once(spark, tiny_tables, plan_of):
    plan = plan_of(catalog.epicentre_grid(spark, tiny_tables))
    assert (
        len(re.findall(r"RLIKE\(time_text", plan)) == 1
        and "event_code" not in plan
        and "row_id" not in plan
    )


def test_cleaning_splits_each_csv_line_once(spark, tiny_tables, plan_of):
    records = parse_catalog_records(
        read_catalog_blocks(spark, table_path(tiny_tables, "catalog_files"))
    )
    assert plan_of(cleaning.clean_events(records, keep=[])).count("split(line") == 1


@pytest.mark.parametrize("cut", [chunk_features, chunk_waveforms])
def test_signal_text_is_read_and_parsed_once(spark, tiny_tables, plan_of, cut):
    blocks = read_signal_blocks(spark, table_path(tiny_tables, "signal_files"))
    instrumented_df, n_blocks_read = with_row_counter(blocks)
    segments = cut(signal_chunks(instrumented_df), 1_500)
    assert (
        segments.collect()
        and n_blocks_read.value == blocks.count()
        and "Python" not in plan_of(segments)
    )


def test_concat_runs_uses_two_scans_and_no_sort(spark, odd_tables, plan_of):
    samples = read_table(spark, odd_tables, "acoustic_samples")
    instrumented_df, n_rows_read = with_row_counter(samples)
    concat_df = runs.concat_runs(instrumented_df)
    assert (
        concat_df.toArrow()
        and n_rows_read.value == 2 * samples.count()
        and "Sort" not in plan_of(concat_df)
    )


def test_epicentre_sample_cleans_catalog_once(spark, tiny_tables, plan_of):
    assert "date_text" not in plan_of(catalog.epicentre_sample(spark, tiny_tables))


@pytest.mark.parametrize(
    "query", [forest.saved_forest_metrics, failure_time.saved_model_comparison]
)
def test_models_are_applied_in_one_pass_without_a_join(
    spark, tiny_tables, plan_of, query
):
    plan = plan_of(query(spark, tiny_tables))
    assert (
        plan.count("ArrowEvalPython") == plan.count("FileScan") == 1
        and "Join" not in plan
    )


def test_window_group_limit_applies_before_shuffle(spark, tiny_tables, plan_of):
    revisions = cleaning.latest_revisions(
        read_table(spark, tiny_tables, "quake_catalog")
    )
    for df in (revisions, catalog.epicentre_sample(spark, tiny_tables)):
        assert re.search(r"WindowGroupLimit .*Partial", plan_of(df))


def test_example_segment_filter_is_pushed_down_to_scan(spark, tiny_tables, plan_of):
    assert re.search(
        r"PushedFilters: .*EqualTo\(run_id",
        plan_of(waveforms.example_waveforms(spark, tiny_tables)),
    )


def test_lookup_is_broadcast_only_when_small(spark, plan_of):
    def get_join_plan(n_rows: int) -> str:
        return plan_of(
            spark.range(10).join(
                partitioning.broadcast_if_small(spark.range(5), n_rows), "id"
            )
        )

    assert "BroadcastHashJoin" in get_join_plan(
        1_000
    ) and "SortMergeJoin" in get_join_plan(10**9)
