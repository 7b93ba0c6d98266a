"""Tests that every query expressible in SQL matches its DuckDB reference on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from seisframe.errors import NotEnoughDataError
from seisframe.plans import (
    catalog,
    catalog_sql,
    failure_time,
    failure_time_sql,
    forest,
    forest_sql,
    live,
    live_sql,
    signal,
    signal_sql,
    waveforms,
    waveforms_sql,
)
from tests.helpers import assert_same_rows, run_sql

SQL_BY_QUERY = {
    catalog.catalog_header_check: catalog_sql.HEADER_CHECK,
    catalog.catalog_load_job: catalog_sql.FILE_EVENTS,
    catalog.catalog_timestamps: catalog_sql.TIMESTAMPS,
    catalog.catalog_clean: catalog_sql.CLEAN_EVENTS,
    catalog.catalog_drop_report: catalog_sql.DROP_REPORT,
    catalog.catalog_rejected_rows: catalog_sql.REJECTED_ROWS,
    catalog.catalog_revision_upsert: catalog_sql.LATEST_REVISIONS,
    catalog.catalog_exploration_job: catalog_sql.SUMMARY,
    catalog.catalog_histograms: catalog_sql.HISTOGRAMS,
    catalog.catalog_densities: catalog_sql.DENSITIES,
    catalog.epicentre_grid: catalog_sql.EPICENTRE_GRID,
    catalog.aftershock_sequence_job: catalog_sql.AFTERSHOCK_LINEAGE,
    catalog.catalog_split: catalog_sql.SPLIT,
    catalog.catalog_folds: catalog_sql.FOLDS,
    catalog.catalog_split_summary: catalog_sql.SPLIT_SUMMARY,
    forest.cell_mean_baseline: forest_sql.CELL_MEAN_BASELINE,
    forest.saved_forest_scores: forest_sql.SCORES,
    forest.saved_forest_metrics: forest_sql.METRICS,
    forest.saved_forest_importances: forest_sql.IMPORTANCES,
    forest.actual_vs_predicted_grid: forest_sql.ACTUAL_VS_PREDICTED,
    signal.signal_file_index: signal_sql.INDEXED_SAMPLES,
    signal.signal_file_check: signal_sql.FILE_CHECK,
    signal.signal_run_check: signal_sql.RUN_CHECK,
    signal.chunk_length_check: signal_sql.CHUNK_CHECK,
    signal.segment_features: signal_sql.FEATURES,
    signal.segment_features_full_size: signal_sql.FULL_SIZE_FEATURES,
    signal.segment_features_by_size: signal_sql.FEATURES_BY_SIZE,
    signal.segment_extra_features: signal_sql.SPIKE_STATISTICS,
    signal.segment_shape_features: signal_sql.SHAPE_FEATURES,
    signal.detrended_segment_features: signal_sql.DETRENDED_FEATURES,
    signal.fracture_catalog_job: signal_sql.BURSTS,
    signal.sample_store_job: signal_sql.STORE_INVENTORY,
    signal.store_repack_job: signal_sql.STORE_INVENTORY,
    signal.feature_cache_job: signal_sql.FILE_FEATURES,
    signal.feature_export_job: signal_sql.FEATURE_LINES,
    signal.feature_cache_refresh: signal_sql.DAILY_FEATURES,
    signal.signal_exploration_job: signal_sql.SUMMARY,
    signal.top_spike_segments: signal_sql.TOP_SPIKES,
    signal.label_histogram: signal_sql.LABEL_HISTOGRAM,
    signal.label_density: signal_sql.LABEL_DENSITY,
    signal.volatility_label_grid: signal_sql.VOLATILITY_GRID,
    signal.feature_label_correlation: signal_sql.LABEL_CORRELATIONS,
    signal.precursor_profile: signal_sql.PRECURSOR_PROFILE,
    signal.failure_cycles: signal_sql.FAILURE_CYCLES,
    signal.segment_split: signal_sql.SPLIT,
    signal.segment_split_summary: signal_sql.SPLIT_SUMMARY,
    signal.segment_time_split: signal_sql.TIME_SPLIT,
    waveforms.waveform_load_job: waveforms_sql.FILE_WAVEFORMS,
    waveforms.segment_waveforms_full_size: waveforms_sql.FULL_SIZE_WAVEFORMS,
    waveforms.example_waveforms: waveforms_sql.EXAMPLES,
    waveforms.waveform_scaler: waveforms_sql.SCALER,
    waveforms.waveforms_normalized: waveforms_sql.NORMALIZED,
    waveforms.waveform_max_pool: waveforms_sql.MAX_POOLED,
    waveforms.waveform_convolution: waveforms_sql.FILTER_RESPONSES,
    failure_time.saved_boosting_scores: failure_time_sql.BOOSTING_SCORES,
    failure_time.saved_boosting_curve: failure_time_sql.BOOSTING_CURVE,
    failure_time.saved_boosting_importances: failure_time_sql.BOOSTING_GAINS,
    failure_time.saved_boosting_grid: failure_time_sql.BOOSTING_GRID,
    failure_time.saved_network_scores: failure_time_sql.NETWORK_SCORES,
    failure_time.saved_model_comparison: failure_time_sql.MODEL_COMPARISON,
    failure_time.failure_warning_job: failure_time_sql.WARNING_OUTCOMES,
    live.stream_segment_features: live_sql.FEATURES,
    live.stream_extended_features: live_sql.EXTENDED_FEATURES,
    live.stream_open_segments: live_sql.OPEN_SEGMENTS,
    live.checkpoint_open_segments: live_sql.OPEN_SEGMENTS,
    live.stream_window_features: signal_sql.FEATURES,
    live.live_monitor_job: live_sql.MONITOR_WINDOWS,
    live.stream_late_chunks: live_sql.LATE_CHUNKS,
    live.stream_sample_archive: live_sql.ARCHIVE,
    live.stream_boosting_scores: live_sql.BOOSTING_SCORES,
    live.stream_network_scores: live_sql.NETWORK_SCORES,
    live.stream_error_monitor: live_sql.RUN_ERRORS,
    live.stream_catalog_clean: catalog_sql.FILE_EVENTS,
    live.stream_drop_report: live_sql.MONTHLY_DROP_REPORT,
    live.stream_forest_scores: live_sql.FOREST_SCORES,
}
QUERIES_REQUIRING_FULL_SEGMENT = {
    signal.feature_cache_job,
    signal.feature_export_job,
    waveforms.waveform_load_job,
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since Spark planning and scheduling dominate runtime on small tables."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(query, tables_dir):
        return query(spark, tables_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        (case["query"], case["tables"]): pool.submit(
            run_query, case["query"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables", "empty_tables"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(request, results, query, tables):
    future = results[query, tables]
    if tables == "empty_tables" and query in QUERIES_REQUIRING_FULL_SEGMENT:
        assert isinstance(future.exception(), NotEnoughDataError)
    else:
        assert_same_rows(
            future.result(),
            run_sql(SQL_BY_QUERY[query], request.getfixturevalue(tables)),
        )
