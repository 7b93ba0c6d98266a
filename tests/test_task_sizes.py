"""What one task or Python worker holds stays bounded as a signal grows. The signals are made up for the tests."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf, when

from seisframe.config import NetworkSettings, Settings
from seisframe.jobs import failure_time, ingest
from seisframe.jobs.exports import export_features
from seisframe.models import network, network_training
from seisframe.operators.segments import with_wave_totals
from seisframe.operators.trailing import detrend
from seisframe.plans import signal
from seisframe.sources import signal_csv, text_blocks
from seisframe.sources.samples import read_features, read_samples, read_waveforms
from seisframe.sources.tables import table_path
from seisframe.storage.sample_store import SampleStore
from tests.helpers import collect_sorted
from tests.test_csv_sources import HEADER, write


@pytest.fixture
def long_lines(spark, tmp_path, monkeypatch):
    """Return a folder with 6 MB of signal files read by one task, and patch the parser to reject batches over 2 MB."""
    content_expr = (
        f"'{HEADER}\\n' || repeat('1,0.5' || space(1000) || '\\n', 100) AS content"
    )
    files_df = spark.range(60, numPartitions=1).selectExpr(
        "id AS file_id", "0L AS run_id", "id AS file_no", content_expr
    )
    files_df.write.parquet(table_path(str(tmp_path), "signal_files"))
    original_parse = signal_csv.parse_samples

    @arrow_udf("string")
    def check_size(texts: pa.Array) -> pa.Array:
        if texts.nbytes > 2 << 20:
            raise MemoryError(f"A batch of {texts.nbytes} bytes")
        return texts

    monkeypatch.setattr(
        signal_csv,
        "parse_samples",
        lambda text, label_first: original_parse(check_size(text), label_first),
    )
    monkeypatch.setattr(text_blocks, "spread", lambda blocks, key, source: blocks)
    return str(tmp_path)


def test_files_are_validated_in_small_batches(spark, long_lines):
    report = signal.signal_file_check(spark, long_lines)
    assert (
        report.sparkSession is spark
        and collect_sorted(report.select("n_samples", "is_valid")) == [(100, True)] * 60
    )


def test_features_are_parsed_in_small_batches(spark, long_lines):
    features = read_features(spark, table_path(long_lines, "signal_files"), 1_500)
    assert collect_sorted(features.select("segment_id", "mean")) == [
        (i, 1.0) for i in range(4)
    ]


def test_waveforms_are_parsed_in_small_batches(spark, long_lines):
    waveforms = read_waveforms(spark, table_path(long_lines, "signal_files"), 1_500)
    assert collect_sorted(waveforms.select("wave")) == [([1] * 1_500,)] * 4


def test_exported_features_are_parsed_in_small_batches(spark, long_lines, tmp_path):
    source = table_path(long_lines, "signal_files")
    settings = Settings(segment_size=1_500)
    lines = export_features(spark, source, str(tmp_path / "out"), settings)
    assert collect_sorted(lines.select("line_no", "mean")) == [
        (i, 1.0) for i in range(4)
    ]


def test_waveforms_are_scored_in_small_batches(spark, tmp_path, monkeypatch):
    @arrow_udf("boolean")
    def check_size(waves: pa.Array) -> pa.Array:
        if waves.nbytes > 2 << 20:
            raise MemoryError(f"A batch of {waves.nbytes} bytes")
        return waves.is_valid()

    for module in (failure_time, network_training):
        monkeypatch.setattr(
            module,
            "network_prediction",
            lambda n: when(check_size("wave"), network.network_prediction(n)),
        )
    wave_expr = "array_repeat(smallint(id % 7), 1500) AS wave"
    columns = (
        "0L AS run_id",
        "id AS segment_id",
        wave_expr,
        "double(id % 7) AS time_to_failure",
    )
    waveforms = with_wave_totals(
        spark.range(2_000, numPartitions=1).selectExpr(*columns)
    )
    monkeypatch.setattr(failure_time, "read_waveforms", lambda *_, strict: waveforms)
    settings = Settings(
        segment_size=1_500, test_share=0.5, network=NetworkSettings(epochs=1)
    )
    predictions = failure_time.train_network(spark, "unread", str(tmp_path), settings)
    assert (
        predictions.sparkSession is spark
        and predictions.filter("predicted IS NOT NULL").count() == 2_000
    )


def test_exported_lines_are_read_in_small_batches_regardless_of_session_config(
    spark, conf, tmp_path
):
    conf("spark.sql.execution.arrow.maxRecordsPerBatch", 1_000_000)
    write(tmp_path / "0.csv", "mean" + "\n1.5" * 25_000)
    blocks = text_blocks.read_folder_blocks(spark, str(tmp_path))
    block_sizes = blocks.selectExpr(
        "first_line", "regexp_count(text, '1.5') AS n_lines"
    )
    assert collect_sorted(block_sizes) == [(0, 9_999), (9_999, 10_000), (19_999, 5_001)]


def test_subfolder_listing_task_count_is_bounded(spark, tmp_path):
    sc = spark.sparkContext
    n_runs = 40 + 4 * sc.defaultParallelism
    for run_id in range(n_runs):
        write(tmp_path / str(run_id) / "0.csv", f"{HEADER}\n1,1\n")
    tracker = sc.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        assert (
            len(text_blocks.read_lines(spark, [str(tmp_path)]).inputFiles()) == n_runs
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    stages = [
        stage
        for job in tracker.getJobIdsForGroup("listing")
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        0
        < sum(tracker.getStageInfo(stage).numTasks for stage in stages)
        <= 4 * sc.defaultParallelism
    )


@pytest.fixture
def many_files(spark, conf, tmp_path, request):
    """Return a folder with 40 sample files that Spark would scan in a single task under the session config."""
    spark.conf.set("spark.sql.files.minPartitionNum", 1)
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.files.minPartitionNum"))
    conf("spark.sql.files.openCostInBytes", "2m")
    columns = (
        "0L AS run_id",
        "id AS sample_idx",
        "smallint(id % 7) AS acoustic_data",
        "1D AS time_to_failure",
    )
    path = table_path(str(tmp_path), "acoustic_samples")
    spark.range(6_000, numPartitions=40).selectExpr(*columns).write.parquet(path)
    return str(tmp_path)


def test_detrend_sort_partition_count_matches_input(spark, many_files):
    assert (
        signal.detrended_segment_features(spark, many_files).rdd.getNumPartitions()
        == 10
    )


def test_samples_for_sketches_are_read_and_sorted_in_small_partitions(
    spark, many_files
):
    samples = read_samples(spark, table_path(many_files, "acoustic_samples"))
    assert (
        samples.rdd.getNumPartitions()
        == detrend(samples, 5).rdd.getNumPartitions()
        == 10
    )


def test_bucket_count_scales_with_sample_count_regardless_of_compression(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ingest, "_SAMPLES_PER_BUCKET", 10)
    write(tmp_path / "raw" / "0.csv", HEADER + "\n1,1" * 200)
    old_store = ingest.ingest_new_files(
        spark, str(tmp_path / "raw"), str(tmp_path / "old"), Settings(segment_size=100)
    )
    assert (
        ingest.repack_store(spark, old_store.path, str(tmp_path / "new")).count() == 2
    )
    assert (
        old_store.n_buckets,
        SampleStore.find(spark, str(tmp_path / "new")).n_buckets,
    ) == (16, 20)


def test_aggregates_are_computed_on_small_splits(spark, conf, many_files):
    conf("spark.sql.adaptive.enabled", "false")
    conf("spark.sql.shuffle.partitions", 1)
    assert (
        "(10) MapPartitionsRDD"
        in signal.segment_shape_features(spark, many_files).rdd.toDebugString().decode()
    )
