"""Sample storage bucketed by segment, so that samples are shuffled only once, at ingestion.

The store is a bucketed Parquet table: all samples of a segment go to the same bucket, sorted by sample index,
regardless of which load added them. Features, waveforms and the inventory are computed per bucket.

Each load is a folder with its samples and a file manifest. It is written to a staging folder and committed
atomically with a rename. Only one job may add loads at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from seisframe.columns import AMPLITUDE, LABEL, SEGMENT_KEY
from seisframe.errors import StorageError
from seisframe.operators.segments import segment_features, segment_waveforms
from seisframe.session import create_local_df
from seisframe.storage import files

_SAMPLES_SCHEMA = f"run_id long, segment_id long, sample_idx long, {AMPLITUDE} smallint, {LABEL} double, file_no long"
_FILES_SCHEMA = (
    "run_id long, file_no long, sort_key string, file_name string, n_samples long"
)
_SORT_COLUMNS = (*SEGMENT_KEY, "sample_idx")


@dataclass(frozen=True)
class SampleStore:
    """A bucketed store of fixed-size segments. Queries run one task per bucket."""

    spark: SparkSession
    path: str
    segment_size: int
    n_buckets: int

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> SampleStore | None:
        """Open the store at ``path``, or return None if it does not exist."""
        for marker in files.glob_paths(spark, path, "layout/segment_size=*,buckets=*"):
            return cls(
                spark, path, *map(int, re.findall(r"\d+", marker.rsplit("/", 1)[1]))
            )
        return None

    @classmethod
    def find_or_create(
        cls, spark: SparkSession, path: str, segment_size: int, n_buckets: int
    ) -> SampleStore:
        """Open the store at ``path`` or create an empty one. An existing store keeps its bucket count."""
        if not (store := cls.find(spark, path)):
            files.make_folder(
                spark,
                files.join(
                    path, "layout", f"segment_size={segment_size},buckets={n_buckets}"
                ),
            )
            return cls(spark, path, segment_size, n_buckets)
        if store.segment_size != segment_size:
            raise StorageError(
                f"The store at '{path}' keeps segments of {store.segment_size}, not {segment_size}"
            )
        return store

    def add(
        self, manifest: DataFrame, samples: DataFrame, counts: DataFrame | None = None
    ) -> None:
        """Append a load, consisting of a file manifest and samples tagged with their ``file_no``.

        ``counts`` has ``n_samples`` by ``run_id`` and ``file_no``. If omitted, the load is read back to compute it.
        """
        target_path = files.join(self.path, "loads", f"{len(self._loads()):08d}")
        segment_id_expr = f"sample_idx div {self.segment_size} AS segment_id"
        segmented = samples.selectExpr(
            "run_id", segment_id_expr, "sample_idx", AMPLITUDE, LABEL, "file_no"
        )
        writer = segmented.repartition(self.n_buckets, *SEGMENT_KEY).write.bucketBy(
            self.n_buckets, *SEGMENT_KEY
        )
        with files.TemporaryFolder(self.spark, self.path, "_incoming") as temp_dir:
            staging_path = files.qualify_path(self.spark, files.join(temp_dir, "load"))
            with self._external_table() as table_name:
                writer.sortBy(*_SORT_COLUMNS).saveAsTable(
                    table_name, "parquet", path=files.join(staging_path, "samples")
                )
            if counts is None:
                staged_samples = self._read(_SAMPLES_SCHEMA, [staging_path], "samples")
                counts = staged_samples.groupBy("run_id", "file_no").agg(
                    count("*").alias("n_samples")
                )
            file_metadata = manifest.select(
                "run_id", "file_no", "sort_key", "file_name"
            )
            files_with_counts = file_metadata.join(
                counts, ["run_id", "file_no"], "left"
            ).fillna(0, "n_samples")
            files_with_counts.write.parquet(files.join(staging_path, "files"))
            if files.exists(self.spark, target_path):
                raise StorageError(
                    f"Another job added a load to '{self.path}' meanwhile; run this one again"
                )
            files.move(self.spark, staging_path, target_path)

    def repacked(self, path: str, n_buckets: int) -> SampleStore:
        """Compact all loads into one in a new store, with one sorted file per bucket. This store is unchanged.

        The file manifest is copied too, so ingestion can resume in the new store. An interrupted copy can be retried.
        """
        target_store = SampleStore.find_or_create(
            self.spark, path, self.segment_size, n_buckets
        )
        if target_store._loads() or target_store.n_buckets != n_buckets:
            raise StorageError(
                f"There is another sample store at '{path}'; repack into a new folder"
            )
        if load_paths := self._loads():
            target_store.add(
                self._read(_FILES_SCHEMA, load_paths, "files"),
                self._read(_SAMPLES_SCHEMA, load_paths, "samples"),
            )
        return target_store

    def size_in_bytes(self) -> int:
        """Return the total size of all loads."""
        return sum(
            files.size_in_bytes(self.spark, load_path) for load_path in self._loads()
        )

    def loaded_files(self) -> DataFrame:
        """Return one row per ingested file, with ``n_samples`` and the ``sort_key`` that identifies it in its run."""
        return self._read(_FILES_SCHEMA, self._loads(), "files")

    def samples(self) -> DataFrame:
        """Read all samples as a table bucketed by ``run_id`` and ``segment_id``."""
        if not self._loads():
            return create_local_df(self.spark, [], _SAMPLES_SCHEMA)
        location = files.join(
            files.qualify_path(self.spark, self.path), "loads", "*", "samples"
        )
        bucket_cols = ", ".join(SEGMENT_KEY)
        sort_cols = ", ".join(_SORT_COLUMNS)
        bucket_spec = f"CLUSTERED BY ({bucket_cols}) SORTED BY ({sort_cols}) INTO {self.n_buckets} BUCKETS"
        with self._external_table() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({_SAMPLES_SCHEMA}) USING parquet {bucket_spec} LOCATION ?",
                [location],
            )
            return self.spark.table(table_name)

    def features(self, extra: Mapping[str, Column] | None = None) -> DataFrame:
        """Compute ``segment_features`` over the stored samples."""
        return segment_features(
            self._as_stored(), self.segment_size, extra, within=["stored_as"]
        )

    def waveforms(self) -> DataFrame:
        """Compute ``segment_waveforms`` over the stored samples."""
        return segment_waveforms(
            self._as_stored(), self.segment_size, within=["stored_as"]
        )

    def inventory(self) -> DataFrame:
        """Return one summary row per non-empty segment, including incomplete and corrupt segments.

        Each row has the sample, amplitude and label counts, the file numbers of the first and last samples, and
        the last sample's label. ``checksum`` weights each amplitude by its 1-based position in the segment.
        """
        size = self.segment_size
        agg_exprs = {
            "n_samples": "count(*)",
            "n_amplitudes": f"count({AMPLITUDE})",
            "n_labels": f"count({LABEL})",
            "is_full": f"count({AMPLITUDE}) = {size}",
            "first_file_no": "min(file_no)",
            "last_file_no": "max(file_no)",
            "checksum": f"coalesce(sum({AMPLITUDE} * (sample_idx % {size} + 1)), 0)",
            LABEL: f"max_by({LABEL}, sample_idx)",
        }
        return (
            self.samples()
            .groupBy(*SEGMENT_KEY)
            .agg(*[expr(sql).alias(name) for name, sql in agg_exprs.items()])
        )

    def _as_stored(self) -> DataFrame:
        return self.samples().withColumnRenamed("segment_id", "stored_as")

    def _loads(self) -> list[str]:
        return files.glob_paths(self.spark, self.path, "loads/[0-9]*")

    def _read(self, schema: str, load_paths: list[str], table: str) -> DataFrame:
        if not load_paths:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *[files.join(load_path, table) for load_path in load_paths]
        )

    @contextmanager
    def _external_table(self) -> Iterator[str]:
        """Yield a temporary table name, since bucketing requires the catalog. Dropping the table keeps its files."""
        table_name = f"seisframe_samples_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
