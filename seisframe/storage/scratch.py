"""Intermediate results stored in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, expr

from seisframe.errors import StorageError
from seisframe.storage import files
from seisframe.storage.tables import WIDE_ROW_OPTIONS


class _ScratchScope(threading.local):
    """Thread-local cleanup stack of the innermost ``scratch_scope``. Its state is not serialized with task closures."""

    made: ExitStack | None = None

    def __reduce__(self) -> tuple:
        return type(self), ()


_scope = _ScratchScope()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch data that the current thread created inside the ``with`` block.

    DataFrames that read this data must not be used after the block exits. Scopes can be nested.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(setattr, _scope, "made", _scope.made)
        _scope.made = cleanup_stack
        yield


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder scoped to the current ``scratch_scope``, or to the application if there is none."""
    folder = files.TemporaryFolder(spark, _get_checkpoint_dir(spark), purpose)
    return _scope.made.enter_context(folder) if _scope.made else folder.path


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage and preserving its partitioning."""
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(
            files.TemporaryFolder(spark, _get_checkpoint_dir(spark), "checkpoints").path
        )
    checkpointed_df = frame.checkpoint()
    if _scope.made:
        checkpoint_file = (
            checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile()
        )
        if checkpoint_file.isDefined():
            _scope.made.callback(files.remove_own, spark, checkpoint_file.get())
    return checkpointed_df


def stage(frame: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and read it back, using the ``reader`` session if given.

    Prefer this to ``materialize`` for large or wide data when later passes read only a few columns.
    """
    return _write_and_read(
        frame,
        create_scratch_folder(frame.sparkSession, "staged"),
        reader or frame.sparkSession,
    )


def stage_and_count(frame: DataFrame, condition: str = "true") -> tuple[DataFrame, int]:
    """Stage a DataFrame and count the rows matching ``condition`` during the write, avoiding a second scan."""
    observation = Observation()
    staged_df = stage(
        frame.observe(observation, count_if(expr(condition)).alias("n_rows"))
    )
    return staged_df, observation.get["n_rows"]


def stage_and_cleanup(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Stage the DataFrame returned by ``build``, then delete the intermediate scratch data used to compute it."""
    folder = create_scratch_folder(spark, "staged")
    with scratch_scope():
        return _write_and_read(build(), folder, spark)


@contextmanager
def briefly_staged(
    frame: DataFrame, reader: SparkSession, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Stage a DataFrame for the duration of a ``with`` block. Intended for jobs that stage data repeatedly."""
    with files.TemporaryFolder(reader, _get_checkpoint_dir(reader), "staged") as folder:
        yield _write_and_read(frame, folder, reader, partition_by)


def _write_and_read(
    frame: DataFrame,
    folder: str,
    reader: SparkSession,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    path = files.join(folder, "rows")
    frame.write.options(**WIDE_ROW_OPTIONS).parquet(
        path, partitionBy=list(partition_by)
    )
    return reader.read.schema(frame.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise StorageError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="seisframe-"))
    return sc.getCheckpointDir()
