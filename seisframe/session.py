"""SparkSession builder tuned for seisframe jobs, and utilities that work with any session."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Results do not depend on these settings; they only make the jobs faster or easier to run.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # 1 MB of Parquet holds half a million samples, enough to justify a separate task.
    "spark.sql.files.openCostInBytes": "1m",
    # Loads and micro-batches reuse a few hundred generated classes; cache them to avoid recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Streaming jobs keep state for every completed segment; use RocksDB so it is not limited by heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_PARALLEL_ACTIONS = 10
# Python workers hold several copies of each batch and its results in memory, so lower Spark's 64 MB default.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 20)}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName("seisframe").config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone a session with config overrides, without affecting jobs in the original session."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if inherited_conf.get(key) != value:
            # A second ``getOrCreate`` can leave static configs behind, which have no effect and cannot be set.
            with suppress(AnalysisException):
                new_session.conf.set(key, value)
    return new_session


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind a DataFrame to another session in the same application so its actions use that session's config."""
    view_name = f"seisframe_{uuid.uuid4().hex}"
    temp_db = spark.conf.get("spark.sql.globalTempDatabase")
    df.createGlobalTempView(view_name)
    try:
        return spark.table(f"{temp_db}.{view_name}")
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def with_small_arrow_batches(df: DataFrame) -> DataFrame:
    """Bind a DataFrame to a session that limits Arrow batches to 1 MB, regardless of task input size."""
    return bind_to_session(df, clone_session(df.sparkSession, _SMALL_BATCH_CONF))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a local DataFrame from a few Python rows, e.g. one per bin or epoch; reading it triggers no Spark job."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently and return their results in input order.

    Model fits and report writes consist of many short jobs that leave most cores idle when run sequentially.
    """
    with ThreadPoolExecutor(_MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
