"""Inspect a streaming job's checkpoint via Spark's state data source, without running the job or reading its input."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from seisframe.errors import MissingInputError
from seisframe.storage import files
from seisframe.streaming.live_job import checkpoint_path

# Spark's names for its stateful operators.
AGGREGATION = "stateStoreSave"
CUSTOM_STATE = "applyInPandasWithState"


def read_state(
    spark: SparkSession,
    output_dir: str,
    job: str,
    operator: str,
    batch: int | None = None,
) -> DataFrame:
    """Read an operator's state as ``key`` and ``value`` columns as of ``batch`` (default: the last committed batch).

    ``job`` is the name of the job's output table. Spark retains state for the last 100 batches.
    """
    operator_ids = _get_operator_ids(spark, output_dir, job)
    if operator not in operator_ids:
        raise MissingInputError(
            f"The job '{job}' in '{output_dir}' keeps no state of the kind {operator}"
        )
    options = {"operatorId": operator_ids[operator]} | (
        {} if batch is None else {"batchId": batch}
    )
    return spark.read.load(
        checkpoint_path(output_dir, job), "statestore", **options
    ).select("key", "value")


def state_sizes(
    spark: SparkSession, output_dir: str, job: str, batch: int | None = None
) -> DataFrame:
    """Return the number of state entries (``n_keys``) for each stateful ``operator`` of a job."""

    def count_keys(operator: str) -> DataFrame:
        entries = read_state(spark, output_dir, job, operator, batch)
        return entries.agg(lit(operator).alias("operator"), count("*").alias("n_keys"))

    return reduce(
        DataFrame.union, map(count_keys, _get_operator_ids(spark, output_dir, job))
    )


def _get_operator_ids(spark: SparkSession, output_dir: str, job: str) -> dict[str, int]:
    checkpoint = checkpoint_path(output_dir, job)
    if not files.glob_paths(
        spark, checkpoint, "commits/[0-9]*"
    ) or not files.glob_paths(spark, checkpoint, "state"):
        raise MissingInputError(f"No saved state at '{checkpoint}'")
    return dict(
        spark.read.load(checkpoint, "state-metadata")
        .select("operatorName", "operatorId")
        .collect()
    )
