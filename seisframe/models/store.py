"""Read a model table after checking that it is small enough to send to every task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seisframe.errors import InvalidModelError
from seisframe.storage import files

MAX_MODEL_BYTES = 256 << 20


def read_model_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a stored model, failing if it is missing or larger than ``MAX_MODEL_BYTES``."""
    files.require_exists(spark, path, "model")
    size_bytes = files.size_in_bytes(spark, path)
    if size_bytes > MAX_MODEL_BYTES:
        raise InvalidModelError(
            f"The model at '{path}' has {size_bytes} bytes; at most {MAX_MODEL_BYTES} are supported"
        )
    return spark.read.schema(schema).parquet(str(path))
