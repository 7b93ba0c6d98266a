"""Read the corpus tables. Table ``name`` is stored at ``<tables_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seisframe.sources.tables import table_path
from seisframe.storage import files

# The columns that the operators read; a table may have more.
TABLE_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "embeddings": ("vec_id", "embedding"),
    "conversations": ("conv_id", "turn", "role", "text"),
}

# Spark's default of 64 MB suits narrow rows. Every task holds several off-heap copies of a batch.
_BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
_TEXT_BATCH_BYTES = 8 << 20


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``TABLE_COLUMNS`` from ``tables_dir``.

    Also sets an Arrow batch size limit suited to long texts, unless the session already configures one.
    """
    if spark.conf.get(_BATCH_BYTES_OPTION, None) is None:
        spark.conf.set(_BATCH_BYTES_OPTION, _TEXT_BATCH_BYTES)
    path = table_path(tables_dir, name)
    files.require_exists(
        spark, path, f"{name} table (with the columns {', '.join(TABLE_COLUMNS[name])})"
    )
    return spark.read.parquet(path)
