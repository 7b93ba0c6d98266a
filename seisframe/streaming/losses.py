"""Audit log of the late rows and timed-out segments that a streaming job drops.

Spark drops late rows inside its stateful operators and reports their count only after the batch commits.
Each input row's key is therefore also sent directly to the sink, bypassing those operators. The sink checks it against
the same watermark and logs the dropped rows with the batch's results, so a failure replays both or neither.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get_json_object,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
)

from seisframe.storage import files
from seisframe.storage.compaction import CompactedTable

# Also the name of the job output column that describes a timed-out segment and is null for other rows.
REASON_TIMED_OUT = "given_up"

# Writes a micro-batch, given its DataFrame and batch ID.
BatchWriter = Callable[[DataFrame, int], object]

_ARRIVAL_COLUMN = "_arrival"
_DROPPED_ROWS_SCHEMA = "batch_no long, reason string, run_id long, first_idx long, n_rows long, n_samples long"


def sample_range(first_idx: Column, n_samples: Column) -> Column:
    """Build the struct that identifies a sample range in the log: run ID, start index and sample count."""
    return struct(
        "run_id",
        first_idx.alias("first_idx"),
        n_samples.cast("long").alias("n_samples"),
    )


def track_arrivals(df: DataFrame, samples: Column, deadline: Column) -> DataFrame:
    """Build an arrival record with each row's ``sample_range``. A row is late once the watermark reaches ``deadline``."""
    return df.select(
        struct(samples.alias("samples"), unix_micros(deadline).alias("due")).alias(
            _ARRIVAL_COLUMN
        )
    )


class DroppedRowsLog:
    """Records a job's dropped rows in the table ``dropped/<job>``.

    Late rows are counted at the granularity of the stateful operator's input: a chunk, the part of a chunk within
    one segment, or a sample. Late duplicates are also counted, because the original has been evicted from state.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        job: str,
        checkpoint_dir: str,
        max_pieces: int,
    ) -> None:
        self._table = CompactedTable(
            spark,
            files.join(output_dir, "dropped", job),
            _DROPPED_ROWS_SCHEMA,
            max_pieces=max_pieces,
        )
        self._checkpoint = checkpoint_dir

    def details(self) -> DataFrame:
        """Return dropped samples by batch, run, start index and ``reason`` ('late' or 'given_up')."""
        return self._table.read()

    def read(self) -> DataFrame:
        """Return summary counts for each batch that dropped data."""
        return (
            self.details()
            .groupBy("batch_no")
            .agg(
                expr("sum(if(reason = 'late', n_rows, 0)) AS n_late_rows"),
                expr(f"count_if(reason = '{REASON_TIMED_OUT}') AS n_given_up_segments"),
                expr(
                    f"sum(if(reason = '{REASON_TIMED_OUT}', n_samples, 0)) AS n_given_up_samples"
                ),
            )
        )

    def around(self, write_batch: BatchWriter) -> BatchWriter:
        """Wrap a batch writer so that it also logs dropped rows.

        The wrapper takes the union of a job's results and its ``track_arrivals`` records, and passes
        only the results to ``write_batch``.
        """

        def log_and_write_batch(batch_df: DataFrame, batch_id: int) -> None:
            is_result = isnull(_ARRIVAL_COLUMN)
            batch_df = batch_df.filter(
                is_result
                | (col(f"{_ARRIVAL_COLUMN}.due") <= self._late_until(batch_id))
            ).persist()
            try:
                results_df = batch_df.filter(is_result).drop(_ARRIVAL_COLUMN)
                dropped_df = batch_df.filter(~is_result).selectExpr(
                    "'late' AS reason", f"{_ARRIVAL_COLUMN}.samples.*"
                )
                if REASON_TIMED_OUT in results_df.columns:
                    dropped_df = dropped_df.union(
                        results_df.filter(isnotnull(REASON_TIMED_OUT)).select(
                            lit(REASON_TIMED_OUT), f"{REASON_TIMED_OUT}.*"
                        )
                    )
                self._record(dropped_df, batch_id)
                write_batch(results_df, batch_id)
            finally:
                batch_df.unpersist()

        return log_and_write_batch

    def _record(self, dropped_df: DataFrame, batch_id: int) -> None:
        grouped = dropped_df.groupBy(
            lit(batch_id).cast("long").alias("batch_no"),
            "reason",
            "run_id",
            "first_idx",
        )
        self._table.write(
            grouped.agg(
                count("*").alias("n_rows"), F.sum("n_samples").alias("n_samples")
            ),
            batch_id,
        )

    def _late_until(self, batch_id: int) -> int:
        """Return the late-data cutoff in microseconds. Spark uses the watermark logged for the previous batch."""
        if not batch_id:
            return 0
        offset_log = self._table.spark.read.text(
            files.join(self._checkpoint, "offsets", str(batch_id - 1))
        )
        return (
            1_000
            * offset_log.agg(
                F.max(get_json_object("value", "$.batchWatermarkMs").cast("long"))
            ).first()[0]
        )
