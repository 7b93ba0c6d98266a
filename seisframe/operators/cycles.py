"""Split runs into stick-slip cycles (from one failure to the next) and evaluate failure alarms per cycle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    struct,
    when,
)

from seisframe.columns import AMPLITUDE, LABEL
from seisframe.operators.ordering import with_running_max, with_running_total
from seisframe.storage.scratch import materialize

CYCLE_KEY = ("run_id", "cycle_no")

_STRETCH_SCHEMA = (
    "run_id long, first_idx long, last_idx long, first_label double, last_label double,"
    " n_samples long, peak long, peak_idx long"
)
_NO_PEAK = -1


def failure_cycles(samples: DataFrame) -> DataFrame:
    """Return one row per cycle with its index range, label range, peak and whether it ends in a failure.

    Samples without a finite label are ignored, and a new cycle starts wherever the label increases.
    Scan tasks pre-aggregate samples into stretches (contiguous ranges with a non-increasing label).
    Only these summaries are sorted, which avoids shuffling samples or sending a whole run to one task.
    """
    projected = samples.select("run_id", "sample_idx", AMPLITUDE, LABEL)
    stretches = materialize(projected.mapInArrow(_summarize_stretches, _STRETCH_SCHEMA))
    window_args = {"order": ["first_idx"], "keys": ["run_id"]}
    lagged = with_running_max(
        stretches, "previous", struct("first_idx", "last_label"), **window_args
    )
    flagged = lagged.selectExpr(
        "* EXCEPT (previous)",
        "int(coalesce(first_label > previous.last_label, false)) AS rise",
    )
    counted = with_running_total(
        flagged, "earlier_rises", col("rise"), grand_total="n_failures", **window_args
    )
    max_peak = F.max(
        expr(f"CASE WHEN peak != {_NO_PEAK} THEN (peak, -peak_idx AS earliness) END")
    )
    return counted.groupBy("run_id", expr("earlier_rises + rise AS cycle_no")).agg(
        F.min("first_idx").alias("first_idx"),
        F.max("last_idx").alias("last_idx"),
        F.max("first_label").alias("first_label"),
        F.min("last_label").alias("last_label"),
        F.sum("n_samples").alias("n_samples"),
        max_peak["peak"].cast("int").alias("peak"),
        (-max_peak["earliness"]).alias("peak_idx"),
        expr("any(earlier_rises + rise < n_failures) AS ends_in_failure"),
    )


def warning_outcomes(
    scored: DataFrame,
    cycles: DataFrame,
    models: Sequence[str],
    segment_size: int,
    warning_seconds: float,
) -> DataFrame:
    """Return timely and false alarm counts, the longest timely lead time and the ``outcome`` per model and cycle.

    ``scored`` holds labelled segments with one prediction column per model. A segment belongs to the
    cycle of its last sample. It is due if its label is at most ``warning_seconds``, and raises an alarm
    if its prediction is at most that threshold. The outcome is 'open' if the cycle has not failed yet,
    'unobserved' if it has no due segment, and otherwise 'warned' or 'missed'.
    """
    starts = cycles.selectExpr(
        "run_id",
        "first_idx AS position",
        "false AS is_segment",
        "cycle_no",
        "ends_in_failure",
    )
    last_position = f"segment_id * {segment_size} + {segment_size - 1} AS position"
    segment_ends = scored.selectExpr(
        "run_id", last_position, "true AS is_segment", LABEL, *models
    )
    timeline = starts.unionByName(segment_ends, allowMissingColumns=True)
    filled = with_running_max(
        timeline,
        "begun",
        col("cycle_no"),
        order=["position", "is_segment"],
        keys=["run_id"],
    )

    is_due = col(LABEL) <= warning_seconds
    is_alarm = col("predicted") <= warning_seconds
    outcome = (
        when(~bool_or("ends_in_failure"), "open")
        .when(count_if(is_due) == 0, "unobserved")
        .when(count_if(is_alarm & is_due) > 0, "warned")
        .otherwise("missed")
    )
    return (
        filled.withColumn("cycle_no", coalesce("cycle_no", "begun"))
        .unpivot(
            [*CYCLE_KEY, "ends_in_failure", LABEL], list(models), "model", "predicted"
        )
        .groupBy("model", *CYCLE_KEY)
        .agg(
            count(LABEL).alias("n_segments"),
            count_if(is_alarm & is_due).alias("n_timely_alarms"),
            count_if(is_alarm & ~is_due).alias("n_false_alarms"),
            F.max(when(is_alarm & is_due, col(LABEL))).alias("lead_seconds"),
            outcome.alias("outcome"),
        )
    )


def _summarize_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate each batch's labelled samples into stretches, splitting at index gaps and label increases.

    Samples from other batches can only fall in the gaps, so stretches never overlap.
    """
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        order = np.lexsort((columns[1], columns[0]))
        run, position, amplitude, label = (column[order] for column in columns)
        n_gaps = np.cumsum(np.append(0, (np.diff(run) != 0) | (np.diff(position) != 1)))
        has_label = np.isfinite(label)
        if not has_label.any():
            continue
        run, position, amplitude, label, n_gaps = (
            arr[has_label] for arr in (run, position, amplitude, label, n_gaps)
        )

        starts = np.flatnonzero(
            np.append(True, (np.diff(n_gaps) > 0) | (label[1:] > label[:-1]))
        )
        n_samples = np.diff(starts, append=len(label))
        ends = starts + n_samples - 1
        abs_amplitude = np.nan_to_num(
            np.abs(amplitude.astype(np.float64)), nan=_NO_PEAK
        )
        peak = np.maximum.reduceat(abs_amplitude, starts)
        peak_indices = np.flatnonzero(abs_amplitude == np.repeat(peak, n_samples))
        yield pa.record_batch(
            {
                "run_id": run[starts],
                "first_idx": position[starts],
                "last_idx": position[ends],
                "first_label": label[starts],
                "last_label": label[ends],
                "n_samples": n_samples,
                "peak": peak.astype(np.int64),
                "peak_idx": position[
                    peak_indices[np.searchsorted(peak_indices, starts)]
                ],
            }
        )
