"""A user's own segment statistics as SQL text, which a file of settings or a saved pipeline can hold."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType

from seisframe.columns import AMPLITUDE, LABEL, SEGMENT_FEATURES, SEGMENT_KEY
from seisframe.errors import InvalidSettingsError
from seisframe.functions.numbers import finite_or_null
from seisframe.session import create_local_df

# Signal level, tail heaviness, outlier-robust spread and drift.
SHAPE_DEFINITIONS = (
    f"avg(abs({AMPLITUDE})) AS mean_abs",
    f"kurtosis({AMPLITUDE}) AS kurtosis",
    f"percentile({AMPLITUDE}, 0.75) - percentile({AMPLITUDE}, 0.25) AS iqr",
    f"max_by({AMPLITUDE}, sample_idx) - min_by({AMPLITUDE}, sample_idx) AS net_change",
)

_DEFINITION_PATTERN = re.compile(
    r"(.+)\sAS\s+([a-z]\w*)\s*", re.IGNORECASE | re.DOTALL | re.ASCII
)
_RESERVED_NAMES = (
    *SEGMENT_KEY,
    *SEGMENT_FEATURES,
    LABEL,
    "split",
    "features",
    "predicted",
)


def parse_aggregates(
    spark: SparkSession, definitions: Sequence[str]
) -> dict[str, Column]:
    """Parse definitions such as 'kurtosis(acoustic_data) AS kurtosis' into ``extra`` for ``segment_features``.

    Each aggregate returns a double, or null if the result is not finite. It may only reference ``acoustic_data``
    and ``sample_idx``, which prevents label leakage and gives it the same meaning on any input. Validation uses
    an empty DataFrame, so no data is read.
    """
    empty_df = create_local_df(spark, [], f"sample_idx long, {AMPLITUDE} double")
    aggregates = {}
    for name, formula in parse_formulas(definitions).items():
        try:
            result_type = empty_df.agg(expr(formula)).schema[0].dataType
        except AnalysisException as error:
            cause = str(error).strip().splitlines()[0]
            raise InvalidSettingsError(
                f"'{name}' is not an aggregate of {AMPLITUDE} and sample_idx: {cause}"
            ) from None
        if not isinstance(result_type, NumericType):
            raise InvalidSettingsError(
                f"'{name}' must be a number, not {result_type.simpleString()}"
            )
        aggregates[name] = finite_or_null(expr(formula).cast("double"))
    return aggregates


def parse_formulas(definitions: Sequence[str]) -> dict[str, str]:
    """Map each definition's lowercased name to its SQL formula."""
    formulas = {}
    for definition in definitions:
        if not (match := _DEFINITION_PATTERN.fullmatch(definition)):
            raise InvalidSettingsError(
                f"Write the feature '{definition}' as '<aggregate> AS <name>'"
            )
        if (name := match[2].lower()) in (*_RESERVED_NAMES, *formulas):
            raise InvalidSettingsError(
                f"The name '{name}' is taken; choose another for this feature"
            )
        formulas[name] = match[1].strip()
    return formulas
