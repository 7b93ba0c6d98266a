"""Test helpers for inspecting and comparing results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from seisframe.sources.tables import SCHEMAS, table_path
from tests.awkward_tables import MODEL_TABLES


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    """Run DuckDB SQL over a directory of tables."""
    with duckdb.connect() as connection:
        for name in (*SCHEMAS, *MODEL_TABLES):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(tables_dir, name)}'"
            )
        return pa.table(connection.sql(sql))


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted by all columns."""
    return [tuple(row) for row in df.orderBy(*df.columns).collect()]


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it across all jobs."""
    row_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), row_counter


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables match, ignoring row order: column names and types exactly, doubles to nine digits."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_columns = [
        f.name
        for f in actual.schema
        if not (pa.types.is_floating(f.type) or pa.types.is_nested(f.type))
    ]
    sort_keys = [(name, "ascending") for name in sort_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def _assert_same_values(actual: pa.Array, expected: pa.Array, name: str) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if pa.types.is_nested(actual.type):
        assert (
            pc.list_value_length(actual).to_pylist()
            == pc.list_value_length(expected).to_pylist()
        ), name
        _assert_same_values(actual.flatten(), expected.flatten(), name)
    elif pa.types.is_timestamp(actual.type):
        assert actual.cast(pa.int64()).equals(expected.cast(pa.int64())), name
    else:
        assert actual.type == expected.type, name
        left, right = (
            values.drop_null().to_numpy(zero_copy_only=False)
            for values in (actual, expected)
        )
        if pa.types.is_floating(actual.type):
            tolerance = 1e-6 if actual.type == pa.float32() else 1e-9
            np.testing.assert_allclose(
                left, right, rtol=tolerance, atol=1e-11, err_msg=name
            )
        else:
            np.testing.assert_array_equal(left, right, err_msg=name)


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def list_scratch_entries(spark: SparkSession) -> set[Path]:
    """Return the paths of all existing scratch directories and checkpoints."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    return {*checkpoint_dir.glob("*"), *checkpoint_dir.glob("*/rdd-*")}
