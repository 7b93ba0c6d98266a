"""Tests for summary statistics, estimates, sampling and metrics, using NumPy as the reference."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count

from seisframe.columns import EVENT_COLUMNS
from seisframe.functions.numbers import percentage
from seisframe.operators import distributions, metrics
from seisframe.operators.maps import sample_by_cell
from seisframe.plans import catalog
from seisframe.plans.defaults import load_events
from seisframe.session import create_local_df
from tests.helpers import collect_sorted


@pytest.fixture(scope="module")
def columns() -> dict[str, np.ndarray]:
    rng, n = np.random.default_rng(4), 30_002
    return {
        "smooth": rng.normal(1e9, 1e3, n),
        "tied": np.where(rng.random(n) < 0.4, 33.0, rng.exponential(70, n).round(1)),
        "two_values": np.arange(n) % 2 * 10.0,
        "outliers": np.append(rng.normal(0, 1, n - 2), [-400.0, 1_000.0]),
        "constant": np.full(n, 5.5),
    }


@pytest.fixture(scope="module")
def table(spark, columns):
    return spark.createDataFrame(pa.table(columns)).repartition(7).checkpoint()


def test_quartiles_are_exact_when_intermediate_values_are_merged(
    table, columns, many_partitions
):
    summary = distributions.describe(table, list(columns)).collect()
    assert len(summary) == len(columns)
    for name, *stats in summary:
        values = columns[name]
        np.testing.assert_allclose(
            stats[:3], [len(values), values.mean(), values.std(ddof=1)], rtol=1e-9
        )
        np.testing.assert_allclose(
            stats[3:], np.percentile(values, [0, 25, 50, 75, 100]), rtol=1e-14
        )


def test_histograms_match_numpy(table, columns):
    rows = collect_sorted(distributions.histogram(table, list(columns)))
    for name, values in columns.items():
        counts, edges = np.histogram(values, 40)
        actual = np.array([row[2:] for row in rows if row[0] == name])
        np.testing.assert_allclose(
            actual, np.column_stack([edges[:-1], edges[1:], counts]), rtol=1e-12
        )


def test_exact_kde_matches_reference_and_approximate_kde_is_within_one_percent(
    table, columns
):
    exact = collect_sorted(distributions.kernel_density(table, list(columns)))
    approximate = collect_sorted(
        distributions.kernel_density(table, list(columns), exact=False)
    )
    assert (
        {row[0] for row in exact}
        == {row[0] for row in approximate}
        == set(columns) - {"constant"}
    )
    for name in set(columns) - {"constant"}:
        values = columns[name]
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        distances = (
            np.linspace(values.min(), values.max(), 200)[:, None] - values
        ) / bandwidth
        expected = np.exp(-(distances**2) / 2).mean(axis=1) / (
            bandwidth * np.sqrt(2 * np.pi)
        )
        np.testing.assert_allclose(
            [row[3] for row in exact if row[0] == name],
            expected,
            rtol=1e-7,
            atol=1e-100,
        )
        np.testing.assert_allclose(
            [row[3] for row in approximate if row[0] == name],
            expected,
            atol=expected.max() / 100,
        )


def test_approximate_catalog_densities_are_close_to_exact(spark, small_tables):
    exact = collect_sorted(catalog.catalog_densities(spark, small_tables))
    approximate = collect_sorted(catalog.catalog_densities_approx(spark, small_tables))
    peaks = {
        name: max(row[3] for row in exact if row[0] == name)
        for name in ("magnitude", "depth")
    }
    assert [row[:3] for row in approximate] == [row[:3] for row in exact]
    assert all(
        abs(a[3] - b[3]) <= peaks[a[0]] / 100 and a[3] >= 0
        for a, b in zip(approximate, exact)
    )


def test_approximate_quartiles_are_within_rank_error_bound(
    spark, large_tables, empty_tables
):
    events = load_events(spark, large_tables).toArrow()
    estimates = collect_sorted(catalog.catalog_quartiles_approx(spark, large_tables))
    assert [row[:3] for row in estimates] == [
        (c, p, len(events)) for c in sorted(EVENT_COLUMNS) for p in (25, 50, 75)
    ]
    for name, percentile, n, estimate in estimates:
        values = events[name].to_numpy()
        assert estimate in values
        assert (values < estimate).sum() <= (percentile / 100 + 0.001) * n + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.001) * n - 1
    assert catalog.catalog_quartiles_approx(spark, empty_tables).isEmpty()


def test_epicentre_sample_is_stratified_by_cell_and_independent_of_row_order(
    spark, small_tables
):
    events = load_events(spark, small_tables)
    events_by_cell = {}
    for row in events.select("row_id", "longitude", "latitude", "magnitude").collect():
        events_by_cell.setdefault(
            (np.floor(row.longitude / 10), np.floor(row.latitude / 10)), set()
        ).add(tuple(row))
    sampled_rows = collect_sorted(catalog.epicentre_sample(spark, small_tables))

    assert [row[:4] for row in sampled_rows] == [
        (*cell, i + 1, len(events_by_cell[cell]))
        for cell in sorted(events_by_cell)
        for i in range(min(20, len(events_by_cell[cell])))
    ]
    assert all(row[4:] in events_by_cell[row[:2]] for row in sampled_rows) and len(
        {row[4] for row in sampled_rows}
    ) == len(sampled_rows)
    assert (
        collect_sorted(sample_by_cell(events.repartition(5, "depth")))
        == sampled_rows
        != collect_sorted(sample_by_cell(events, seed=1))
    )


def test_overall_rmse_is_square_root_of_overall_mse(spark):
    rows = [(1.0, 2.0, 100.0, 130.0), (3.0, 2.0, 100.0, 60.0)]
    predictions = create_local_df(
        spark, rows, "a double, predicted_a double, b double, predicted_b double"
    )
    assert collect_sorted(
        metrics.target_metrics(predictions, ["a", "b"], n=count("*"))
    ) == [
        ("a", 2, 1.0, 1.0, 1.0, 0.0),
        ("b", 2, 0.0, 35.0, 1250**0.5, None),
        ("overall", 2, 0.5, 18.0, pytest.approx(625.5**0.5), None),
    ]


def test_correlation_is_null_for_constant_column(table):
    rows = collect_sorted(
        distributions.correlations(table, ["constant", "tied"], "tied")
    )
    assert rows == [("constant", 30_002, None), ("tied", 30_002, pytest.approx(1.0))]


def test_percentage_rounds_half_up_exactly(spark):
    cases = [
        (1, 800, 0.13),
        (201, 20_000, 1.01),
        (0, 0, None),
        (10**15, 3 * 10**15, 33.33),
    ]
    counts = create_local_df(
        spark, [case[:2] for case in cases], "part long, whole long"
    )
    assert collect_sorted(
        counts.withColumn("pct", percentage(col("part"), col("whole")))
    ) == sorted(cases)
