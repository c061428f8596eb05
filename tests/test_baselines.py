"""Tests for forecasts and estimates that have no SQL spec, using brute force on the same rows."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.builders import make_arrow_table, make_dataframe, make_series_rows, values
from tests.compare import assert_same_rows, run_sql
from tillwatch.forecasting.baselines import compute_sigma_clipped_stats
from tillwatch.plans import baselines, volumes
from tillwatch.sources.stored import TransactionalTable
from tillwatch.sources.tables import SCHEMAS, InputTables
from tillwatch.sql_specs import load_sql_spec

DISTINCT_SERIES_SQL = "SELECT DISTINCT * FROM client_series"


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_grouped(query: str, data_dir: str, key_fn) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in run_sql(query, data_dir).to_pylist():
        groups[key_fn(row)].append(row)
    return groups


def query_by_client(query: str, data_dir: str) -> dict[str, list[dict]]:
    return query_grouped(query, data_dir, lambda row: row["client"])


def format_month(row: dict) -> str:
    return f"{row['txn_date']:%Y-%m}"


def assert_quantile_ranks_close(
    estimates: dict[float, float], rows: list[dict], tolerance: float
) -> None:
    amounts = np.array([float(row["tpv"]) for row in rows])
    assert sorted(estimates.values()) == list(estimates.values())
    for quantile, estimate in estimates.items():
        assert amounts.min() <= estimate <= amounts.max()
        assert (amounts < estimate).sum() <= (quantile + tolerance) * len(amounts) + 1
        assert (amounts <= estimate).sum() >= (quantile - tolerance) * len(amounts) - 1


def test_seasonal_smoothing_matches_reference(spark, data_dir):
    expected = []
    for rows in query_by_client(
        f"{DISTINCT_SERIES_SQL} ORDER BY txn_date", data_dir
    ).values():
        level = float(rows[0]["tpv"])
        seasonal_effects = defaultdict(float)
        for row in rows[1:]:
            predicted = level + seasonal_effects[row["txn_date"].hour]
            expected.append((*row.values(), predicted))
            level += 0.2 * (float(row["tpv"]) - predicted)
            seasonal_effects[row["txn_date"].hour] += 0.1 * (
                float(row["tpv"]) - predicted
            )
    expected_table = make_arrow_table(
        SCHEMAS["client_series"] + ", tpv_predict DOUBLE", expected
    )
    assert_same_rows(
        baselines.seasonal_smoothing_forecast(spark, data_dir), expected_table
    )


def test_linear_baseline_matches_ridge_regression(spark, data_dir):
    expected = []
    for client, rows in query_by_client(
        load_sql_spec("scaled_model_inputs"), data_dir
    ).items():
        design_matrix = np.array([[1, *row["features"]] for row in rows])
        labels = np.array([row["label"] for row in rows])
        is_train = np.array([row["split"] == "train" for row in rows])
        augmented_matrix = np.vstack(
            [design_matrix[is_train], np.sqrt(0.001) * np.eye(4)[1:]]
        )
        coefficients = np.linalg.lstsq(
            augmented_matrix, np.append(labels[is_train], [0, 0, 0])
        )[0]
        squared_errors = (
            design_matrix[~is_train] @ coefficients - labels[~is_train]
        ) ** 2
        test_mse = squared_errors.mean() if len(squared_errors) else None
        expected.append(
            (client, is_train.sum(), len(squared_errors), *coefficients, test_mse)
        )
    schema = """client STRING, n_train LONG, n_test LONG, intercept DOUBLE, w_14 DOUBLE, w_7 DOUBLE,
        w_1 DOUBLE, test_mse DOUBLE"""
    assert_same_rows(
        baselines.linear_lag_baseline(spark, data_dir),
        make_arrow_table(schema, expected),
    )


def test_value_at_exactly_three_sigma_is_not_clipped(spark):
    series = {
        "on the limit": [*[5.1] * 17, 4.8, 5.4],
        "beyond": [*[5.1] * 18, 4.8, 5.4],
    }
    rows = [
        (key, f"2023-01-{day:02d}", v)
        for key in series
        for day, v in enumerate(series[key], 1)
    ]
    stats_df = compute_sigma_clipped_stats(
        make_dataframe(spark, SCHEMAS["client_series"], rows), "client"
    )
    assert values(stats_df, "client", "n_kept", "rounds") == [
        ("beyond", 18, 1),
        ("on the limit", 19, 0),
    ]


def test_approx_quartiles_are_within_tolerance(spark, data_dir):
    rows_by_month_hour = query_grouped(
        DISTINCT_SERIES_SQL,
        data_dir,
        lambda row: (format_month(row), row["txn_date"].hour),
    )
    for actual in volumes.approx_series_quartiles(spark, data_dir).collect():
        rows = rows_by_month_hour.pop((actual.month, actual.hour))
        amounts = [row["tpv"] for row in rows]
        assert actual.n_rows == len(rows)
        assert (actual.min_tpv, actual.max_tpv) == (min(amounts), max(amounts))
        assert_quantile_ranks_close(
            {0.25: actual.q25, 0.5: actual.q50, 0.75: actual.q75}, rows, 0.002
        )
    assert not rows_by_month_hour


def test_approx_payment_percentiles_are_within_tolerance(spark, data_dir):
    query = """
        SELECT client, tpv FROM lake_payments JOIN merchants USING (merchant_id)
        WHERE status = 'aprobada' AND txn_type = 'venta'
          AND tpv IS NOT NULL AND client IS NOT NULL"""
    rows_by_client = query_by_client(query, data_dir)
    for actual in volumes.approx_payment_percentiles(spark, data_dir).collect():
        rows = rows_by_client.pop(actual.client)
        assert (actual.n_payments, actual.max_tpv) == (
            len(rows),
            max(row["tpv"] for row in rows),
        )
        assert_quantile_ranks_close(
            {0.5: actual.p50, 0.9: actual.p90, 0.99: actual.p99}, rows, 0.002
        )
    assert not rows_by_client


def test_approx_active_merchants_are_within_tolerance(spark, data_dir):
    lake_sql = load_sql_spec("parts/counted_lake")
    group_merchants_sql = load_sql_spec("parts/group_merchants")
    query = (
        f"SELECT * FROM ({lake_sql}) JOIN ({group_merchants_sql}) USING (merchant_id)"
    )
    rows_by_period = {
        **query_grouped(
            query, data_dir, lambda row: (row["series_id"], format_month(row))
        ),
        **query_grouped(query, data_dir, lambda row: (row["series_id"], "all")),
    }
    for actual in volumes.approx_active_merchants(spark, data_dir).collect():
        rows = rows_by_period.pop((actual.series_id, actual.period))
        assert actual.n_payments == len(rows)
        merchant_ids = {row["merchant_id"] for row in rows}
        assert actual.active_merchants == pytest.approx(len(merchant_ids), rel=0.03)
    assert not rows_by_period


def test_finds_heavy_hitters_when_merchant_count_exceeds_sketch_capacity(
    spark, tables_of
):
    merchant_ids = [*[1] * 10_000, *[2] * 300, *[3] * 140, *range(10, 19_570), None]
    np.random.default_rng(0).shuffle(merchant_ids)
    lake_rows = [
        (n, "2023-01-31 23:59:59", m, 1, "aprobada", "venta")
        for n, m in enumerate(merchant_ids)
    ]
    lake_rows += [
        (0, time, 7, None, "aprobada", "devolucion")
        for time in ("2023-02-01", "2023-02-01", None)
    ]
    actual = values(
        volumes.approx_heavy_merchants(spark, tables_of(lake_payments=lake_rows).folder)
    )
    assert actual == [
        ("2023-01", 1, pytest.approx(10_000, abs=30), 30_000),
        ("2023-01", 2, pytest.approx(300, abs=30), 30_000),
        ("2023-02", 7, 2, 2),
    ]


def test_assigns_each_client_to_nearest_centroid(spark, data_dir, output):
    profiles = {}
    for client, rows in query_by_client(
        f"{DISTINCT_SERIES_SQL} WHERE tpv > 0", data_dir
    ).items():
        tpv_by_hour = Counter()
        for row in rows:
            tpv_by_hour[row["txn_date"].hour] += row["tpv"]
        profiles[client] = np.array(
            [float(tpv_by_hour[hour] / tpv_by_hour.total()) for hour in range(0, 24, 2)]
        )

    assignments = volumes.cluster_clients(
        InputTables(spark, data_dir), output
    ).collect()
    assert sorted(row.client for row in assignments) == sorted(profiles)
    centroids = [
        np.mean([profiles[r.client] for r in assignments if r.cluster == c], axis=0)
        for c in range(4)
    ]
    stored_centroids = values(
        TransactionalTable(spark, output).read(), "cluster", "mean_shares"
    )
    np.testing.assert_allclose([shares for _, shares in stored_centroids], centroids)
    for row in assignments:
        distances = np.linalg.norm(centroids - profiles[row.client], axis=1)
        assert row.distance == pytest.approx(distances[row.cluster]) == distances.min()
        assert row.peak_hour == 2 * profiles[row.client].argmax()


def test_clusters_are_independent_of_partitioning(spark, sample_dir, configure):
    expected = volumes.cluster_daily_profiles(spark, sample_dir).toArrow()
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert_same_rows(volumes.cluster_daily_profiles(spark, sample_dir), expected)


def test_proportional_profiles_share_cluster_and_distinct_profiles_cap_cluster_count(
    spark, tables_of
):
    tpv_by_client = {
        "a": [0.1, 0.2],
        "b": [0.3, 0.6, -4],
        "c": [5, 5],
        "never positive": [0, -1],
    }
    tables = tables_of(
        client_series=[
            row
            for key in tpv_by_client
            for row in make_series_rows(key, tpv_by_client[key])
        ]
    )
    actual = values(volumes.cluster_daily_profiles(spark, tables.folder))
    assert actual == [("a", 2, 0, 0.0), ("b", 2, 0, 0.0), ("c", 0, 1, 0.0)]
