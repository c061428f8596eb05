"""Partition counts scale with row counts to bound task size, and wide rows are rarely shuffled."""

import re
from dataclasses import replace

import pytest

from tests.builders import (
    make_seasonal_volumes,
    make_dataframe,
    make_series_rows,
    values,
)
from tests.compare import get_executed_plan
from tillwatch.forecasting import shards
from tillwatch.operators import partitioning, quality
from tillwatch.operators.features import LAGS, with_train_test_split
from tillwatch.plans import baselines, features
from tillwatch.sources.stored import HashPartitionedTable
from tillwatch.sources.tables import InputTables

N_CLIENTS, ROWS_PER_CLIENT = 12, 100


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch) -> None:
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", ROWS_PER_CLIENT)


@pytest.fixture
def clients(tables_of) -> InputTables:
    rows = [
        row
        for client in range(N_CLIENTS)
        for row in make_series_rows(
            str(client), make_seasonal_volumes(ROWS_PER_CLIENT, client), "2023-02-23"
        )
    ]
    return tables_of(client_series=rows)


@pytest.fixture
def sparse_clients(tables_of) -> InputTables:
    """Only the first and the last bucket of each client have a row."""
    dense_series = [
        make_series_rows(str(client), range(ROWS_PER_CLIENT))
        for client in range(N_CLIENTS)
    ]
    return tables_of(
        client_series=[rows[index] for rows in dense_series for index in (0, -1)]
    )


def get_shuffle_partition_counts(df) -> list[int]:
    """Return the partition count of each hash shuffle in the plan, last shuffle first."""
    return [
        int(n)
        for n in re.findall(
            r"Exchange hashpartitioning\(.*, (\d+)\)", get_executed_plan(df)
        )
    ]


def test_apply_per_shard_shuffles_models_and_rows_once_each(spark):
    input_df = spark.range(2000).selectExpr("id", "id % 50 AS key")
    models_df = spark.range(50).selectExpr("id AS key", "-id AS weight")
    result_df = shards.apply_per_shard(
        input_df,
        models_df,
        "key",
        500,
        lambda _, model: model.select(["weight"]),
        "weight BIGINT",
    )
    assert get_executed_plan(result_df).count("Exchange hashpartitioning") == 2
    assert result_df.rdd.getNumPartitions() == 20
    assert values(result_df) == list(range(-49, 1))


def test_client_series_deduplicates_before_shuffle(tables_of):
    rows = make_series_rows("A", [1, 2])
    series_df = features.client_series(tables_of(client_series=rows * 500))
    assert "HashAggregate" in get_executed_plan(series_df).rpartition("Exchange")[2]
    assert values(series_df) == rows


def test_outage_partition_count_accounts_for_missing_buckets(spark, sparse_clients):
    assert get_shuffle_partition_counts(
        baselines.unflagged_outages(spark, sparse_clients.folder)
    ) == [N_CLIENTS]


def test_duplicate_charge_partition_count_scales_with_lake_size(tables_of, monkeypatch):
    monkeypatch.setattr(quality, "PAYMENTS_PER_TASK", 3)
    sales = [
        (n, f"2023-05-01 10:00:{n:02}", 1, 5, "aprobada", "venta") for n in range(59)
    ]
    tables = tables_of(lake_payments=sales, merchants=[(1, "A")])
    duplicates_df = quality.find_duplicate_charges(
        tables.lake_payments, tables.merchants
    )
    assert get_shuffle_partition_counts(duplicates_df)[1:] == [20, 20]
    assert values(duplicates_df) == [("A", "2023-05", 59, 58, 290)]


def test_day_lag_partition_count_accounts_for_missing_buckets(spark, sparse_clients):
    filled_df = features.zero_filled_day_lags(spark, sparse_clients.folder)
    assert get_shuffle_partition_counts(filled_df) == [N_CLIENTS]
    assert filled_df.count() == N_CLIENTS * ROWS_PER_CLIENT


def test_replace_groups_overwrites_by_key_and_is_idempotent_per_batch_id(spark, output):
    table = HashPartitionedTable(spark, output)
    for batch_id, rows in [
        (0, [("a", 1), ("b", 1)]),
        (1, [("b", 2), ("c", 2)]),
        (1, [("a", 3)]),
    ]:
        updates_df = make_dataframe(spark, "series_id STRING, weight INT", rows)
        table.replace_groups(updates_df.select("series_id"), updates_df, batch_id)
        assert table.mark() == batch_id
    assert values(table.read()) == [("a", 1), ("b", 2), ("c", 2)]
