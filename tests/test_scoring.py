from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    TWO_HOURS,
    make_arrow_table,
    at,
    make_dataframe,
    compute_reference_output,
    make_model_row,
    values,
)
from tests.compare import assert_same_rows, run_sql
from tests.odd_rows import BUSY, HIDDEN, QUOTED, make_edge_case_rows
from tillwatch.forecasting import scoring, shards, weights
from tillwatch.plans import diagnostics
from tillwatch.plans.scoring import publish_models, recursive_forecast, score_features
from tillwatch.sources.stored import TransactionalTable
from tillwatch.sources.tables import SCHEMAS
from tillwatch.sql_specs import load_sql_spec

MODELS = {"a": make_model_row("a", 1), "": make_model_row("", 2, (90, 30, 15))}


@pytest.fixture(params=["broadcast", "sharded"])
def either_path(request, monkeypatch):
    if request.param == "sharded":
        monkeypatch.setattr(scoring, "BROADCAST_WEIGHTS", 300)
        monkeypatch.setattr(scoring, "ROWS_PER_SHARD", 10)


@pytest.mark.parametrize("per_series", [False, True])
def test_scores_rows_with_matching_model_and_returns_null_if_unscorable(
    spark, either_path, per_series
):
    rng = np.random.default_rng(0)
    scorable = [(name, rng.random(3).tolist()) for name in ["a", "a", "a", ""] * 12]
    unscorable = [
        ("a", [1, None, 1]),
        ("a", [1, 1, float("nan")]),
        ("b", [1, 1, 1]),
        (None, [1, 1, 1]),
    ]
    indexed_rows = [(n, *row) for n, row in enumerate(scorable + unscorable)]
    df = make_dataframe(
        spark, "n INT, model_name STRING, features ARRAY<DOUBLE>", indexed_rows
    )

    models_df = make_dataframe(
        spark, SCHEMAS["forecast_models"], [*MODELS.values(), make_model_row("idle", 3)]
    )
    scored_df = scoring.NetworkScorer(models_df, per_series=per_series).with_prediction(
        df
    )
    expected = [
        compute_reference_output(MODELS[name], inputs) for name, inputs in scorable
    ] + [None] * 4
    assert [row[1] for row in values(scored_df, "n", "prediction")] == pytest.approx(
        expected
    )


def test_skewed_key_is_split_across_shards(spark, monkeypatch):
    monkeypatch.setattr(shards, "COPIES_PER_TASK", 4)
    skewed_df = spark.range(3000).withColumn("key", F.least(F.col("id"), F.lit(5)))

    def count_rows(shard: pa.Table, model: pa.Table) -> pa.Table:
        return pa.table({"n_rows": [shard.num_rows], "n_models": [model.num_rows]})

    models_df = spark.range(6).toDF("key")
    schema = "n_rows LONG, n_models LONG"
    shard_sizes = values(
        shards.apply_per_shard(skewed_df, models_df, "key", 500, count_rows, schema)
    )
    assert sum(n_rows for n_rows, _ in shard_sizes) == 3000
    assert max(shard_sizes) < (600,) and {n_models for _, n_models in shard_sizes} == {
        1
    }


def test_models_exceeding_broadcast_limit_are_ranked_in_blocks(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(scoring, "BROADCAST_WEIGHTS", 300)
    expected = run_sql(load_sql_spec("rank_stored_models"), odd_dir)
    assert_same_rows(diagnostics.rank_stored_models(spark, odd_dir), expected)


def test_network_serialization_round_trip_preserves_weights(spark):
    network = weights.network_from_row(
        make_arrow_table(SCHEMAS["forecast_models"], MODELS.values()), 1
    )
    restored = weights.network_from_row(
        weights.append_weight_columns(pa.table({"name": ["x"]}), network)
    )
    assert all(
        np.array_equal(*pair)
        for pair in zip(network.weights, restored.weights, strict=True)
    )


def test_importing_external_network_drops_recurrent_weights():
    name, *layers, dense_kernel, dense_bias = MODELS["a"]
    arrays = []
    for kernel, bias in zip(layers[::2], layers[1::2]):
        arrays += [
            np.array(kernel),
            np.ones((len(bias) // 4, len(bias))),
            np.array(bias),
        ]
    arrays += [np.array([dense_kernel]).T, np.array([dense_bias])]
    assert weights.from_layer_weights(name, arrays) == MODELS["a"]
    with pytest.raises(ValueError):
        weights.from_layer_weights(name, arrays[3:])


def test_publish_models_preserves_weights_and_upserts_by_group(spark, odd, output):
    publish_models(odd, output)
    updated_registry_df = make_dataframe(
        spark, SCHEMAS["registry"], [("C", HIDDEN, "model_b")]
    )
    entries_df = publish_models(odd.replacing(registry=updated_registry_df), output)
    assert Counter(values(entries_df, "model_name")) == {"model_a": 3, "model_b": 2}
    stored_df = TransactionalTable(spark, output).read()
    networks_df = stored_df.select(odd.forecast_models.columns).distinct()
    assert values(networks_df) == values(odd.forecast_models)
    assert (
        not stored_df.select(odd.saved_scalers.columns)
        .exceptAll(odd.saved_scalers)
        .count()
    )


@pytest.mark.parametrize(
    ("column", "broken"),
    [
        ("kernel_2", "slice(kernel_2, 1, 2)"),
        ("kernel_1", "transform(kernel_1, (row, i) -> slice(row, 1, size(row) - i))"),
        ("dense_kernel", "concat(dense_kernel, array(1.0D))"),
    ],
)
def test_publish_models_rejects_mismatched_layer_shapes(
    spark, odd, output, column, broken
):
    tables = odd.replacing(
        forecast_models=odd.forecast_models.withColumn(column, F.expr(broken))
    )
    with pytest.raises(ValueError, match="do not fit"):
        publish_models(tables, output)
    assert not TransactionalTable(spark, output).exists()


def test_unscored_groups_are_reported(spark, odd, output):
    score_features(odd, output)
    assert values(TransactionalTable(spark, f"{output}/unscored").read()) == [
        ("?", "no_model"),
        ("no model", "no_model"),
        ("no scaler", "no_scaler"),
    ]


def test_recursive_forecast_matches_step_by_step_reference(spark, odd_dir, either_path):
    forecast_start = at("2023-10-12 10:00")
    bucket_totals = defaultdict(Counter)
    for payment in run_sql(load_sql_spec("parts/group_payments"), odd_dir).to_pylist():
        if payment["txn_date"] < forecast_start:
            bucket_totals[payment["series_id"]][payment["floor_bucket"]] += payment[
                "tpv"
            ]
    models = {model[0]: model for model in make_edge_case_rows()["forecast_models"]}
    scalers = {
        row[0]: np.reshape(row[1:], (4, 2)).T
        for row in make_edge_case_rows()["saved_scalers"]
    }

    expected = []
    for group, name in {BUSY: "a", BUSY.lower(): "b", HIDDEN: "a", QUOTED: "a"}.items():
        mins, maxs = scalers[group]
        ranges = np.where(maxs > mins, maxs - mins, 1)
        volumes = [float(tpv) for _, tpv in sorted(bucket_totals[group].items())]
        for step in range(12):
            inputs = (np.array(volumes)[[-14, -7, -1]] - mins[:3]) / ranges[:3]
            volumes.append(
                compute_reference_output(models[f"model_{name}"], inputs) * ranges[3]
                + mins[3]
            )
            expected.append(
                (group, step + 1, forecast_start + TWO_HOURS * step, volumes[-1])
            )

    schema = "series_id STRING, step INT, txn_date TIMESTAMP_NTZ, tpv_predict DOUBLE"
    assert_same_rows(
        recursive_forecast(spark, odd_dir), make_arrow_table(schema, expected)
    )
