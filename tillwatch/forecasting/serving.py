"""Generate forecasts for groups using their stored networks.

There are two sets of preprocessing rules. The *training rules* match what a network was trained
on: buckets rounded down, lags of 14, 7 and 1 rows, and the saved scaler. The *serving rules* match
the existing two-hourly run: buckets rounded to the nearest even hour, zero-padded lags of 1, 8 and
14 rows, and a scaler fitted on the rows being scored.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.forecasting.network import Network
from tillwatch.forecasting.scoring import NetworkScorer
from tillwatch.forecasting.weights import WEIGHT_COLUMNS
from tillwatch.functions.money import null_to_zero
from tillwatch.functions.numbers import nan_to_null
from tillwatch.functions.scaling import (
    MODEL_INPUTS,
    feature_vector,
    get_scaler_columns,
    range_start,
    range_width,
    min_max_scale,
    inverse_scale,
)
from tillwatch.functions.times import BUCKET_DURATION, timestamp_ntz_literal
from tillwatch.operators.bands import BAND_COLUMNS, with_bands
from tillwatch.operators.features import (
    LAGS,
    LOOKBACK_ROWS,
    default_lags,
    with_lags,
    with_model_lags,
    with_scaler_ranges,
    with_serving_lags,
)
from tillwatch.operators.joins import join_dimension
from tillwatch.operators.registry import resolve_model_routes
from tillwatch.operators.series import SERIES_KEY, time_desc_window
from tillwatch.session import as_table
from tillwatch.sources.tables import InputTables

FORECAST_COLUMNS = [*SERIES_KEY, "tpv_real", "tpv_predict", "made_by"]


@dataclass(frozen=True)
class GroupModels:
    """The stored networks and a ``roster`` of model assignments, one row per registered group.

    Each row holds the group's model name and, under the training rules, its saved scaler. If the
    group cannot be scored, ``reason`` says why.
    """

    networks: NetworkScorer
    roster: DataFrame

    @classmethod
    def without_scalers(cls, tables: InputTables) -> GroupModels:
        routes = resolve_model_routes(tables.registry, tables.forecast_models)
        assignments = routes.withColumn(
            "reason", F.when(F.isnull("model_name"), "no_model")
        )
        return cls(NetworkScorer(tables.forecast_models), assignments)

    @classmethod
    def with_saved_scalers(
        cls, tables: InputTables, any_lags: bool = False
    ) -> GroupModels:
        """Join the saved scalers. Models with custom lags are skipped unless ``any_lags`` is set."""
        base = cls.without_scalers(tables)
        assignments = base.roster.join(tables.saved_scalers, "series_id", "left")
        reason = F.coalesce("reason", F.when(F.isnull("tpv_min"), "no_scaler"))
        if "lags" in assignments.columns and not any_lags:
            reason = F.coalesce(
                reason, F.when(F.col("lags") != default_lags(), "other_lags")
            )
        return cls(base.networks, assignments.withColumn("reason", reason))

    @classmethod
    def for_training_rules(cls, tables: InputTables) -> GroupModels:
        """Join the saved scalers and add ``made_by``, a hash of the weights, scaler and lags."""
        base = cls.with_saved_scalers(tables, any_lags=True)
        weights_hash = F.xxhash64(*WEIGHT_COLUMNS).alias("made_by")
        model_hashes = tables.forecast_models.select("model_name", weights_hash)
        assignments = join_dimension(
            base.roster, model_hashes, "model_name", how="left"
        )
        lags = F.col("lags") if "lags" in assignments.columns else default_lags()
        fingerprint = F.xxhash64("made_by", lags, *get_scaler_columns())
        return cls(
            base.networks, as_table(assignments.withColumn("made_by", fingerprint))
        )

    def resolved(self) -> GroupModels:
        """Return a copy with ``roster`` materialised, for jobs that read it repeatedly."""
        return replace(self, roster=as_table(self.roster))

    def assigned(self) -> DataFrame:
        """Return the model assignments of the groups that can be scored."""
        return self.roster.where(F.isnull("reason")).drop("reason")

    def unscored(self, series: DataFrame | None = None) -> DataFrame:
        """Return the registered groups that cannot be scored, with the ``reason``.

        If ``series`` is given, also include groups with too few buckets in it to compute the lags.
        """
        reasons = self.roster.select("series_id", "reason")
        if series is None:
            return reasons.dropna()
        row_counts = reasons.join(
            series.groupBy("series_id").count(), "series_id", "left"
        )
        too_few_rows = F.when(null_to_zero("count") <= LOOKBACK_ROWS, "too_few_rows")
        return row_counts.select(
            "series_id", F.coalesce("reason", too_few_rows).alias("reason")
        ).dropna()

    def unscored_among(self, rows: DataFrame) -> DataFrame:
        """Return the groups in ``rows`` that cannot be scored, including unregistered ones."""
        groups = (
            rows.select("series_id").distinct().join(self.roster, "series_id", "left")
        )
        reason = F.when(F.isnull("model_name"), "no_model").otherwise(F.col("reason"))
        return groups.select("series_id", reason.alias("reason")).dropna()


def with_forecast(rows: DataFrame, networks: NetworkScorer) -> DataFrame:
    """Add ``tpv_predict``, in currency units, to rows with lags, a scaler and a model key."""
    scored = networks.with_prediction(rows.withColumn("features", feature_vector()))
    return scored.withColumn("tpv_predict", inverse_scale("prediction"))


def compute_bands_by_training_rules(
    series: DataFrame, models: GroupModels, previous: DataFrame | None = None
) -> DataFrame:
    """Compute the forecast, limits, flag and ``made_by`` for each bucket after a group's first 14.

    ``previous`` holds rows of an earlier result whose volumes are still valid. Their forecasts are
    reused if the group's current model and scaler produced them; only other buckets are scored.
    """
    assignments = models.assigned()
    has_custom_lags = "lags" in assignments.columns
    lagged = with_lags(
        series, "series_id", lags=LAGS if has_custom_lags else MODEL_INPUTS
    )
    to_score = lagged.join(assignments, "series_id")
    if previous is not None:
        previous = previous.join(assignments, ["series_id", "made_by"], "left_semi")
        to_score = to_score.join(previous, SERIES_KEY, "left_anti")
    scored = with_forecast(
        with_model_lags(to_score) if has_custom_lags else to_score, models.networks
    )
    forecasts = scored.withColumnRenamed("tpv", "tpv_real").select(FORECAST_COLUMNS)
    if previous is not None:
        forecasts = forecasts.unionByName(previous.select(FORECAST_COLUMNS))
    return with_bands(forecasts).select("series_id", *BAND_COLUMNS, "made_by")


def forecast_by_serving_rules(
    series: DataFrame, models: GroupModels, *run_keys: str
) -> DataFrame:
    """Forecast every bucket. Series with different ``run_keys`` are scored independently."""
    keys = ["series_id", *run_keys]
    features = with_scaler_ranges(with_serving_lags(series, *keys), keys)
    rows = features.join(models.assigned(), "series_id")
    actual = F.col("tpv").cast("double").alias("tpv_real")
    return with_forecast(rows, models.networks).select(
        *keys, "txn_date", "tpv_predict", actual
    )


def forecast_ahead(
    series: DataFrame, models: GroupModels, start_time: datetime, n_steps: int = 12
) -> DataFrame:
    """Forecast ``n_steps`` buckets from ``start_time``, feeding each prediction back as an input.

    Each group is reduced to one row holding its last 14 volumes and its scaler. Groups that share
    a model are then predicted as a batch at each step.
    """
    lag_indices = [-LAGS[name] for name in MODEL_INPUTS]

    def forecast_recursively(network: Network, rows: np.ndarray) -> np.ndarray:
        volumes, scaler_params = np.hsplit(rows, [LOOKBACK_ROWS])
        mins, widths = np.hsplit(scaler_params, 2)
        for _ in range(n_steps):
            output = network.predict(
                (volumes[:, lag_indices] - mins[:, :-1]) / widths[:, :-1]
            )
            volumes = np.column_stack([volumes, output * widths[:, -1] + mins[:, -1]])
        return volumes[:, LOOKBACK_ROWS:]

    sorted_buckets = F.sort_array(F.collect_list(F.struct("txn_date", "tpv")))
    recent = (
        series.withColumn("_age", F.row_number().over(time_desc_window("series_id")))
        .where(F.col("_age") <= LOOKBACK_ROWS)
        .groupBy("series_id")
        .agg(sorted_buckets["tpv"].cast("array<double>").alias("volumes"))
        .where(F.size("volumes") == LOOKBACK_ROWS)
    )
    scaler_cols = [
        fn(name) for fn in (range_start, range_width) for name in (*MODEL_INPUTS, "tpv")
    ]
    rows = recent.join(models.assigned(), "series_id").select(
        "series_id",
        "model_name",
        F.concat("volumes", F.array(*scaler_cols)).alias("features"),
    )
    forecasts = models.networks.with_outputs(rows, forecast_recursively)
    return forecasts.select(
        "series_id", F.posexplode("outputs").alias("_done", "tpv_predict")
    ).select(
        "series_id",
        (F.col("_done") + 1).alias("step"),
        (
            timestamp_ntz_literal(start_time) + F.lit(BUCKET_DURATION) * F.col("_done")
        ).alias("txn_date"),
        "tpv_predict",
    )


def to_feature_rows(prepared: DataFrame) -> DataFrame:
    """Convert NaN to null in prepared inputs and assemble the pre-scaled lags into ``features``."""
    features = F.array(*[nan_to_null(name) for name in MODEL_INPUTS]).alias("features")
    actual = nan_to_null("tpv_real").alias("tpv_real")
    return prepared.select("row_id", *SERIES_KEY, features, actual)


def has_all_inputs() -> Column:
    return F.size(F.array_compact("features")) == F.size("features")


def to_labelled_examples(rows: DataFrame) -> DataFrame:
    """Drop incomplete feature rows and add the scaled actual as ``label``. Needs scaler columns."""
    complete = rows.where(has_all_inputs() & F.col("tpv_real").isNotNull())
    return complete.withColumn("label", min_max_scale("tpv_real", range_of="tpv"))
