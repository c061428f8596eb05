"""Streaming forecasts with automatic retraining and replacement of stale models.

Whenever a batch starts a new day for a group, its model is evaluated on the last 36 complete
buckets. The model is stale if it is missing or performs worse than a baseline that predicts the
mean of the earlier buckets. A new network is then trained on those earlier buckets, and is served
from the next batch onward if it has a lower error on the same 36 buckets.

The output folder contains the ``series``, ``forecasts``, ``unscored`` and ``models`` tables.
``models`` stores each group's latest network, its scaler, and the errors used to select it.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.forecasting.network import TrainingSettings
from tillwatch.forecasting.scoring import NetworkScorer
from tillwatch.forecasting.serving import GroupModels, with_forecast
from tillwatch.forecasting.training import fit_networks
from tillwatch.forecasting.weights import WEIGHT_COLUMNS, ModelTable
from tillwatch.functions.numbers import mean_square
from tillwatch.functions.scaling import MODEL_INPUTS, get_scaler_columns, range_width
from tillwatch.functions.times import BUCKETS_PER_DAY, BucketRule
from tillwatch.operators import features
from tillwatch.operators.bands import BAND_COLUMNS, with_bands
from tillwatch.operators.partitioning import repartition_by_keys, estimate_task_count
from tillwatch.operators.series import SERIES_KEY, time_desc_window
from tillwatch.session import cached, materialize, run_concurrently
from tillwatch.sources.stored import (
    HashPartitionedTable,
    TransactionalTable,
    WeekPartitionedTable,
    upserted,
)
from tillwatch.sources.tables import InputTables
from tillwatch.streaming.buckets import start_bucket_stream

EVALUATION_ROWS = 3 * BUCKETS_PER_DAY
MIN_TRAINING_ROWS = 4 * BUCKETS_PER_DAY

# How much history a trigger reads before its earliest changed bucket, unless a group needs more.
DEFAULT_LOOKBACK = timedelta(weeks=1)


class RetrainedModels(HashPartitionedTable, ModelTable):
    """Table storing the latest network for each retrained group."""


def forecast_and_retrain(
    tables: InputTables,
    payments: DataFrame,
    output: str,
    every: timedelta | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> StreamingQuery:
    """Forecast each new bucket with its group's active model, and retrain stale models.

    ``unscored`` lists the groups with no forecast yet, along with the reason. Models are
    committed last, so a replayed batch is scored with the same models.
    """
    spark = tables.spark
    stored_models = GroupModels.with_saved_scalers(tables).resolved()
    series_table, forecasts_table = (
        WeekPartitionedTable(spark, f"{output}/{name}")
        for name in ("series", "forecasts")
    )
    unscored_table = TransactionalTable(spark, f"{output}/unscored")
    retrained_table = RetrainedModels(spark, f"{output}/models")

    pending_groups = stored_models.roster.selectExpr(
        "series_id", "coalesce(reason, 'too_few_rows') AS reason"
    )
    unscored_table.replace(
        _find_groups_without_forecasts(pending_groups, forecasts_table.read())
        if forecasts_table.exists()
        else pending_groups
    )

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        if retrained_table.has_reached(batch_id) or (
            retrained_table.exists() and changes.isEmpty()
        ):
            return
        assignments, scorer = _get_active_models(
            stored_models, retrained_table, changes
        )
        with (
            cached(
                _build_flagged_rows(
                    _select_context_rows(series_table, changes), changes
                )
            ) as feature_rows,
            cached(
                _score_with_active_models(feature_rows, assignments, scorer)
            ) as predictions,
        ):
            new_forecasts = predictions.where("is_changed").drop(
                "is_changed", "is_judged"
            )
            new_models, *_ = run_concurrently(
                spark,
                lambda: materialize(
                    _train_replacement_models(
                        feature_rows, predictions, settings, batch_id
                    )
                ),
                lambda: forecasts_table.merge(
                    new_forecasts, _merge_keeping_first_forecast
                ),
                lambda: unscored_table.replace(
                    _find_groups_without_forecasts(unscored_table.read(), new_forecasts)
                ),
            )
        retrained_table.replace_groups(
            new_models.select("series_id"), new_models, batch_id
        )

    return start_bucket_stream(
        payments, tables, BucketRule.FLOOR, series_table, output, every, process_batch
    )


def served_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Read the forecasts from a stream's output ``folder``, with their limits, flags and model."""
    forecasts = (
        WeekPartitionedTable(spark, f"{folder}/forecasts")
        .read()
        .dropna(subset="tpv_predict")
    )
    return with_bands(forecasts).select(
        "series_id", *BAND_COLUMNS, "model_name", "is_retrained"
    )


def _find_groups_without_forecasts(
    groups: DataFrame, forecasts: DataFrame
) -> DataFrame:
    return groups.join(forecasts.dropna(subset="tpv_predict"), "series_id", "left_anti")


def _get_active_models(
    stored: GroupModels, retrained_table: RetrainedModels, changes: DataFrame
) -> tuple[DataFrame, NetworkScorer]:
    """Return each changed group's model and scaler assignment, and a scorer for those models."""
    assignments = stored.assigned().select(
        "series_id",
        "model_name",
        *get_scaler_columns(),
        F.lit(None).cast("timestamp_ntz").alias("trained_until"),
    )
    if not retrained_table.exists():
        return assignments, stored.networks
    retrained_models = retrained_table.around(changes)
    return (
        upserted(
            assignments, retrained_models.select(assignments.columns), ["series_id"]
        ),
        NetworkScorer(
            stored.networks.table.unionByName(
                retrained_models.select("model_name", *WEIGHT_COLUMNS)
            )
        ),
    )


def _select_context_rows(
    series_table: WeekPartitionedTable, changes: DataFrame
) -> DataFrame:
    """Return the recent rows of changed groups, plus the full history of those that need it.

    A group needs its full history if it is due for evaluation or too sparse to compute its lags
    from recent rows. If there are no such groups, older weekly partitions are not read.
    """
    earliest_change = changes.agg(F.min("txn_date")).first()[0]
    cutoff = earliest_change and earliest_change - DEFAULT_LOOKBACK
    changed_groups = changes.groupBy("series_id").agg(F.min("txn_date").alias("since"))
    recent_rows = series_table.between(cutoff, None).join(changed_groups, "series_id")
    is_before_change = F.col("txn_date") < F.col("since")
    is_sparse = F.count_if(is_before_change) <= features.LOOKBACK_ROWS
    full_history_groups = (
        recent_rows.withColumn("opens_day", _is_first_bucket_of_day())
        .groupBy("series_id")
        .agg(
            (is_sparse | F.bool_or(~is_before_change & F.col("opens_day"))).alias(
                "needs_more"
            )
        )
        .where("needs_more")
    )
    if full_history_groups.isEmpty():
        return recent_rows.drop("since")
    older_rows = series_table.between(None, cutoff).join(
        full_history_groups, "series_id", "left_semi"
    )
    return recent_rows.drop("since").unionByName(older_rows)


def _is_first_bucket_of_day() -> Column:
    day = F.col("txn_date").cast("date")
    return day > F.lead(day).over(time_desc_window("series_id"))


def _build_flagged_rows(series: DataFrame, changes: DataFrame) -> DataFrame:
    """Add lag features and flag the training, evaluation, start-of-day and changed rows.

    A group's latest bucket may be incomplete, so it is excluded from training and evaluation.
    """
    lagged_rows = features.with_lags(series, "series_id")
    recency_rank = F.row_number().over(time_desc_window("series_id")) - 1
    flag_columns = {
        "is_judged": recency_rank.between(1, EVALUATION_ROWS),
        "is_train": recency_rank > EVALUATION_ROWS,
        "opens_day": _is_first_bucket_of_day(),
    }
    changed_keys = changes.select(*SERIES_KEY, F.lit(True).alias("is_changed"))
    flagged_rows = (
        lagged_rows.withColumns(flag_columns)
        .join(changed_keys, SERIES_KEY, "left")
        .fillna(False)
    )
    return flagged_rows.select(
        *SERIES_KEY, "tpv", *MODEL_INPUTS, *flag_columns, "is_changed"
    )


def _score_with_active_models(
    feature_rows: DataFrame, assignments: DataFrame, scorer: NetworkScorer
) -> DataFrame:
    """Score changed and evaluation rows, with null forecasts for rows a model was trained on."""
    rows_to_score = feature_rows.where(F.col("is_changed") | F.col("is_judged")).join(
        assignments, "series_id"
    )
    is_retrained = F.col("trained_until").isNotNull()
    is_out_of_sample = ~is_retrained | (F.col("txn_date") > F.col("trained_until"))
    return with_forecast(rows_to_score, scorer).select(
        *SERIES_KEY,
        F.col("tpv").alias("tpv_real"),
        F.when(is_out_of_sample, F.col("tpv_predict")).alias("tpv_predict"),
        "model_name",
        is_retrained.alias("is_retrained"),
        "is_changed",
        "is_judged",
    )


def _merge_keeping_first_forecast(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert forecasts, updating actuals for late payments but preserving the original forecast."""
    old, new = stored.alias("old"), fresh.alias("new")
    preserved_columns = ["tpv_predict", "model_name", "is_retrained"]
    return old.join(new, SERIES_KEY, "full").select(
        *SERIES_KEY,
        F.coalesce("new.tpv_real", "old.tpv_real").alias("tpv_real"),
        *[
            F.coalesce(f"old.{name}", f"new.{name}").alias(name)
            for name in preserved_columns
        ],
    )


def _find_stale_groups(feature_rows: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the groups to retrain, with the active model's unscaled ``former_mse``, if any."""
    training_volume = F.when(F.col("is_train"), F.col("tpv"))
    training_mean = F.avg(training_volume).over(Window.partitionBy("series_id"))
    baseline_error = F.when(
        F.col("is_judged"), (F.col("tpv") - F.col("mean")).cast("double")
    )
    baseline_stats = (
        feature_rows.withColumn("mean", training_mean)
        .groupBy("series_id")
        .agg(
            F.bool_or(F.col("is_changed") & F.col("opens_day")).alias("is_due"),
            F.count_if("is_train").alias("n_train"),
            F.max(F.when(F.col("is_train"), F.col("txn_date"))).alias("trained_until"),
            mean_square(baseline_error).alias("mean_mse"),
        )
    )
    model_mse = mean_square(F.col("tpv_predict") - F.col("tpv_real")).alias(
        "former_mse"
    )
    model_errors = predictions.where("is_judged").groupBy("series_id").agg(model_mse)
    is_stale = F.col("former_mse").isNull() | (F.col("former_mse") > F.col("mean_mse"))
    return (
        baseline_stats.join(model_errors, "series_id", "left")
        .where(F.col("is_due") & is_stale & (F.col("n_train") >= MIN_TRAINING_ROWS))
        .select("series_id", "trained_until", "former_mse")
    )


def _train_replacement_models(
    feature_rows: DataFrame,
    predictions: DataFrame,
    settings: TrainingSettings,
    batch_id: int,
) -> DataFrame:
    """Train networks for stale groups, keeping those that outperform the active model, if any."""
    train_eval_rows = feature_rows.where(F.col("is_train") | F.col("is_judged"))
    stale_group_rows = train_eval_rows.join(
        _find_stale_groups(feature_rows, predictions), "series_id"
    )
    partitioned_rows = repartition_by_keys(
        stale_group_rows,
        "series_id",
        min_tasks=estimate_task_count(feature_rows.count()),
    )
    examples = features.build_scaled_examples(partitioned_rows, "series_id")
    passthrough_columns = ["trained_until", "former_mse", *get_scaler_columns()]
    candidates = fit_networks(
        examples, ["series_id"], settings, passthrough_columns
    ).withColumns(
        {
            "model_name": F.concat("series_id", F.lit(f" after batch {batch_id}")),
            "batch": F.lit(batch_id).cast("long"),
            "mse": F.col("model_mse") * range_width() ** 2,
        }
    )
    return candidates.where(
        F.col("former_mse").isNull() | (F.col("mse") < F.col("former_mse"))
    )
