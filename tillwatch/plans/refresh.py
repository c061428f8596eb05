"""Two-hourly refresh, backfill and outage catch-up jobs, using the serving rules.

The jobs share one output folder, and each builds on the history written by the previous run:

- ``forecast_history``: predictions and actuals, seeded from the input table of the same name;
- ``anomalies``: the full history with limits and flags, as CSV for the dashboard;
- ``extracts`` and ``series``: the most recently scored payments and two-hour series;
- ``unscored``: the groups without a forecast, and the reason for each.

If the output folder is also the input folder, the alarm reports read the refreshed history.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch import defaults
from tillwatch.forecasting.serving import GroupModels, forecast_by_serving_rules
from tillwatch.functions.times import (
    BUCKET_DURATION,
    BUCKETS_PER_DAY,
    BucketRule,
    timestamp_ntz_literal,
    seconds_between,
)
from tillwatch.operators import bands, history, payments, registry, series
from tillwatch.operators.joins import aggregate_measures
from tillwatch.operators.partitioning import repartition_by_keys
from tillwatch.operators.series import SERIES_KEY
from tillwatch.session import run_concurrently, new_scratch_path
from tillwatch.sources.csv_files import publish_csv
from tillwatch.sources.database import Database
from tillwatch.sources.stored import TransactionalTable, WeekPartitionedTable
from tillwatch.sources.tables import InputTables

ANOMALY_COLUMNS = [
    *SERIES_KEY,
    "tpv_predict",
    "lim_inf",
    "lim_sup",
    "tpv_real",
    "floor_value",
    "in_flag",
]


def refresh(
    tables: InputTables,
    output: str,
    clock: datetime = defaults.CURRENT_TIME,
    database: Database | None = None,
    rewind: bool = False,
) -> DataFrame:
    """Extract and score the last three days, merge them into the history, and re-flag all rows.

    The history is committed with ``clock`` as its watermark. Rerunning with the same ``clock``
    leaves it unchanged. An earlier ``clock`` is rejected unless ``rewind`` is set to recover from a
    mistyped timestamp. If ``database`` is given, payments and merchants are read from it once.
    """
    history_table = TransactionalTable(tables.spark, f"{output}/forecast_history")
    if rewind:
        history_table.forget_mark()
    _validate_refresh_time(history_table, clock)
    start = clock - defaults.REFRESH_WINDOW
    tables = database.in_place_of(tables, start) if database else tables
    recent_payments_df = payments.filter_counted_live(tables.live_payments, start)
    group_payments_df = payments.with_group(
        recent_payments_df, tables.merchants, tables.registry, "txn_date", "tpv"
    )
    extracts_table = TransactionalTable(tables.spark, f"{output}/extracts")
    extracts_table.replace(group_payments_df.sortWithinPartitions(*SERIES_KEY))
    volumes_df = series.aggregate_bucket_volumes(
        extracts_table.read(), "series_id", rule=BucketRule.NEAREST
    )
    return _score_and_publish(tables, output, volumes_df, clock, mark=clock.isoformat())


def backfill(
    tables: InputTables,
    output: str,
    start: datetime = defaults.BACKFILL_START,
    clock: datetime = defaults.CURRENT_TIME,
    database: Database | None = None,
) -> DataFrame:
    """Score all payments since ``start``, merge them into the history, and re-flag all rows."""
    tables = database.in_place_of(tables, start) if database else tables
    payments_df = payments.filter_counted_live(tables.live_payments, start)
    volumes_df = series.aggregate_group_volumes(
        payments_df, tables.merchants, tables.registry, BucketRule.NEAREST
    )
    return _score_and_publish(tables, output, volumes_df, clock)


def catch_up(
    tables: InputTables,
    output: str,
    clock: datetime = defaults.CURRENT_TIME,
    n_runs: int = BUCKETS_PER_DAY,
    runs_per_commit: int = BUCKETS_PER_DAY,
) -> DataFrame:
    """Replay ``n_runs`` missed refreshes at two-hour intervals, ending at ``clock``.

    Each run sees only the payments recorded by its run time. Its forecasts do not depend on earlier
    runs, so ``runs_per_commit`` runs are scored in one batch, keeping the latest result per bucket.
    The last completed run time is committed as the watermark, from which a restart resumes.
    """
    history_table = WeekPartitionedTable(tables.spark, f"{output}/forecast_history")
    _validate_refresh_time(history_table, clock)
    models = GroupModels.without_scalers(tables)
    run_times = [clock - BUCKET_DURATION * offset for offset in reversed(range(n_runs))]
    missed_run_times = [
        run_time
        for run_time in run_times
        if not history_table.has_reached(run_time.isoformat())
    ]
    for batch_start in range(0, len(missed_run_times), runs_per_commit):
        batch = missed_run_times[batch_start : batch_start + runs_per_commit]
        forecasts_df = forecast_by_serving_rules(
            _build_series_as_of(tables, batch), models, "run_at"
        )
        latest_df = forecasts_df.groupBy(*SERIES_KEY).agg(
            *[
                F.max_by(col_name, "run_at").alias(col_name)
                for col_name in history.VALUE_COLUMNS
            ],
            F.max("run_at").alias("run_at"),
        )
        _merge_into_history(
            tables, history_table, latest_df, mark=batch[-1].isoformat()
        )
    scored_at = F.when(~F.col("is_seed"), F.col("run_at")).alias("scored_at")
    return _publish_anomalies(history_table, output, scored_at)


def refresh_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the two-hourly refresh and return every group's flagged history."""
    return refresh(InputTables(spark, data_dir), new_scratch_path(spark, "refresh"))


def backfill_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all payments since the backfill start and return every group's flagged history."""
    return backfill(InputTables(spark, data_dir), new_scratch_path(spark, "backfill"))


def replay_refresh_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the twelve refreshes of a missed day and return every group's flagged history."""
    return catch_up(InputTables(spark, data_dir), new_scratch_path(spark, "catch-up"))


def _validate_refresh_time(history_table: TransactionalTable, clock: datetime) -> None:
    if (history_table.mark() or "") > clock.isoformat():
        raise ValueError(
            f"{history_table.location.path} was refreshed at {history_table.mark()}, which is after {clock}."
            " If that was a mistake, refresh with rewind."
        )


def _score_and_publish(
    tables: InputTables,
    output: str,
    volumes_df: DataFrame,
    clock: datetime,
    mark: str | None = None,
) -> DataFrame:
    spark = tables.spark
    models = GroupModels.without_scalers(tables)
    groups_df = registry.get_distinct_groups(tables.registry)
    series_df = series.with_placeholders(
        volumes_df, groups_df, timestamp_ntz_literal(clock)
    )
    series_table, _ = run_concurrently(
        spark,
        lambda: TransactionalTable(spark, f"{output}/series").replace(
            series.partition_and_sort(series_df)
        ),
        lambda: TransactionalTable(spark, f"{output}/unscored").replace(
            models.unscored()
        ),
    )
    forecasts_df = forecast_by_serving_rules(series_table.read(), models).withColumn(
        "run_at", timestamp_ntz_literal(clock)
    )
    history_table = WeekPartitionedTable(spark, f"{output}/forecast_history")
    _merge_into_history(tables, history_table, forecasts_df, mark)
    return _publish_anomalies(history_table, output)


def _publish_anomalies(
    history_table: WeekPartitionedTable, output: str, *extra_cols: Column
) -> DataFrame:
    forecasts_df = history_table.read().fillna(0.0, history.VALUE_COLUMNS)
    bands_df = bands.with_bands(forecasts_df).select(*ANOMALY_COLUMNS, *extra_cols)
    return publish_csv(bands_df, f"{output}/anomalies", byte_order_mark=True)


def _merge_into_history(
    tables: InputTables,
    history_table: WeekPartitionedTable,
    forecasts_df: DataFrame,
    mark: str | None = None,
) -> None:
    updates_df = forecasts_df.withColumn("is_seed", F.lit(False))
    existing_df = (
        history_table.read() if history_table.exists() else tables.forecast_history
    )
    # A history written here by another job is not yet partitioned by week, so it is also seed data.
    if "is_seed" in existing_df.columns:
        history_table.merge(updates_df, history.with_newer, mark)
    else:
        history_table.replace(
            history.with_newer(
                existing_df.withColumn("is_seed", F.lit(True)), updates_df
            ),
            mark,
        )


def _build_series_as_of(
    tables: InputTables, run_times: Sequence[datetime]
) -> DataFrame:
    """Build each group's point-in-time series for each of ``run_times``, keyed by ``run_at``.

    A payment is visible to a contiguous range of runs, from the first after it was recorded to the
    last whose window contains it. Payments are pre-aggregated per range, so only the totals are
    exploded across runs.
    """
    window_start = run_times[0] - defaults.REFRESH_WINDOW
    recent_payments_df = payments.filter_counted_live(
        tables.live_payments, window_start
    )
    recorded_df = recent_payments_df.where(
        F.col("recorded_at") <= timestamp_ntz_literal(run_times[-1])
    )

    def get_run_offset(origin: datetime, time_col: str) -> Column:
        return (
            seconds_between(timestamp_ntz_literal(origin), F.col(time_col))
            / BUCKET_DURATION.total_seconds()
        )

    def explode_runs(
        df: DataFrame, first_index: Column, last_index: Column
    ) -> DataFrame:
        exploded_df = df.withColumn(
            "_run", F.explode(F.sequence(first_index, last_index))
        )
        run_at = timestamp_ntz_literal(run_times[0]) + F.lit(BUCKET_DURATION) * F.col(
            "_run"
        )
        return exploded_df.withColumn("run_at", run_at).drop("_run")

    first_run = F.lit(0)
    last_run = F.lit(len(run_times) - 1)
    run_range_cols = {
        "_first": F.greatest(
            F.ceil(get_run_offset(run_times[0], "recorded_at")), first_run
        ),
        "_last": F.least(F.floor(get_run_offset(window_start, "txn_date")), last_run),
    }
    visible_df = recorded_df.withColumns(run_range_cols).where(
        F.col("_first") <= F.col("_last")
    )
    bucketed_df = series.assign_time_buckets(visible_df, BucketRule.NEAREST)
    range_totals_df = payments.aggregate_by_group(
        bucketed_df, tables.merchants, tables.registry, ["txn_date", *run_range_cols]
    )
    per_run_df = explode_runs(range_totals_df, F.col("_first"), F.col("_last"))
    volumes_df = aggregate_measures(
        per_run_df, [*SERIES_KEY, "run_at"], payments.VOLUME_MEASURES
    )
    expected_keys_df = explode_runs(
        registry.get_distinct_groups(tables.registry), first_run, last_run
    )
    return repartition_by_keys(
        series.with_placeholders(volumes_df, expected_keys_df, F.col("run_at")),
        "series_id",
    )
