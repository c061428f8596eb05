"""Evaluate each alarm type against the incidents logged by operators."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch import defaults
from tillwatch.forecasting.serving import GroupModels, compute_bands_by_training_rules
from tillwatch.functions.times import BUCKET_DURATION, in_period
from tillwatch.operators import bands, history, incidents, series
from tillwatch.plans.alarms import build_banded_history
from tillwatch.sources.tables import InputTables
from tillwatch.streaming.buckets import filter_on_time_payments
from tillwatch.streaming.silences import detect_historical_silences
from tillwatch.streaming.spikes import detect_historical_spikes


def incident_detection_score(
    spark: SparkSession,
    data_dir: str,
    start: datetime = defaults.INCIDENT_LOG_START,
    clock: datetime = defaults.CURRENT_TIME,
) -> DataFrame:
    """Compute precision, recall and detection delay for the five alarm types since ``start``.

    ``start`` is the beginning of the incident log. A bucket alarm counts as raised when the bucket
    closes, and a silence alarm when its timeout expires. Streaming alarms are computed in batch
    mode using the same rules as the streaming jobs.
    """
    tables = InputTables(spark, data_dir)
    error_bands_df = bands.with_error_bands(
        history.get_complete_forecasts(tables.forecast_history)
    )
    volumes_df = series.aggregate_group_volumes(
        filter_on_time_payments(tables.live_payments), tables.merchants, tables.registry
    )
    network_bands_df = compute_bands_by_training_rules(
        volumes_df, GroupModels.for_training_rules(tables)
    )
    is_anomaly = ~F.col("in_flag")
    bucket_time = F.col("txn_date")
    alarm_sources = {
        "band": (
            build_banded_history(tables).where(is_anomaly),
            bucket_time + F.lit(BUCKET_DURATION / 2),
        ),
        "past_error": (
            error_bands_df.where(is_anomaly),
            bucket_time + F.lit(BUCKET_DURATION / 2),
        ),
        "network": (
            network_bands_df.where(is_anomaly),
            bucket_time + F.lit(BUCKET_DURATION),
        ),
        "spike": (detect_historical_spikes(tables), F.col("recorded_at")),
        "silence": (
            detect_historical_silences(tables, clock),
            F.col("silent_from") + F.lit(BUCKET_DURATION),
        ),
    }
    alarm_dfs = [
        df.select(
            "series_id", F.lit(alarm_type).alias("alarm"), raised_at.alias("raised_at")
        )
        for alarm_type, (df, raised_at) in alarm_sources.items()
    ]
    alarms_df = reduce(DataFrame.unionByName, alarm_dfs).where(
        in_period(start, None, "raised_at")
    )
    incidents_df = incidents.resolve_group_incidents(
        tables.known_incidents, tables.registry
    )
    return incidents.compute_detection_scores(
        alarms_df, incidents_df, list(alarm_sources)
    )
