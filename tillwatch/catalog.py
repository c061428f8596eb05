"""Registry of all jobs and reports, keyed by CLI command name."""

from tillwatch.plans import (
    alarms,
    archive,
    baselines,
    client_serving,
    consistent_refresh,
    dashboard,
    data_quality,
    diagnostics,
    experiments,
    extract_folders,
    extraction,
    features,
    history,
    incidents,
    lake,
    refresh,
    registry,
    scoring,
    shared_models,
    training,
    volumes,
)
from tillwatch.streaming import (
    anomalies,
    buckets,
    extracts,
    retraining,
    silences,
    spikes,
)

# Jobs write their own outputs.
JOBS = (
    lake.export_months,
    archive.extend_archive,
    lake.store_training_series,
    lake.store_combined_series,
    lake.run_sql,
    extraction.extract_groups,
    extraction.extract_missing_groups,
    extraction.extract_from_database,
    extraction.sync_from_database,
    extract_folders.bucket_files,
    extract_folders.consolidate_files,
    extract_folders.load_folder,
    extract_folders.bucket_groups,
    registry.publish_registry,
    features.store_scalers,
    training.train_clients,
    training.backtest_clients,
    training.train_and_serve,
    shared_models.train_shared,
    shared_models.fine_tune,
    experiments.tune_networks,
    volumes.cluster_clients,
    scoring.score_features,
    scoring.publish_models,
    client_serving.serve_clients,
    refresh.backfill,
    refresh.refresh,
    refresh.catch_up,
    consistent_refresh.consistent_backfill,
    consistent_refresh.consistent_refresh,
    history.import_band_files,
    history.compact_history,
    history.update_actuals,
    history.merge_daily_loads,
    alarms.publish_feed,
    dashboard.refresh_dashboard,
    buckets.keep_buckets,
    anomalies.keep_bands,
    spikes.alert_on_spikes,
    silences.track_silences,
    retraining.forecast_and_retrain,
    extracts.watch_extracts,
)

# Reports return a DataFrame, which the CLI writes.
REPORTS = (
    lake.month_range_plan,
    registry.registry_audit,
    registry.unmonitored_clients,
    data_quality.payment_filter_funnel,
    data_quality.reconcile_lake_and_live,
    data_quality.repeated_lake_payments,
    data_quality.double_charges,
    data_quality.daily_approval_rates,
    data_quality.late_arrival_profile,
    volumes.tpv_hierarchy_rollup,
    volumes.approx_series_quartiles,
    volumes.approx_payment_percentiles,
    volumes.approx_active_merchants,
    volumes.approx_heavy_merchants,
    features.buckets_per_client,
    features.series_head_tail,
    features.training_features,
    features.serving_lags,
    features.zero_filled_day_lags,
    features.describe_features,
    features.split_extent,
    features.scaled_model_inputs,
    experiments.backtest_calendar_inputs,
    experiments.backtest_origins,
    experiments.rank_forecasters,
    scoring.predict_with_routed_models,
    scoring.recursive_forecast,
    baselines.detect_client_anomalies,
    baselines.weekly_slot_anomalies,
    baselines.unflagged_outages,
    baselines.volume_level_shifts,
    baselines.sigma_clipped_baseline,
    baselines.seasonal_smoothing_forecast,
    baselines.linear_lag_baseline,
    alarms.latest_group_status,
    alarms.alarm_episodes,
    alarms.alarm_rate_by_weekday_hour,
    alarms.simultaneous_alarms,
    alarms.alarm_merchant_drilldown,
    alarms.flag_changes_after_last_run,
    alarms.band_coverage,
    alarms.band_width_sweep,
    alarms.calibrated_band_widths,
    alarms.nonpositive_limits,
    alarms.past_error_bands,
    incidents.incident_detection_score,
    diagnostics.forecast_error,
    diagnostics.lag_order_skew,
    diagnostics.bucket_rule_skew,
    diagnostics.scaler_drift,
    diagnostics.rank_stored_models,
)

# These reports read a job's output folder instead of the input tables.
OUTPUT_REPORTS = (
    anomalies.kept_bands,
    silences.silences_at,
    retraining.served_bands,
    dashboard.delivered_files,
    history.expired_versions,
)

COMMANDS = {
    function.__name__.replace("_", "-"): function
    for function in (*JOBS, *REPORTS, *OUTPUT_REPORTS)
}
