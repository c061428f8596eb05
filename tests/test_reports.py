"""Report tests with expected values computed by hand or by brute force, not from the SQL specs."""

from collections import Counter
from datetime import date, timedelta

import pytest

from tests.builders import at, make_dataframe, make_series_rows, values
from tests.compare import run_sql
from tests.odd_rows import make_edge_case_rows
from tillwatch.operators import changes, incidents
from tillwatch.operators.alarms import calibrate_band_widths
from tillwatch.plans import alarms, baselines, data_quality
from tillwatch.sources.tables import SCHEMAS


def test_detects_level_shift_on_day_without_transactions(spark):
    segments = [(100, range(30)), (10, range(40, 70))]
    rows = [
        ("a", at("2023-01-01") + timedelta(day), tpv)
        for tpv, days in segments
        for day in days
    ]
    rows += [
        *make_series_rows("flat", [5] * 360),
        *make_series_rows("short", range(300)),
    ]
    shifts_df = changes.detect_level_shifts(
        make_dataframe(spark, SCHEMAS["client_series"], rows), "client"
    )
    assert values(
        shifts_df, "client", "shift_date", "daily_before", "daily_after", "reason"
    ) == [
        ("a", date(2023, 1, 31), 100, 7.5, None),
        ("flat", None, None, None, "no_shift"),
        ("short", None, None, None, "too_few_days"),
    ]


def test_level_shifts_match_brute_force_search_over_calendar_days(spark, sample_dir):
    series_pdf = run_sql("SELECT DISTINCT * FROM client_series", sample_dir).to_pandas()
    shift_dates = dict(
        values(baselines.volume_level_shifts(spark, sample_dir), "client", "shift_date")
    )
    for client, client_pdf in series_pdf.astype({"tpv": float}).groupby("client"):
        daily_tpv = client_pdf.resample("D", on="txn_date").tpv.sum()
        volumes = daily_tpv.to_numpy()
        splits = [
            (
                k * volumes[:k].var() + (len(volumes) - k) * volumes[k:].var(),
                daily_tpv.index[k].date(),
            )
            for k in range(14, len(volumes) - 13)
            if abs(volumes[:k].mean() - volumes[k:].mean()) >= 0.01
        ]
        assert shift_dates.pop(client) == min(splits, default=(0, None))[1]
    assert not shift_dates


def test_band_calibration_applies_same_floor_as_anomaly_flagging(spark):
    actuals = {
        "easy": range(101, 120),
        "floored": [*[10] * 5, *[110] * 11, *[300] * 3],
        "short": [100] * 8,
    }
    rows = [
        (*row, 100.0)
        for name, volumes in actuals.items()
        for row in make_series_rows(name, volumes)
    ]
    schema = (
        "series_id STRING, txn_date TIMESTAMP_NTZ, tpv_real DOUBLE, tpv_predict DOUBLE"
    )
    widths_df = calibrate_band_widths(
        make_dataframe(spark, schema, rows), at("2024-01-01")
    )
    assert values(widths_df, "series_id", "half_width", "fitted_pct", "reason") == [
        ("easy", 18.01, pytest.approx(1800 / 19), None),
        ("floored", 90.01, pytest.approx(1600 / 19), "below_the_floor"),
        ("short", None, None, "too_few_rows"),
    ]


def test_every_group_meets_target_coverage_or_reports_a_reason(spark, sample_dir):
    width_rows = alarms.calibrated_band_widths(spark, sample_dir).collect()
    groups = run_sql("SELECT DISTINCT series_id FROM forecast_history", sample_dir)
    assert len(width_rows) == groups.num_rows
    assert all(row.reason or row.fitted_pct >= 90 for row in width_rows)


def test_double_charge_window_is_ten_seconds_inclusive(spark, tables_of):
    offsets_by_client = {
        "ten": [9, 19],
        "eleven": [9, 20],
        "thrice": [0, 10, 20],
        "at once": [5, 5],
    }
    payment_rows = [
        (
            10 * merchant_id + n,
            at("2023-08-01") + timedelta(seconds=offset),
            merchant_id,
            7,
            "aprobada",
            "venta",
        )
        for merchant_id, offsets in enumerate(offsets_by_client.values())
        for n, offset in enumerate(offsets)
    ]
    tables = tables_of(
        lake_payments=payment_rows + payment_rows,
        merchants=enumerate(offsets_by_client),
    )
    double_charges_df = data_quality.double_charges(spark, tables.folder)
    assert values(
        double_charges_df, "client", "n_sales", "n_doubled", "doubled_tpv"
    ) == [
        ("at once", 2, 1, 7),
        ("ten", 2, 1, 7),
        ("thrice", 3, 2, 14),
    ]


def test_approval_attempts_sum_to_dated_sales_of_watchlist_clients(spark, odd_dir):
    rows = make_edge_case_rows()
    watchlist_merchants = {
        merchant_id
        for merchant_id, client in rows["merchants"]
        if (client,) in rows["watchlist"]
    }
    status_counts = Counter(
        status
        for _, txn_date, merchant_id, _, status, txn_type in rows["lake_payments"]
        if txn_date and merchant_id in watchlist_merchants and txn_type == "venta"
    )
    rates_pdf = data_quality.daily_approval_rates(spark, odd_dir).toPandas()
    assert rates_pdf.n_attempts.sum() == status_counts.total()
    assert rates_pdf.n_approved.sum() == status_counts["aprobada"]


def test_alarm_matches_strictly_between_incident_start_and_two_hours_after_end(spark):
    incident_rows = [(1, "g", None, "2023-09-01 10:00", "2023-09-01 12:00", "rush")]
    incidents_df = incidents.resolve_group_incidents(
        make_dataframe(spark, SCHEMAS["known_incidents"], incident_rows),
        make_dataframe(spark, SCHEMAS["registry"], []),
    )
    alarm_times = ["10:00:00", "10:00:30", "13:59:59", "14:00:00"]
    schema = "series_id STRING, alarm STRING, raised_at TIMESTAMP_NTZ"
    alarms_df = make_dataframe(
        spark, schema, [("g", "spike", f"2023-09-01 {time}") for time in alarm_times]
    )
    scores_df = incidents.compute_detection_scores(alarms_df, incidents_df, ["spike"])
    assert values(
        scores_df, "incident_kind", "precision", "recall", "mean_delay_seconds"
    ) == [
        ("any", 0.5, 1, 30),
        ("outage", 0, None, None),
        ("rush", 0.5, 1, 30),
        ("slump", 0, None, None),
    ]
