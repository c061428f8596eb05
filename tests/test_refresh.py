"""Tests for the incremental jobs: reruns, restarts and side outputs."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import TWO_HOURS, at, values
from tests.compare import assert_same_rows, run_sql
from tests.odd_rows import BUSY, make_edge_case_rows
from tillwatch import defaults
from tillwatch.functions.times import in_period, timestamp_ntz_literal
from tillwatch.operators import payments
from tillwatch.operators.alarms import feed
from tillwatch.plans import alarms, consistent_refresh, dashboard, history, refresh
from tillwatch.sources.csv_folder import CsvFolder
from tillwatch.sources.stored import TransactionalTable
from tillwatch.sources.tables import InputTables
from tillwatch.sql_specs import load_sql_spec


def test_refresh_is_idempotent(spark, odd, output):
    first_run_df = refresh.refresh(odd, output)
    assert_same_rows(refresh.refresh(odd, output), first_run_df)

    part_files = list(Path(output).glob("anomalies/v000002/*.csv"))
    assert part_files and all(
        path.read_bytes().startswith(b"\xef\xbb\xbfseries_id,") for path in part_files
    )
    extracts_df, series_df, unscored_df = (
        TransactionalTable(spark, f"{output}/{name}").read()
        for name in ("extracts", "series", "unscored")
    )
    assert sum(values(extracts_df, "tpv")) == sum(values(series_df, "tpv"))
    assert values(series_df.where("is_placeholder"), "series_id") == [
        "no clients",
        "no payments",
    ]
    assert values(unscored_df) == [("no model", "no_model")]


def test_refresh_updates_backfilled_history_incrementally(odd, output):
    backfilled_df = refresh.backfill(odd, output)
    refreshed_df = refresh.refresh(odd, output)
    columns = ["series_id", "txn_date", "tpv_predict", "tpv_real"]
    before_cutoff = in_period(None, at("2023-10-09"))
    assert values(refreshed_df.where(before_cutoff), *columns) == values(
        backfilled_df.where(before_cutoff), *columns
    )
    assert values(refreshed_df, *columns) != values(backfilled_df, *columns)


def test_reports_read_history_written_to_input_folder_by_refresh(spark, tables_of):
    tables = tables_of(**make_edge_case_rows())
    flagged_df = refresh.refresh(tables, tables.folder)
    assert_same_rows(alarms.publish_alarm_feed(spark, tables.folder), feed(flagged_df))


def test_refresh_uses_history_imported_from_band_files(spark, tables_of, tmp_path):
    lines = [
        "\ufefftxn_date,tpv_predict,lim_inf,lim_sup,tpv_real,floor,in_flag",
        "2023-10-01 00:00:00,99.0,,,5.0,24.75,False",
        "2023-10-01 02:00:00,20.0,10.0,30.0,,5.0,False",
        "2023-10-01 00:00:00,10.0,2.5,20.0,9.0,2.5,True",
        "2023-10-01 04:00:00,30.0,20.0,40.0,50.0,7.5,False",
    ]
    (tmp_path / "_a group.csv").write_bytes("\r\n".join(lines).encode())
    tables = tables_of()
    history.import_band_files(spark, str(tmp_path), f"{tables.folder}/forecast_history")
    columns = ["series_id", "tpv_predict", "lim_sup", "tpv_real", "in_flag"]
    for run_time in (defaults.CURRENT_TIME, defaults.CURRENT_TIME + TWO_HOURS):
        assert values(refresh.refresh(tables, tables.folder, run_time), *columns) == [
            ("_a group", 10, 20, 9, True),
            ("_a group", 20, 30, 0, False),
            ("_a group", 30, 40, 50, False),
        ]


def test_catch_up_matches_sequential_refreshes(odd, tmp_path):
    for runs_ago in (2, 1, 0):
        run_time = defaults.CURRENT_TIME - TWO_HOURS * runs_ago
        recorded_df = odd.live_payments.where(
            F.col("recorded_at") <= timestamp_ntz_literal(run_time)
        )
        sequential_df = refresh.refresh(
            odd.replacing(live_payments=recorded_df), str(tmp_path / "a"), run_time
        )
    catch_up_df = refresh.catch_up(odd, str(tmp_path / "b"), n_runs=3)
    assert_same_rows(catch_up_df.drop("scored_at"), sequential_df)


def test_catch_up_resumes_after_last_committed_run(spark, odd, odd_dir, output):
    refresh.catch_up(odd, output, defaults.CURRENT_TIME - TWO_HOURS * 7, n_runs=5)
    assert (
        TransactionalTable(spark, f"{output}/forecast_history").mark()
        == "2023-10-11T20:20:00"
    )
    resumed_df = refresh.catch_up(odd, output, runs_per_commit=4)
    assert_same_rows(resumed_df, run_sql(load_sql_spec("replay_refresh_runs"), odd_dir))
    assert len(list(Path(output).glob("forecast_history/v*"))) == 3


def test_consistent_refresh_reuses_stored_forecasts_and_is_idempotent(
    spark, odd, odd_dir, output
):
    recorded_df = payments.filter_by_recorded_at(
        odd.live_payments, end=defaults.LAST_RUN
    )
    consistent_refresh.consistent_backfill(
        odd.replacing(live_payments=recorded_df), output
    )
    expected = run_sql(load_sql_spec("refresh_anomalies_consistent"), odd_dir)
    for _ in range(2):
        assert_same_rows(consistent_refresh.consistent_refresh(odd, output), expected)
    assert values(TransactionalTable(spark, f"{output}/unscored").read()) == [
        ("", "no_scaler"),
        ("no clients", "no_scaler"),
        ("no model", "no_model"),
        ("no payments", "too_few_rows"),
        ("no scaler", "no_scaler"),
    ]


def test_daily_loads_resume_without_double_counting(odd, odd_dir, output):
    cutoff = F.struct(
        timestamp_ntz_literal(defaults.LAST_RUN), F.lit(1800).cast("long")
    )
    recorded_df = odd.live_payments.where(F.struct("recorded_at", "txn_id") < cutoff)
    history.merge_daily_loads(odd.replacing(live_payments=recorded_df), output)
    expected = run_sql(load_sql_spec("upsert_group_series"), odd_dir)
    for _ in range(2):
        assert_same_rows(history.merge_daily_loads(odd, output), expected)


def test_history_jobs_can_be_chained_on_the_same_table(spark, tables_of):
    folder = tables_of(**make_edge_case_rows()).folder
    history_path = f"{folder}/forecast_history"
    history.compact_history(InputTables(spark, folder), history_path)
    expected = run_sql(load_sql_spec("update_stored_actuals"), folder)
    for _ in range(2):
        assert_same_rows(
            history.update_actuals(InputTables(spark, folder), history_path), expected
        )
    flagged_df = refresh.refresh(InputTables(spark, folder), folder)
    coverage_df = alarms.band_coverage(spark, folder)
    assert sum(values(coverage_df, "n_in")) == flagged_df.where("in_flag").count()


def test_rejects_earlier_run_time_unless_rewind_is_set(odd, output):
    refresh.refresh(odd, output, at("2032-10-12"))
    for job in (refresh.refresh, refresh.catch_up):
        with pytest.raises(ValueError, match="refreshed at 2032"):
            job(odd, output)
    assert defaults.CURRENT_TIME in values(
        refresh.refresh(odd, output, rewind=True), "txn_date"
    )


def test_changed_model_or_removed_scaler_invalidates_stored_bands(odd, tmp_path):
    modified_tables = odd.replacing(
        forecast_models=odd.forecast_models.withColumn("dense_bias", F.lit(0.9)),
        saved_scalers=odd.saved_scalers.where(F.col("series_id") != BUSY),
    )
    backfilled_dir = str(tmp_path / "used")
    fresh_dir = str(tmp_path / "fresh")
    consistent_refresh.consistent_backfill(odd, backfilled_dir)
    consistent_refresh.write_group_series(odd, fresh_dir)
    expected = consistent_refresh.consistent_refresh(modified_tables, fresh_dir)
    assert_same_rows(
        consistent_refresh.consistent_refresh(modified_tables, backfilled_dir), expected
    )


def test_interrupted_dashboard_refresh_preserves_published_files(
    odd, output, monkeypatch
):
    def read_published_files() -> dict[Path, bytes]:
        return {
            path: path.read_bytes()
            for path in Path(output).glob("current/**/part-*.csv")
        }

    def raise_interrupted(*args) -> None:
        raise InterruptedError

    dashboard.refresh_dashboard(odd, output)
    files_before = read_published_files()
    [header_only_file] = Path(output).glob(
        "current/extracts/file_name=no payments_data.csv/*.csv"
    )
    assert files_before[header_only_file] == b"\xef\xbb\xbftxn_date,tpv,client\n"
    monkeypatch.setattr(CsvFolder, "write", raise_interrupted)
    with pytest.raises(InterruptedError):
        dashboard.refresh_dashboard(odd, output, defaults.CURRENT_TIME + TWO_HOURS)
    assert read_published_files() == files_before


def test_feed_for_period_matches_filtered_full_feed(odd, output):
    start, end = at("2023-10-08"), at("2023-10-10")
    full_feed_df = alarms.publish_feed(odd, output)
    period_feed_df = alarms.publish_feed(odd, output, start, end)
    assert_same_rows(period_feed_df, full_feed_df.where(in_period(start, end)))
