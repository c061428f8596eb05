import json
from pathlib import Path

import pytest

from tests.builders import (
    at,
    make_seasonal_volumes,
    make_sale,
    make_series_rows,
    values,
)
from tillwatch import cli
from tillwatch.catalog import COMMANDS, JOBS, OUTPUT_REPORTS, REPORTS
from tillwatch.operators.history import compute_forecast_errors
from tillwatch.sources.stored import TransactionalTable


def test_every_command_has_unique_name_and_help(capsys):
    assert len(COMMANDS) == len(JOBS) + len(REPORTS) + len(OUTPUT_REPORTS)
    parser = cli.build_parser()
    for args in [[], *[[name] for name in COMMANDS]]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
        assert "usage: tillwatch" in capsys.readouterr().out


@pytest.mark.parametrize("text", ["2023-03-01", "2023-03-01 00:00:00", "01-March-2023"])
def test_parses_multiple_date_formats(text):
    assert cli.moment(text) == at("2023-03-01")


def test_job_filters_by_date_range(spark, small_dir, output):
    period_args = ["--start", "2023-05-01", "--end", "2023-06-01"]
    cli.main(
        [
            "store-training-series",
            "--data",
            small_dir,
            "--output",
            output,
            *period_args,
        ],
        spark,
    )
    assert {
        time.month
        for time in values(TransactionalTable(spark, output).read(), "txn_date")
    } == {5}


def test_training_accepts_hyperparameters_and_upstream_job_output(
    spark, small_dir, output
):
    series_dir = f"{output}/client_series"
    cli.main(
        ["store-training-series", "--data", small_dir, "--output", series_dir], spark
    )
    training_args = ["--epochs", "1", "--batch-size", "500"]
    cli.main(
        ["train-clients", "--data", output, "--output", output, *training_args], spark
    )
    settings = json.loads(
        TransactionalTable(spark, f"{output}/models").read().first().settings
    )
    assert (settings["epochs"], settings["batch_size"], settings["learning_rate"]) == (
        1,
        500,
        0.001,
    )


def test_scoring_uses_fine_tuned_models(spark, odd_dir, tmp_path):
    tuned_dir = str(tmp_path / "tuned")
    scored_dir = str(tmp_path / "scored")
    cli.main(["fine-tune", "--data", odd_dir, "--output", tuned_dir], spark)
    cli.main(
        [
            "score-features",
            "--data",
            odd_dir,
            "--models",
            tuned_dir,
            "--output",
            scored_dir,
        ],
        spark,
    )
    models_df = TransactionalTable(spark, tuned_dir).read()
    bands_df = (
        TransactionalTable(spark, f"{scored_dir}/bands")
        .read()
        .dropna(subset=["tpv_predict", "tpv_real"])
    )
    errors_df = compute_forecast_errors(
        bands_df, models_df.select("series_id", "tpv_min", "tpv_max")
    )
    assert values(errors_df, "scaled_mse") == pytest.approx(
        values(models_df, "mse_after")
    )


def test_refresh_uses_trained_client_models(spark, tables_of, tmp_path):
    series_rows = make_series_rows("A", make_seasonal_volumes(400, 1), "2023-09-09")
    live_rows = [
        make_sale(n, time, 1, tpv) for n, (_, time, tpv) in enumerate(series_rows)
    ]
    data_dir = tables_of(
        client_series=series_rows, live_payments=live_rows, merchants=[(1, "A")]
    ).folder
    trained_dir = str(tmp_path / "trained")
    served_dir = str(tmp_path / "served")
    training_args = ["--quick", "--epochs", "20", "--train-until", "2023-10-08"]
    cli.main(
        ["train-clients", "--data", data_dir, "--output", trained_dir, *training_args],
        spark,
    )
    cli.main(
        [
            "consistent-refresh",
            "--data",
            data_dir,
            "--models",
            trained_dir,
            "--output",
            served_dir,
        ],
        spark,
    )
    bands_df = TransactionalTable(spark, f"{served_dir}/bands").read()
    assert values(bands_df, "series_id", "in_flag") == [("A", True)] * 21


def test_publishes_feed_for_date_range_and_lists_expired_versions(
    spark, odd_dir, tmp_path
):
    feed_dir = str(tmp_path / "feed")
    expired_dir = str(tmp_path / "expired")
    for period_args in ([], ["--start", "2023-10-08", "--end", "2023-10-10"]):
        cli.main(
            ["publish-feed", "--data", odd_dir, "--output", feed_dir, *period_args],
            spark,
        )
    assert {
        time.day
        for time in values(TransactionalTable(spark, feed_dir).read(), "txn_date")
    } == {8, 9}
    cli.main(["expired-versions", "--folder", feed_dir, "--output", expired_dir], spark)
    assert values(TransactionalTable(spark, expired_dir).read()) == [
        f"{feed_dir}/v000001"
    ]


def test_run_sql_queries_input_tables(spark, odd_dir, output):
    query = "SELECT max(merchant_id) AS highest FROM {merchants}"
    cli.main(
        ["run-sql", "--data", odd_dir, "--output", output, "--query", query], spark
    )
    assert values(TransactionalTable(spark, output).read()) == [14]


def test_writes_report_as_parquet_or_csv(spark, small_dir, tmp_path):
    command = ["band-coverage", "--data", small_dir, "--output"]
    cli.main([*command, str(tmp_path / "a")], spark)
    cli.main([*command, str(tmp_path / "b"), "--csv"], spark)
    lines = [
        line
        for part in tmp_path.glob("b/*/*.csv")
        for line in part.read_bytes().splitlines()[1:]
    ]
    assert (
        len(lines) == TransactionalTable(spark, str(tmp_path / "a")).read().count() > 0
    )


def test_stream_processes_available_files_and_terminates(
    spark, tables_of, tmp_path, output
):
    live_rows = [make_sale(1, "2023-10-01 09:00", 1, 5)]
    data_dir = tables_of(
        live_payments=live_rows, merchants=[(1, "A")], registry=[("A", "g", None)]
    ).folder
    landing_dir = tmp_path / "arrivals"
    landing_dir.mkdir()
    (landing_dir / "1.parquet").write_bytes(
        Path(data_dir, "live_payments.parquet").read_bytes()
    )
    cli.main(
        [
            "keep-buckets",
            "--data",
            data_dir,
            "--arrivals",
            str(landing_dir),
            "--output",
            output,
        ],
        spark,
    )
    assert values(TransactionalTable(spark, f"{output}/series").read()) == [
        ("g", at("2023-10-01 10:00"), 5, 1)
    ]
