"""Streaming jobs match the batch results across micro-batches, restarts and replays."""

import os
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    make_arrow_table,
    at,
    make_seasonal_volumes,
    make_dataframe,
    make_sale,
    make_scaler_row,
    make_series_rows,
    make_model_row,
    values,
)
from tests.compare import assert_same_rows, run_sql
from tests.odd_rows import make_edge_case_rows
from tillwatch import defaults
from tillwatch.operators import ordering
from tillwatch.sources.csv_folder import CsvFolder
from tillwatch.sources.locations import OutputVersion
from tillwatch.sources.stored import TransactionalTable, WeekPartitionedTable
from tillwatch.sources.tables import SCHEMAS
from tillwatch.sql_specs import load_sql_spec
from tillwatch.streaming import (
    anomalies,
    buckets,
    extracts,
    retraining,
    runs,
    silences,
    spikes,
)

THREE_DAYS = timedelta(days=3)


class PaymentFileSource:
    """A landing directory for payments, with one Parquet file per micro-batch."""

    def __init__(self, folder: Path):
        self.folder = folder
        folder.mkdir()

    def land(self, *batches: list[tuple]) -> None:
        for rows in batches:
            file_index = len(os.listdir(self.folder))
            file = self.folder / f"{file_index}.parquet"
            pq.write_table(make_arrow_table(SCHEMAS["live_payments"], rows), file)
            os.utime(file, (1e9 + file_index, 1e9 + file_index))

    def run(self, job, tables, output: str):
        query = job(
            tables, runs.read_payment_stream(tables.spark, str(self.folder), 1), output
        )
        query.awaitTermination()
        return query


@pytest.fixture
def arrivals(tmp_path) -> PaymentFileSource:
    return PaymentFileSource(tmp_path / "arrivals")


@pytest.fixture
def stop_after_commit_to(monkeypatch):
    """Run a job and inject a mid-batch failure right after its next commit to the given table."""
    original_commit = OutputVersion.commit

    def run(table_name: str, job) -> None:
        def commit_and_fail(version: OutputVersion, **metadata) -> None:
            original_commit(version, **metadata)
            if Path(version.location.path).parent.name == table_name:
                raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(OutputVersion, "commit", commit_and_fail)
            job()

    return run


@pytest.fixture
def run_with_a_stop(odd, arrivals, output, stop_after_commit_to):
    """Stream the edge-case payments in three micro-batches, failing and replaying the second."""
    payments = sorted(
        make_edge_case_rows()["live_payments"], key=lambda row: (row[-1], row[0])
    )

    def run(job, table_name: str) -> None:
        arrivals.land(payments[:800])
        arrivals.run(job, odd, output)
        arrivals.land(payments[800:1100], payments[1100:])
        stop_after_commit_to(table_name, lambda: arrivals.run(job, odd, output))
        arrivals.run(job, odd, output)

    return run


def query_group_payments(data_dir: str) -> list[dict]:
    statement = f"{load_sql_spec('parts/group_payments')} ORDER BY recorded_at, txn_id"
    return run_sql(statement, data_dir).to_pylist()


def test_buckets_match_batch_result(spark, odd_dir, output, run_with_a_stop):
    run_with_a_stop(buckets.keep_buckets, "series")
    amounts = defaultdict(list)
    for row in query_group_payments(odd_dir):
        if row["recorded_at"] - row["txn_date"] <= THREE_DAYS:
            amounts[row["series_id"], row["nearest_bucket"]].append(row["tpv"])
    expected = sorted((*key, sum(tpv), len(tpv)) for key, tpv in amounts.items())
    assert values(TransactionalTable(spark, f"{output}/series").read()) == expected


def test_future_event_times_and_late_files_do_not_drop_payments(
    spark, tables_of, arrivals, output
):
    tables = tables_of(merchants=[(1, "A")], registry=[("A", "g", None)])
    arrivals.land(
        [
            make_sale(1, "2023-09-01", 1, 1),
            make_sale(2, "2024-09-01", 1, 2, recorded_at="2023-09-01"),
        ],
        [make_sale(3, "2023-09-04", 1, 4)],
        [
            make_sale(4, "2023-09-01", 1, 8, recorded_at="2023-09-04"),
            make_sale(5, "2023-09-01", 1, 16, recorded_at="2023-09-04 00:00:01"),
        ],
        [make_sale(6, "2023-10-01", 1, 32)],
        [make_sale(7, "2023-10-01", 1, 64)],
        [make_sale(8, "2023-09-04", 1, 128)],
    )
    query = arrivals.run(buckets.keep_buckets, tables, output)
    assert values(TransactionalTable(spark, f"{output}/series").read(), "tpv") == [
        2,
        9,
        96,
        132,
    ]
    assert not query.lastProgress.stateOperators


def test_bands_match_batch_result(spark, odd_dir, output, run_with_a_stop):
    run_with_a_stop(anomalies.keep_bands, "series")
    statement = f"""
        WITH series AS (
            SELECT series_id, floor_bucket AS txn_date, sum(tpv) AS tpv
            FROM ({load_sql_spec("parts/group_payments")}) p
            WHERE recorded_at <= p.txn_date + INTERVAL 3 DAY GROUP BY 1, 2)
        SELECT * FROM ({load_sql_spec("parts/training_rule_bands")})"""
    assert_same_rows(anomalies.kept_bands(spark, output), run_sql(statement, odd_dir))
    unscored_df = TransactionalTable(spark, f"{output}/unscored").read()
    assert ("no payments", "too_few_rows") in values(unscored_df)


def test_bands_are_recomputed_only_for_changed_groups_and_models(
    spark, tables_of, arrivals, output
):
    def make_tables(seed: int, groups_with_scaler: str):
        return tables_of(
            merchants=enumerate("abc"),
            registry=[(name, name, name) for name in "abc"],
            forecast_models=[
                make_model_row(name, seed * (name == "b")) for name in "abc"
            ],
            saved_scalers=[
                make_scaler_row(name, 0.0, 2000.0) for name in groups_with_scaler
            ],
        )

    def get_band_files() -> set[str]:
        return set(anomalies.kept_bands(spark, output).inputFiles())

    def get_predictions(group: str) -> list[float]:
        bands_df = anomalies.kept_bands(spark, output)
        return values(bands_df.where(bands_df.series_id == group), "tpv_predict")

    seasonal_rows = make_series_rows("A", make_seasonal_volumes(20, 1), "2023-09-01")
    arrivals.land(
        [
            make_sale(0, time, merchant_id, tpv)
            for _, time, tpv in seasonal_rows
            for merchant_id in range(3)
        ]
    )
    arrivals.run(anomalies.keep_bands, make_tables(1, "abc"), output)
    initial_files = get_band_files()
    predictions_b = get_predictions("b")
    arrivals.land([make_sale(1, "2023-09-03", 0, 5)])
    arrivals.run(anomalies.keep_bands, make_tables(1, "abc"), output)
    assert (len(initial_files), len(initial_files & get_band_files())) == (3, 2)

    predictions_a = get_predictions("a")
    arrivals.run(anomalies.keep_bands, make_tables(2, "ab"), output)
    assert (
        get_predictions("a") == predictions_a
        and len(predictions_a) == 7
        and get_predictions("c") == []
    )
    assert len(get_predictions("b")) == 6 and not set(get_predictions("b")) & set(
        predictions_b
    )
    assert values(TransactionalTable(spark, f"{output}/unscored").read()) == [
        ("c", "no_scaler")
    ]


@pytest.mark.parametrize(
    ("stop_after", "rows_per_task"), [("alerts", 1000), ("volumes", 1)]
)
def test_spikes_match_batch_result(
    spark, odd_dir, output, run_with_a_stop, monkeypatch, stop_after, rows_per_task
):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", rows_per_task)
    run_with_a_stop(spikes.alert_on_spikes, stop_after)
    history = run_sql(load_sql_spec("parts/banded_history"), odd_dir).to_pylist()
    upper_limits = {
        (row["series_id"], row["txn_date"]): row["lim_sup"] for row in history
    }
    running_totals, expected = Counter(), {}
    for row in query_group_payments(odd_dir):
        key = row["series_id"], row["nearest_bucket"]
        running_totals[key] += row["tpv"]
        if (
            upper_limits.get(key) is not None
            and running_totals[key] > upper_limits[key]
        ):
            expected.setdefault(
                key, (*key, row["txn_id"], row["recorded_at"], running_totals[key])
            )
    alerts_df = TransactionalTable(spark, f"{output}/alerts").read()
    assert expected and values(alerts_df.drop("lim_sup")) == sorted(expected.values())


@pytest.mark.parametrize("stop_after", ["closed", "open"])
def test_silences_match_batch_result(
    spark, odd_dir, output, run_with_a_stop, stop_after
):
    run_with_a_stop(silences.track_silences, stop_after)
    statement = f"""
        SELECT series_id, list(DISTINCT recorded_at ORDER BY recorded_at) AS times
        FROM live_payments JOIN ({load_sql_spec("parts/group_merchants")}) USING (merchant_id)
        WHERE status = 'aprobada' AND txn_type IN ('venta', 'devolucion') GROUP BY series_id"""
    as_of = at("2023-10-22 12:00")
    gaps = [
        (row["series_id"], start, end, ((end or as_of) - start).total_seconds())
        for row in run_sql(statement, odd_dir).to_pylist()
        for start, end in zip(row["times"], [*row["times"][1:], None])
    ]
    expected = sorted(gap for gap in gaps if gap[-1] > 7200)
    assert any(end is None for _, _, end, _ in expected)
    assert values(silences.silences_at(spark, output, as_of)) == expected


def test_open_silence_closes_when_payments_resume(spark, tables_of, arrivals, output):
    tables = tables_of(merchants=[(1, "A")], registry=[("A", "g", None)])
    arrivals.land(
        [
            make_sale(1, "2023-10-12 04:00", 1, 1),
            make_sale(2, None, 1, 1, "2023-10-12 06:00"),
        ]
    )
    arrivals.run(silences.track_silences, tables, output)
    assert values(silences.silences_at(spark, output)) == [
        ("g", at("2023-10-12 06:00"), None, 15_600)
    ]
    arrivals.land([make_sale(3, defaults.CURRENT_TIME, 1, 1)])
    arrivals.run(silences.track_silences, tables, output)
    assert values(silences.silences_at(spark, output), "silent_until") == [
        defaults.CURRENT_TIME
    ]


def test_extract_files_are_ingested_exactly_once(
    spark, tmp_path, output, stop_after_commit_to
):
    folder = tmp_path / "landing"
    folder.mkdir()

    def write_extracts(*file_names: str) -> None:
        for file_name in file_names:
            # The last line is deliberately truncated.
            (folder / file_name).write_text(
                "txn_date,tpv,client\n2023-08-01 10:00:00,2,A\n2023-08"
            )

    def run_ingestion():
        return extracts.watch_extracts(spark, str(folder), output, files_per_batch=1)

    assert values(run_ingestion()) == []
    write_extracts("a_data.csv", "_b_data.csv", "c_data.csv.tmp")
    stop_after_commit_to("log", run_ingestion)
    write_extracts("_c_data.csv", "d 100%_data.csv", "notes.csv")
    rows = [
        ("e_data.csv", "2023-08-01 10:00:00", "2", "A"),
        ("e_data.csv", "2023-08", None, None),
    ]
    extract_df = make_dataframe(
        spark, "file_name STRING, txn_date STRING, tpv STRING, client STRING", rows
    )
    CsvFolder(spark, str(folder)).add(extract_df, extract_df.select("file_name"))
    groups = ["_b", "_c", "a", "d 100%", "e"]
    expected_log = [(f"{group}_data.csv", 1, 1, 2) for group in groups]
    assert (
        values(run_ingestion(), "file_name", "n_good", "n_bad", "tpv") == expected_log
    )
    assert (
        values(TransactionalTable(spark, f"{output}/payments").read(), "series_id")
        == groups
    )
    quarantine_df = TransactionalTable(spark, f"{output}/quarantine").read()
    assert values(quarantine_df, "bad_line") == ["2023-08"] * 4 + ["2023-08,,"]


@pytest.mark.parametrize(
    ("changed", "n_weeks"), [("2023-10-04 02:00", 2), ("2023-10-04 00:00", 6)]
)
def test_old_partitions_are_read_only_when_group_is_due_for_evaluation(
    spark, output, changed, n_weeks
):
    schema = "series_id STRING, txn_date TIMESTAMP_NTZ, tpv DOUBLE"
    series_df = make_dataframe(
        spark, schema, make_series_rows("g", range(400), "2023-09-01")
    )
    series_table = WeekPartitionedTable(spark, output).replace(series_df)
    context_df = retraining._select_context_rows(
        series_table, make_dataframe(spark, schema, [("g", changed, 1)])
    )
    assert len(context_df.inputFiles()) == n_weeks
