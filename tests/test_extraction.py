"""Tests for the jobs that write and read extracts: output files, reruns and restarts."""

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import at, values
from tests.compare import assert_same_rows
from tests.odd_rows import BUSY, HIDDEN
from tillwatch.plans import archive, extract_folders
from tillwatch.sources.csv_folder import CsvFolder
from tillwatch.sources.locations import HadoopPath
from tillwatch.sources.stored import TransactionalTable

HEADER = "txn_date,tpv,client"
VALID_LINES = [
    "2023-08-01 12:59:59,1.5,A",
    "2023-08-01 12:59:59,1.5,A",
    "2023-08-01 13:00:00,-10, B ",
    "2023-08-01 14:00:00,,A",
]
# Synthetic lines, deliberately malformed for these tests.
MALFORMED_LINES = [
    HEADER,
    " ",
    "2023-02-30 10:00:00,1,A",
    "2023-08-01 24:00:00,1,A",
    "01/08/2023 10:00:00,1,A",
    "2023-08-01 10:00:00,N/D,A",
    "2023-08-01 10:00:00,1.234,A",
    "2023-08-01 10:00:00,12345678901234567,A",
    "2023-08-01 10:00:00,1,",
    "2023-08-01 10:00:00,1,A,extra",
    "2023-08-01 10:0",
]
PERIOD = {"start": at("2023-07-01"), "end": at("2023-09-05")}


@pytest.fixture
def folder(tmp_path) -> Path:
    file_contents = {
        f"{BUSY}_data.csv": "\n".join(
            ["\ufeff" + HEADER, *VALID_LINES, "", *MALFORMED_LINES]
        ),
        f"{HIDDEN}_data.csv": f"{HEADER}\r\n{VALID_LINES[0]}\r\n",
        "header only_data.csv": HEADER,
        "no payments_data.csv": "",
        "no model_data.csv.tmp": f"{HEADER}\n{VALID_LINES[0]}",
    }
    (tmp_path / "extracts").mkdir()
    for name, content in file_contents.items():
        (tmp_path / "extracts" / name).write_bytes(content.encode())
    return tmp_path / "extracts"


@pytest.fixture
def stop_after_one_output(monkeypatch):
    """Interrupt a run after it commits one output. Return a function that undoes the patch."""
    original_move = HadoopPath.move_to
    attempted_targets = []

    def move_once(source: HadoopPath, target: HadoopPath) -> None:
        if "file_name=" in target.path:
            attempted_targets.append(target)
            if attempted_targets[0] is not target:
                raise InterruptedError
        original_move(source, target)

    monkeypatch.setattr(HadoopPath, "move_to", move_once)
    return monkeypatch.undo


def test_load_folder_separates_malformed_lines_and_logs_every_file(
    spark, folder, output
):
    loaded_df = extract_folders.load_folder(spark, str(folder), output)
    assert values(loaded_df.dropna(subset="bad_line"), "bad_line") == sorted(
        MALFORMED_LINES
    )
    assert values(
        loaded_df.where("bad_line IS NULL"), "series_id", "client", "tpv"
    ) == [
        (BUSY, " B ", -10),
        (BUSY, "A", None),
        (BUSY, "A", Decimal("1.5")),
        (BUSY, "A", Decimal("1.5")),
        (HIDDEN, "A", Decimal("1.5")),
    ]
    assert values(
        TransactionalTable(spark, f"{output}/log").read(),
        "file_name",
        "n_good",
        "n_bad",
    ) == [
        (f"{BUSY}_data.csv", len(VALID_LINES), len(MALFORMED_LINES)),
        (f"{HIDDEN}_data.csv", 1, 0),
        ("header only_data.csv", 0, 0),
        ("no payments_data.csv", 0, 0),
    ]


def test_bucket_groups_rounds_to_nearest_bucket_and_adds_placeholders(
    spark, folder, output
):
    run_time = at("2023-08-02 11:00:29")
    assert values(
        extract_folders.bucket_groups(spark, str(folder), output, run_time)
    ) == [
        (BUSY, at("2023-08-01 12:00"), 3, False),
        (BUSY, at("2023-08-01 14:00"), -10, False),
        (HIDDEN, at("2023-08-01 12:00"), Decimal("1.5"), False),
        ("header only", run_time, 0, True),
        ("no payments", run_time, 0, True),
    ]
    part_files = list(Path(output).glob("v000001/*/*.csv"))
    assert len(part_files) == 4
    for part_file in part_files:
        header, *lines = part_file.read_text().splitlines()
        assert header.startswith("txn_date,tpv") and lines == sorted(lines)


def test_files_are_bucketed_separately_and_consolidated_without_aggregation(
    spark, folder, output
):
    bucketed_df = extract_folders.bucket_files(spark, str(folder), output)
    expected = [
        (at("2023-08-01 12:00"), " B ", -10),
        (at("2023-08-01 12:00"), "A", Decimal("1.5")),
        (at("2023-08-01 12:00"), "A", 3),
        (at("2023-08-01 14:00"), "A", 0),
    ]
    assert values(bucketed_df.drop("file_name")) == expected
    quarantine_df = TransactionalTable(spark, f"{output}/quarantine").read()
    assert values(quarantine_df, "bad_line") == sorted(MALFORMED_LINES)

    bucketed_dir = CsvFolder.newest(spark, output).location.path
    for _ in range(2):
        consolidated_df = extract_folders.consolidate_files(
            spark, bucketed_dir, f"{bucketed_dir}/all.csv"
        )
        assert values(consolidated_df) == expected


@pytest.mark.parametrize("job", [archive.extend_archive])
def test_scan_failure_preserves_completed_months(odd, tmp_path, job):
    def get_mtimes() -> dict[Path, int]:
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.glob("resumed/**/part-*.csv")
        }

    tpv = F.when(F.month("txn_date") == 9, F.raise_error("lost")).otherwise(
        F.col("tpv")
    )
    failing_tables = odd.replacing(
        lake_payments=odd.lake_payments.withColumn("tpv", tpv)
    )
    with pytest.raises(PySparkException):
        job(failing_tables, str(tmp_path / "resumed"), **PERIOD, months_per_wave=2)
    completed_mtimes = get_mtimes()
    assert {path.parent.name[-11:-4] for path in completed_mtimes} == {
        "2023-07",
        "2023-08",
    }

    results = [
        job(odd, str(tmp_path / name), **PERIOD) for name in ("resumed", "whole")
    ]
    assert_same_rows(*(df.drop("action") for df in results))
    changed_files = get_mtimes().items() ^ completed_mtimes.items()
    assert {path.parent.name[-11:-4] for path, _ in changed_files} == {"2023-09"}
