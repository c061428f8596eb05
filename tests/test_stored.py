from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import at, make_dataframe, values
from tillwatch.operators.series import SERIES_KEY
from tillwatch.sources.locations import HadoopPath
from tillwatch.sources.stored import TransactionalTable, WeekPartitionedTable


@pytest.fixture
def rows_on(spark):
    """Build one series from a ``{day: tpv}`` mapping for January 2024, which began on a Monday."""
    schema = "series_id STRING, txn_date TIMESTAMP_NTZ, tpv INT"
    return lambda tpv_by_day: make_dataframe(
        spark, schema, [("a", f"2024-01-{d:02d}", v) for d, v in tpv_by_day.items()]
    )


def test_reading_missing_table_raises(spark, output):
    assert not TransactionalTable(spark, output).exists()
    with pytest.raises(FileNotFoundError):
        TransactionalTable(spark, output).read()


def test_failed_write_leaves_previous_version_readable(spark, output):
    table = TransactionalTable(spark, output).replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).where(F.assert_true(F.col("id") < 8).isNull()))
    assert values(table.read()) == [0, 1, 2]
    assert values(table.replace(spark.range(1)).read()) == [0]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, output):
    table = TransactionalTable(spark, output).replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(snapshot_df.where("id > 0"))
    assert (values(snapshot_df), values(table.read())) == ([0, 1, 2], [1, 2])


def test_append_is_idempotent_per_batch_id(spark, output):
    table = TransactionalTable(spark, output)
    for batch_id in (0, 0, 1, 0, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert values(table.read()) == [0, 1]
    assert table.append(spark.range(1)).mark() == 1


@pytest.mark.parametrize("kind", [TransactionalTable, WeekPartitionedTable])
def test_upsert_updates_and_inserts(spark, output, rows_on, kind):
    table = kind(spark, output).upsert(rows_on({1: 1, 2: 2, 9: 3}), SERIES_KEY)
    table.upsert(rows_on({2: 20, 30: 40}), SERIES_KEY).upsert(rows_on({}), SERIES_KEY)
    assert values(table.read()) == values(rows_on({1: 1, 2: 20, 9: 3, 30: 40}))


def test_upsert_rewrites_only_affected_week_partitions(spark, output, rows_on):
    table = WeekPartitionedTable(spark, output).replace(rows_on({7: 1, 8: 2, 15: 3}))
    table.upsert(rows_on({14: 9}), SERIES_KEY)
    partition_dirs = {Path(file).parts[-3:-1] for file in table.read().inputFiles()}
    assert partition_dirs == {
        ("v000001", "week=2024-01-01"),
        ("v000002", "week=2024-01-08"),
        ("v000001", "week=2024-01-15"),
    }


def test_only_versions_without_current_rows_are_superseded(spark, output, rows_on):
    table = WeekPartitionedTable(spark, output).replace(rows_on({1: 1, 8: 2}))
    for tpv in (3, 4):
        table.upsert(rows_on({8: tpv}), SERIES_KEY)
    assert table.superseded() == [f"{output}/v000002"]
    assert table.superseded(keep=2) == []


def test_version_numbers_can_exceed_six_digits(spark, output):
    Path(output, "v999998").mkdir(parents=True)
    table = TransactionalTable(spark, output)
    for count in (1, 2, 3):
        assert table.replace(spark.range(count)).read().count() == count


def test_date_range_read_prunes_week_partitions(spark, output, rows_on):
    table = WeekPartitionedTable(spark, output).replace(
        rows_on({7: 1, 8: 2, 10: 3, 15: 4})
    )
    range_df = table.between(at("2024-01-08"), at("2024-01-10"))
    assert values(range_df, "tpv") == [2]
    assert len(range_df.inputFiles()) == 1


def test_replace_since_deletes_rows_missing_from_source(spark, output, rows_on):
    table = WeekPartitionedTable(spark, output).replace(
        rows_on({1: 1, 8: 2, 10: 3, 22: 4})
    )
    table.replace_since(at("2024-01-10"), rows_on({11: 5}))
    assert values(table.read()) == values(rows_on({1: 1, 8: 2, 11: 5}))


def test_reusing_folder_for_different_purpose_raises(spark, output):
    folder = HadoopPath(spark, output)
    folder.dedicate_to("this")
    folder.dedicate_to("this")
    with pytest.raises(ValueError, match="holds this, not that"):
        folder.dedicate_to("that")
