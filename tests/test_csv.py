from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import make_dataframe, values
from tests.odd_rows import BUSY, HIDDEN, QUOTED
from tillwatch.sources import hidden_files
from tillwatch.sources.csv_files import publish_csv
from tillwatch.sources.csv_folder import CsvFolder
from tillwatch.sources.locations import HadoopPath
from tillwatch.sources.tables import InputTables

TEXTS = [
    None,
    "",
    " ",
    " a ",
    "a,b",
    '"',
    'q"x',
    "b\\",
    "l\nf",
    "c\rr",
    "cr\r\nlf",
    "#c",
    "ñ€",
]
FILE_NAMES = [
    BUSY,
    HIDDEN,
    ".dot",
    "a:b",
    "%41 [x]{y}*?#'",
    "_%41=\\",
    "file_name=q",
    "~41",
    "_ñ ~",
    "",
]


@pytest.fixture(params=["own locale", "ASCII locale"])
def either_locale(request, monkeypatch):
    if request.param == "ASCII locale":
        monkeypatch.setattr(HadoopPath, "keeps_accents", lambda location: False)


def test_csv_round_trip_preserves_values(spark, output):
    schema = "first STRING, t TIMESTAMP_NTZ, tpv DECIMAL(18,2), x DOUBLE, flag BOOLEAN, last STRING"
    rows = [
        (text, "2024-03-10 02:30:01", -0.05, 0.1 + 0.2, True, text) for text in TEXTS
    ]
    df = make_dataframe(spark, schema, [*rows, [None] * 6])
    assert values(publish_csv(df, output, byte_order_mark=True)) == values(df)
    for part_file in Path(output).glob("v000001/*.csv"):
        assert part_file.read_bytes().startswith(
            b"\xef\xbb\xbffirst,t,tpv,x,flag,last\n"
        )


def test_publish_preserves_file_names_and_writes_header_for_empty_outputs(
    spark, output, either_locale
):
    names = [f"{name}.csv" for name in [*FILE_NAMES, QUOTED, BUSY.lower()]]
    df = make_dataframe(
        spark, "file_name STRING, n INT, m INT", [(name, 1, 2) for name in names]
    )
    file_names_df = make_dataframe(
        spark, "file_name STRING", zip([*names, "nothing.csv"])
    )
    folder = CsvFolder.publish(df, output, file_names_df, byte_order_mark=True)
    assert folder.names() == sorted([*names, "nothing.csv"])
    assert values(CsvFolder.newest(spark, output).read("n INT, m INT")) == values(df)
    [header_only_file] = Path(folder.location.path).glob("file_name=nothing.csv/*.csv")
    assert header_only_file.read_text(encoding="utf-8") == "\ufeffn,m\n"


def test_plain_files_with_special_names_are_read_exactly_once(spark, tmp_path):
    root = tmp_path / "a folder (100%)"
    (root / "archive").mkdir(parents=True)
    names = sorted(f"{name}_data.csv" for name in FILE_NAMES)
    for name in [*names, "stray_data.csv.tmp", "other.csv", "archive/old_data.csv"]:
        (root / name).write_text("n\n1\n")
    folder = CsvFolder(spark, str(root), "_data.csv")
    assert folder.names() == names
    assert values(folder.read("n INT")) == [(name, 1) for name in names]
    assert values(folder.data_lines()) == [(name, "1") for name in names]


def test_reads_plain_files_and_partitioned_outputs_from_same_folder(spark, tmp_path):
    (tmp_path / "a:b.csv").write_text("n\n1\n")
    (tmp_path / "plain.csv").write_text("n\n2\n")
    df = make_dataframe(spark, "file_name STRING, n INT", [("written.csv", 3)])
    folder = CsvFolder(spark, str(tmp_path))
    folder.add(df, df.select("file_name"))
    CsvFolder.publish(df, str(tmp_path / "inner output"))
    assert values(folder.read("n INT")) == [
        ("a:b.csv", 1),
        ("plain.csv", 2),
        ("written.csv", 3),
    ]


def test_data_lines_skips_first_line_and_empty_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("\ufeffh\r\nx\r\n\r\n \r\nh\r\ny\rz".encode())
    (tmp_path / "b.csv").write_bytes(b"\nh\n")
    (tmp_path / "c.csv").write_bytes(b"")
    lines_df = CsvFolder(spark, str(tmp_path)).data_lines()
    assert values(lines_df) == [
        *[("a.csv", line) for line in (" ", "h", "x", "y\rz")],
        ("b.csv", "h"),
    ]


def test_large_file_is_split_and_only_header_is_dropped(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    (tmp_path / "big.csv").write_text("\n".join(map(str, range(2000))))
    lines_df = CsvFolder(spark, str(tmp_path)).data_lines()
    assert lines_df.rdd.getNumPartitions() > 3
    assert values(lines_df.select(F.col("line").cast("int"))) == list(range(1, 2000))


@pytest.mark.parametrize("bytes_per_task", [2, 7])
def test_hidden_files_are_read_in_byte_ranges(
    spark, tmp_path, monkeypatch, bytes_per_task
):
    monkeypatch.setattr(hidden_files, "BYTES_PER_TASK", bytes_per_task)
    file_contents = {
        "_a": "header\n1\r\n\n22\n333333333\n4",
        "_b": "",
        "_c": "h\n5\n",
        "_d": "h",
    }
    for name, content in file_contents.items():
        (tmp_path / f"{name}.csv").write_bytes(content.encode())
    df = CsvFolder(spark, str(tmp_path)).read("n INT")
    assert df.rdd.getNumPartitions() > 3
    assert values(df) == [
        *[("_a.csv", n) for n in (1, 4, 22, 333333333)],
        ("_c.csv", 5),
    ]


def test_large_csv_table_is_read_in_multiple_partitions(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    lines = [f"A,2023-01-01 00:00:00,{n}" for n in range(400)]
    (tmp_path / "client_series.csv").write_text(
        "\n".join(["client,txn_date,tpv", *lines])
    )
    series_df = InputTables(spark, str(tmp_path)).client_series
    assert series_df.groupBy(F.spark_partition_id()).count().count() > 3
    assert values(series_df, "tpv") == list(range(400))


def test_reads_input_table_from_csv_file(spark, tmp_path):
    text = '\ufeffclient,series_id,model_name\r\nA,"CAFÉ, S.A.","model_\n a"\r\nB,,\r\n'
    (tmp_path / "registry.csv").write_bytes(text.encode())
    registry_df = InputTables(spark, str(tmp_path)).registry
    assert values(registry_df) == [("A", "CAFÉ, S.A.", "model_\n a"), ("B", None, None)]


def test_sql_binds_tables_and_named_parameters(odd):
    result_df = odd.sql(
        "SELECT merchant_id FROM {merchants} WHERE client = :who", who='x,"y"\n'
    )
    assert values(result_df) == [14]


def test_rejects_unknown_table_names(spark):
    with pytest.raises(ValueError, match="merchant"):
        InputTables(spark, "anywhere", merchant=spark.range(1))
