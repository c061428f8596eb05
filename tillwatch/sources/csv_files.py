"""Readers and writers for the CSV dialect shared with spreadsheets and the dashboard.

Files are UTF-8 with a header. Round trips are lossless: they preserve whitespace padding, quotes,
line breaks, and the distinction between empty strings and nulls.
"""

from __future__ import annotations

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F

from tillwatch.sources.locations import HadoopPath, OutputVersion

BYTE_ORDER_MARK = "\ufeff"

# Values may contain line breaks, so files are not splittable. Cap their size for parallel reads.
ROWS_PER_PART = 2_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Use a non-empty nullValue so that a quoted empty field is read as an empty string, not null.
_READ_OPTIONS = {**_CSV_OPTIONS, "nullValue": "\0", "mode": "FAILFAST"}


def csv_reader(spark: SparkSession, multi_line: bool = False) -> DataFrameReader:
    """Return a CSV reader that fails on any row that does not match the schema.

    With ``multi_line``, values may contain line breaks, but each file is read by a single task.
    """
    return spark.read.format("csv").options(**_READ_OPTIONS, multiLine=multi_line)


def parse_csv_line(line: Column, schema: str) -> Column:
    """Parse a CSV line into a struct, using the same options as :func:`csv_reader`."""
    return F.from_csv(line, schema, _READ_OPTIONS)


def csv_writer(df: DataFrame, byte_order_mark: bool = False) -> DataFrameWriter:
    """Return a CSV writer, optionally adding a byte order mark so spreadsheets detect UTF-8."""
    if byte_order_mark:
        df = df.withColumnRenamed(df.columns[0], BYTE_ORDER_MARK + df.columns[0])
    return df.write.format("csv").options(
        **_CSV_OPTIONS,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss",
        maxRecordsPerFile=ROWS_PER_PART,
    )


def publish_csv(
    df: DataFrame, output_path: str, byte_order_mark: bool = False
) -> DataFrame:
    """Write ``df`` as the next version of a CSV output and read it back."""
    spark = df.sparkSession
    version = OutputVersion.begin(HadoopPath(spark, output_path))
    csv_writer(df, byte_order_mark).save(version.location.path)
    version.commit()
    return (
        csv_reader(spark, multi_line=True).schema(df.schema).load(version.location.path)
    )
