"""Jobs that read a folder of CSV files: raw extracts or their two-hour aggregates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch import defaults
from tillwatch.functions.times import BucketRule, timestamp_ntz_literal
from tillwatch.operators import extracts, series
from tillwatch.operators.extracts import (
    EXTRACT_COLUMNS,
    EXTRACT_SUFFIX,
    series_id_from_file_name,
)
from tillwatch.operators.partitioning import repartition_by_keys
from tillwatch.session import cached, run_concurrently
from tillwatch.sources.csv_files import publish_csv
from tillwatch.sources.csv_folder import CsvFolder
from tillwatch.sources.stored import TransactionalTable

CLIENT_SERIES_SCHEMA = "txn_date TIMESTAMP_NTZ, client STRING, tpv DECIMAL(28,2)"
GROUP_SERIES_SCHEMA = (
    "txn_date TIMESTAMP_NTZ, tpv DECIMAL(28,2), is_placeholder BOOLEAN"
)


def bucket_files(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Aggregate each raw extract into a CSV of two-hour volumes per client, rounding times down.

    Malformed lines are excluded from the totals and written to the ``quarantine`` table.
    """
    with cached(
        extracts.parse_lines(CsvFolder.newest(spark, folder).data_lines())
    ) as parsed_df:
        volumes_df = series.aggregate_bucket_volumes(
            extracts.filter_valid_lines(parsed_df), "file_name", "client"
        )
        output_df = volumes_df.select("file_name", "txn_date", "client", "tpv")
        TransactionalTable(spark, f"{output}/quarantine").replace(
            extracts.filter_malformed_lines(parsed_df)
        )
        output_folder = CsvFolder.publish(
            extracts.repartition_for_write(output_df), output
        )
    return output_folder.read(CLIENT_SERIES_SCHEMA)


def consolidate_files(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Combine a folder of two-hour files into one CSV output, without aggregating or dropping rows.

    The output may be inside the input folder, since a rerun never reads it as input.
    """
    series_df = CsvFolder.newest(spark, folder).read(CLIENT_SERIES_SCHEMA)
    return publish_csv(series_df.drop("file_name"), output)


def load_folder(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Load group extracts into the ``payments`` and ``quarantine`` tables and return their union.

    The ``log`` table records every matching file, including empty ones.
    """
    source_folder = CsvFolder.newest(spark, folder, EXTRACT_SUFFIX)
    payments_table, quarantine_table, log_table = (
        TransactionalTable(spark, f"{output}/{name}")
        for name in ("payments", "quarantine", "log")
    )
    with cached(extracts.parse_lines(source_folder.data_lines())) as parsed_df:
        load_log_df = (
            source_folder.name_table()
            .join(extracts.build_load_log(parsed_df), "file_name", "left")
            .fillna(0)
        )
        run_concurrently(
            spark,
            lambda: payments_table.replace(extracts.get_group_payments(parsed_df)),
            lambda: quarantine_table.replace(
                extracts.filter_malformed_lines(parsed_df)
            ),
            lambda: log_table.replace(load_log_df),
        )
    rejected_df = quarantine_table.read().select(series_id_from_file_name(), "bad_line")
    combined_df = payments_table.read().unionByName(
        rejected_df, allowMissingColumns=True
    )
    return combined_df.select("series_id", *EXTRACT_COLUMNS, "bad_line")


def bucket_groups(
    spark: SparkSession,
    folder: str,
    output: str,
    clock: datetime = defaults.CURRENT_TIME,
) -> DataFrame:
    """Aggregate each group's extract into its serving series, rounding to the nearest even hour.

    A group whose extract has no valid lines gets one zero-volume placeholder row at ``clock``.
    """
    source_folder = CsvFolder.newest(spark, folder, EXTRACT_SUFFIX)
    valid_df = extracts.filter_valid_lines(
        extracts.parse_lines(source_folder.data_lines())
    )
    volumes_df = series.aggregate_bucket_volumes(
        valid_df, "file_name", rule=BucketRule.NEAREST
    )
    series_df = series.with_placeholders(
        volumes_df, source_folder.name_table(), timestamp_ntz_literal(clock)
    )
    output_folder = CsvFolder.publish(
        repartition_by_keys(series_df, "file_name"), output
    )
    columns = ["txn_date", "tpv", "is_placeholder"]
    return output_folder.read(GROUP_SERIES_SCHEMA).select(
        series_id_from_file_name(), *columns
    )
