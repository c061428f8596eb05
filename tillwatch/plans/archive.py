"""Incremental monthly archive of payment extracts and two-hour series.

Each batch of months is written to a version folder containing ``extracts`` and ``series``. Its
commit file maps every completed month to the version that stores it and the time range it covers.
A partially archived month is reprocessed into a new folder, so existing files are never modified.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch import defaults
from tillwatch.functions.money import money_sum
from tillwatch.operators import series
from tillwatch.plans.extract_folders import CLIENT_SERIES_SCHEMA
from tillwatch.plans.lake import (
    MONTH_SCHEMA,
    Month,
    in_waves,
    months_of,
    name_table,
    payments_in,
)
from tillwatch.session import cached, run_concurrently, new_scratch_path
from tillwatch.sources.csv_folder import CsvFolder
from tillwatch.sources.locations import HadoopPath, OutputVersion
from tillwatch.sources.tables import InputTables

SCHEMAS = {"extracts": MONTH_SCHEMA, "series": CLIENT_SERIES_SCHEMA}


def extend_archive(
    tables: InputTables,
    output: str,
    start: datetime = defaults.LAKE_START,
    end: datetime = defaults.LAKE_END,
    months_per_wave: int | None = None,
) -> DataFrame:
    """Archive the missing or incomplete months in the period and return a report for every month.

    A month is ``kept`` if its archived range matches the requested range, ``redone`` if the ranges
    differ, and ``added`` if it was not archived yet. Metrics are computed from the written files.
    """
    spark = tables.spark
    archive_dir = HadoopPath(tables.spark, output)
    months = months_of(spark, start, end)
    completed_months = _get_completed_months(archive_dir)

    def get_action(month: Month) -> str:
        if month.file_name not in completed_months:
            return "added"
        return (
            "kept"
            if completed_months[month.file_name]["range"] == _month_bounds(month)
            else "redone"
        )

    pending_months = [month for month in months if get_action(month) != "kept"]
    for batch in in_waves(tables, pending_months, months_per_wave):
        _archive_months(tables, archive_dir, batch)

    n_payments = F.count("*").alias("n_payments")
    extract_stats_df = (
        read_archive(spark, output, "extracts").groupBy("month").agg(n_payments)
    )
    series_stats_df = (
        read_archive(spark, output, "series")
        .groupBy("month")
        .agg(
            F.count("*").alias("n_buckets"),
            F.count_distinct("client").alias("n_clients"),
            money_sum("tpv").alias("tpv"),
        )
    )
    actions = [(month.label, get_action(month)) for month in months]
    report_df = spark.createDataFrame(actions, "month STRING, action STRING")
    return (
        report_df.join(extract_stats_df, "month", "left")
        .join(series_stats_df, "month", "left")
        .fillna(0)
    )


def read_archive(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """Read the ``extracts`` or ``series`` dataset for all completed months, adding ``month``."""
    completed_months = _get_completed_months(HadoopPath(spark, folder))
    schema = SCHEMAS[dataset]
    version_dfs = []
    for version in sorted({entry["version"] for entry in completed_months.values()}):
        file_names = [
            name
            for name, entry in completed_months.items()
            if entry["version"] == version
        ]
        version_df = CsvFolder(spark, f"{folder}/{version}/{dataset}").read(schema)
        version_dfs.append(version_df.where(F.col("file_name").isin(file_names)))
    version_dfs = version_dfs or [
        spark.createDataFrame([], f"file_name STRING, {schema}")
    ]
    month = F.substring_index("file_name", ".", 1).alias("month")
    return (
        reduce(DataFrame.unionByName, version_dfs).select(month, "*").drop("file_name")
    )


def extend_training_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an archive ending mid-month, extend it to the full period and return the report."""
    tables = InputTables(spark, data_dir)
    output = new_scratch_path(spark, "archive")
    extend_archive(tables, output, end=defaults.LAST_ARCHIVED)
    return extend_archive(tables, output)


def _archive_months(
    tables: InputTables, archive_dir: HadoopPath, months: list[Month]
) -> None:
    spark = tables.spark
    version = OutputVersion.begin(archive_dir)
    file_names_df = name_table(spark, months)
    extracts_folder, series_folder = (
        CsvFolder(spark, (version.location / dataset).path) for dataset in SCHEMAS
    )
    with cached(payments_in(tables, months)) as payments_df:
        volumes_df = series.aggregate_bucket_volumes(
            payments_df, "file_name", "client"
        ).hint("rebalance", "file_name")
        run_concurrently(
            spark,
            lambda: extracts_folder.write(
                payments_df.hint("rebalance", "file_name"),
                file_names_df,
                in_order=False,
            ),
            lambda: series_folder.write(
                volumes_df.select("file_name", "txn_date", "client", "tpv"),
                file_names_df,
            ),
        )
    new_entries = {
        month.file_name: {"version": version.name, "range": _month_bounds(month)}
        for month in months
    }
    version.commit(months=_get_completed_months(archive_dir) | new_entries)


def _get_completed_months(archive_dir: HadoopPath) -> dict[str, dict]:
    latest_version = OutputVersion.newest(archive_dir)
    return latest_version.notes()["months"] if latest_version else {}


def _month_bounds(month: Month) -> list[str]:
    return [month.start.isoformat(), month.end.isoformat()]
