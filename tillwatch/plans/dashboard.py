"""Publish the latest refresh to fixed paths that the dashboard can load with a plain CSV reader.

- ``current/anomalies``: the full history with limits and flags;
- ``current/extracts/file_name=<group>_data.csv``: each group's payments for the last three days;
- ``current/series/file_name=<group>_data.csv``: the two-hour totals of those payments.

Each path is a folder of CSV part files with headers. Previous exports are kept under ``past``.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch import defaults
from tillwatch.functions.money import money_sum
from tillwatch.operators import extracts, registry
from tillwatch.operators.extracts import (
    EXTRACT_COLUMNS,
    series_id_from_file_name,
    extract_file_name,
)
from tillwatch.operators.partitioning import repartition_by_keys
from tillwatch.plans.extraction import EXTRACT_SCHEMA
from tillwatch.plans.refresh import refresh
from tillwatch.session import run_concurrently, new_scratch_path
from tillwatch.sources.csv_files import csv_reader, csv_writer
from tillwatch.sources.csv_folder import CsvFolder
from tillwatch.sources.database import Database
from tillwatch.sources.locations import HadoopPath, OutputVersion
from tillwatch.sources.stored import TransactionalTable
from tillwatch.sources.tables import InputTables

ANOMALY_SCHEMA = """
    series_id STRING, txn_date TIMESTAMP_NTZ, tpv_predict DOUBLE, lim_inf DOUBLE, lim_sup DOUBLE,
    tpv_real DOUBLE, floor_value DOUBLE, in_flag BOOLEAN"""
SERIES_SCHEMA = "txn_date TIMESTAMP_NTZ, tpv DECIMAL(28,2)"


def refresh_dashboard(
    tables: InputTables,
    output: str,
    clock: datetime = defaults.CURRENT_TIME,
    state: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Run the refresh and publish its anomalies, extracts and series to ``output/current``.

    ``state`` is the folder where the refresh persists its state between runs. Without it, the run
    starts from the input tables. Each export is written to a staging folder that then replaces the
    previous export, so readers never see a partial file or a mix of two runs.
    """
    spark = tables.spark
    output_dir = HadoopPath(tables.spark, output)
    state = state or new_scratch_path(spark, "refresh")
    anomalies_df = refresh(tables, state, clock, database)
    payments_df, series_df = (
        TransactionalTable(spark, f"{state}/{name}").read()
        for name in ("extracts", "series")
    )
    # The row index is not written. It only acts as a salt to spread identical rows across partitions.
    extracts_df = payments_df.select(
        extract_file_name(), *EXTRACT_COLUMNS, "_metadata.row_index"
    )
    datasets = {
        "extracts": extracts.repartition_for_write(extracts_df).drop("row_index"),
        "series": repartition_by_keys(
            series_df.select(extract_file_name(), "txn_date", "tpv"), "file_name"
        ),
    }
    file_names_df = registry.get_distinct_groups(tables.registry).select(
        extract_file_name()
    )

    with output_dir.draft_folder("_delivery") as staging_dir:

        def write_dataset(dataset: str) -> None:
            CsvFolder(spark, (staging_dir / dataset).path).write(
                datasets[dataset], file_names_df, True
            )

        run_concurrently(
            spark,
            lambda: csv_writer(anomalies_df, byte_order_mark=True).save(
                (staging_dir / "anomalies").path
            ),
            lambda: write_dataset("extracts"),
            lambda: write_dataset("series"),
        )
        current_dir = output_dir / "current"
        past_dir = output_dir / "past"
        if current_dir.exists():
            past_dir.make_folder()
            current_dir.move_to(OutputVersion.begin(past_dir).location)
        staging_dir.move_to(current_dir)
    return delivered_files(spark, output)


def delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each group's extract, series and anomalies in the dashboard ``folder``."""

    def summarize_dataset(
        dataset: str, schema: str, count_col: str, total_col: str
    ) -> DataFrame:
        csv_folder = CsvFolder(spark, f"{folder}/current/{dataset}")
        agg_exprs = [F.count("*").alias(count_col), money_sum("tpv").alias(total_col)]
        file_stats_df = csv_folder.read(schema).groupBy("file_name").agg(*agg_exprs)
        all_files_df = (
            csv_folder.name_table().join(file_stats_df, "file_name", "left").fillna(0)
        )
        return all_files_df.select(series_id_from_file_name(), count_col, total_col)

    reader = csv_reader(spark, multi_line=True).schema(ANOMALY_SCHEMA)
    anomaly_stats_df = (
        reader.load(f"{folder}/current/anomalies")
        .groupBy("series_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(~F.col("in_flag")).alias("n_red"),
            F.max("txn_date").alias("last_date"),
        )
    )
    return (
        summarize_dataset("extracts", EXTRACT_SCHEMA, "n_payments", "extract_tpv")
        .join(
            summarize_dataset("series", SERIES_SCHEMA, "n_buckets", "series_tpv"),
            "series_id",
            "full",
        )
        .join(anomaly_stats_df, "series_id", "full")
        .fillna(0, ["n_rows", "n_red"])
    )


def deliver_dashboard_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish yesterday's export followed by today's, and summarize the dashboard folder."""
    tables = InputTables(spark, data_dir)
    output = new_scratch_path(spark, "dashboard")
    refresh_dashboard(tables, output, defaults.CURRENT_TIME - timedelta(days=1))
    return refresh_dashboard(tables, output)
