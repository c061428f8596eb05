"""Data quality reports for the payments used in training and scoring."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch import defaults
from tillwatch.functions.money import APPROVED, SALE
from tillwatch.operators import quality
from tillwatch.sources.tables import InputTables

# Pre-aggregate attempts so that even a high-volume merchant adds only one row per day to the join.
APPROVAL_RATES_SQL = """
    WITH attempts AS (
        SELECT merchant_id, date(txn_date) AS day, count(*) AS n, count_if(status = :approved) AS ok
        FROM {lake_payments}
        WHERE txn_type = :sale AND txn_date IS NOT NULL
          AND (:start IS NULL OR txn_date >= CAST(:start AS TIMESTAMP_NTZ))
          AND (:end IS NULL OR txn_date < CAST(:end AS TIMESTAMP_NTZ))
        GROUP BY ALL
    )
    SELECT client, day, sum(n) AS n_attempts, sum(ok) AS n_approved,
           100 * sum(ok) / sum(n) AS approved_pct
    FROM attempts
    JOIN (SELECT * FROM {merchants} SEMI JOIN {watchlist} USING (client)) USING (merchant_id)
    GROUP BY ALL
"""


def payment_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all lake rows by month and outcome: counted towards volume, or the drop reason."""
    tables = InputTables(spark, data_dir)
    return quality.build_filter_funnel(
        tables.lake_payments, tables.merchants, tables.watchlist
    )


def reconcile_lake_and_live(
    spark: SparkSession,
    data_dir: str,
    start: datetime = defaults.OVERLAP_START,
    end: datetime = defaults.OVERLAP_END,
) -> DataFrame:
    """Return the payments that differ between the lake and the operational database."""
    tables = InputTables(spark, data_dir)
    return quality.reconcile_sources(
        tables.lake_payments, tables.live_payments, start, end
    )


def repeated_lake_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find two-hour volumes inflated by duplicate lake rows, which a model sees as spikes."""
    tables = InputTables(spark, data_dir)
    return quality.find_buckets_with_duplicates(tables.lake_payments, tables.merchants)


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales that were charged again within seconds, which inflate volume until refunded."""
    tables = InputTables(spark, data_dir)
    return quality.find_duplicate_charges(tables.lake_payments, tables.merchants)


def daily_approval_rates(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Compute daily approval rates per watchlist client, to separate declines from lost demand."""
    period_params = {
        "start": start and start.isoformat(),
        "end": end and end.isoformat(),
    }
    return InputTables(spark, data_dir).sql(
        APPROVAL_RATES_SQL, sale=SALE, approved=APPROVED, **period_params
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each group's payment arrival delay and how much arrives too late for the refresh."""
    tables = InputTables(spark, data_dir)
    return quality.lateness(tables.live_payments, tables.merchants, tables.registry)
