"""Incremental aggregation of the payment stream into two-hour volumes per group."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch import defaults
from tillwatch.functions.times import BucketRule, seconds_between
from tillwatch.operators.payments import VOLUME_AND_COUNT_MEASURES, filter_counted_live
from tillwatch.operators.series import added, aggregate_group_volumes
from tillwatch.session import cached
from tillwatch.sources.stored import PartitionedTable, WeekPartitionedTable
from tillwatch.sources.tables import InputTables
from tillwatch.streaming import runs


def filter_on_time_payments(
    payments: DataFrame, max_delay: timedelta = defaults.REFRESH_WINDOW
) -> DataFrame:
    """Return the counted payments recorded at most ``max_delay`` after their event time."""
    delay_seconds = seconds_between(F.col("txn_date"), F.col("recorded_at"))
    return filter_counted_live(payments).where(
        delay_seconds <= int(max_delay.total_seconds())
    )


def start_bucket_stream(
    payments: DataFrame,
    tables: InputTables,
    rule: BucketRule,
    series_table: PartitionedTable,
    output: str,
    every: timedelta | None,
    after_merge: Callable[[DataFrame, int], object] = lambda changes, batch_id: None,
) -> StreamingQuery:
    """Add each batch's totals to ``series_table``, then call ``after_merge(changes, batch_id)``.

    The totals are committed under the batch ID, so replays are idempotent. The stream is stateless
    and has no watermark: a payment is counted however late or out of order its file arrives.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = aggregate_group_volumes(
            batch_df, tables.merchants, tables.registry, rule, VOLUME_AND_COUNT_MEASURES
        )
        with cached(batch_totals) as changes:
            series_table.merge(
                changes, partial(added, measures=VOLUME_AND_COUNT_MEASURES), batch_id
            )
            after_merge(changes, batch_id)

    on_time_payments = filter_on_time_payments(payments).select(
        "merchant_id", "txn_date", *VOLUME_AND_COUNT_MEASURES
    )
    return runs.start(on_time_payments, process_batch, output, every)


def keep_buckets(
    tables: InputTables,
    payments: DataFrame,
    output: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Incrementally update the ``series`` table, bucketing payments to the nearest even hour."""
    series_table = WeekPartitionedTable(tables.spark, f"{output}/series")
    return start_bucket_stream(
        payments, tables, BucketRule.NEAREST, series_table, output, every
    )
