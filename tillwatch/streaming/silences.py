"""Alerts for gaps in a group's payments, since an outage produces no bucket to flag."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch import defaults
from tillwatch.functions.money import is_approved_sale_or_refund
from tillwatch.functions.times import (
    BUCKET_DURATION,
    timestamp_ntz_literal,
    seconds_between,
)
from tillwatch.operators.payments import aggregate_by_group
from tillwatch.session import cached
from tillwatch.sources.stored import TransactionalTable
from tillwatch.sources.tables import InputTables
from tillwatch.streaming import runs

# An activity gap longer than this is reported as a silence.
MAX_GAP_SECONDS = int(BUCKET_DURATION.total_seconds())


def track_silences(
    tables: InputTables,
    payments: DataFrame,
    output: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Track each group's ongoing gap in the ``open`` table and its ended silences in ``closed``.

    ``open`` is committed last, so a replayed batch starts from the same state.
    """
    closed_table = TransactionalTable(tables.spark, f"{output}/closed")
    open_table = TransactionalTable(tables.spark, f"{output}/open")

    def process_batch(events: DataFrame, batch_id: int) -> None:
        activity_windows = _aggregate_activity_windows(events, tables)
        if open_table.exists():
            last_seen_columns = [
                F.col("silent_from").alias(name) for name in ("first", "last")
            ]
            activity_windows = activity_windows.unionByName(
                open_table.read().select("series_id", *last_seen_columns)
            )
        with cached(_compute_activity_gaps(activity_windows)) as gaps:
            closed_table.append(
                _filter_long_gaps(gaps, F.col("silent_until")), batch_id
            )
            open_table.replace(gaps.where(F.col("silent_until").isNull()), batch_id)

    return runs.start(_get_activity_events(payments), process_batch, output, every)


def silences_at(
    spark: SparkSession, folder: str, clock: datetime = defaults.CURRENT_TIME
) -> DataFrame:
    """Read the closed silences from a stream's output ``folder``, plus those open at ``clock``.

    Open gaps are measured at read time, so they are reported even if no payment triggers a batch.
    """
    open_gaps = TransactionalTable(spark, f"{folder}/open").read()
    closed_silences = TransactionalTable(spark, f"{folder}/closed").read()
    return closed_silences.unionByName(
        _filter_long_gaps(open_gaps, timestamp_ntz_literal(clock))
    )


def detect_historical_silences(
    tables: InputTables, clock: datetime = defaults.CURRENT_TIME
) -> DataFrame:
    """Compute the result of :func:`silences_at` for all of ``live_payments`` in a single batch."""
    gaps = _compute_activity_gaps(
        _aggregate_activity_windows(_get_activity_events(tables.live_payments), tables)
    )
    return _filter_long_gaps(
        gaps, F.coalesce("silent_until", timestamp_ntz_literal(clock))
    )


def _get_activity_events(payments: DataFrame) -> DataFrame:
    return payments.where(is_approved_sale_or_refund()).select(
        "merchant_id", "recorded_at"
    )


def _compute_activity_gaps(activity_windows: DataFrame) -> DataFrame:
    next_event_time = F.lead("first").over(
        Window.partitionBy("series_id").orderBy("first", "last")
    )
    gap_bounds = [
        F.col("last").alias("silent_from"),
        next_event_time.alias("silent_until"),
    ]
    return activity_windows.select("series_id", *gap_bounds)


def _aggregate_activity_windows(events: DataFrame, tables: InputTables) -> DataFrame:
    """Return each group's ``first`` and ``last`` arrival time per tumbling window.

    The windows are too short to contain a silence.
    """
    window_start = F.window("recorded_at", f"{MAX_GAP_SECONDS} seconds").start
    windowed_events = events.withColumns(
        {
            "stretch": window_start,
            "first": F.col("recorded_at"),
            "last": F.col("recorded_at"),
        }
    )
    measures = {"first": F.min, "last": F.max}
    return aggregate_by_group(
        windowed_events, tables.merchants, tables.registry, ["stretch"], measures
    ).drop("stretch")


def _filter_long_gaps(gaps: DataFrame, end_time: Column) -> DataFrame:
    gaps_with_duration = gaps.withColumn(
        "seconds", seconds_between(F.col("silent_from"), end_time)
    )
    return gaps_with_duration.where(F.col("seconds") > MAX_GAP_SECONDS)
