"""Two-hour buckets and calendar fields for local timestamps, regardless of session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKET_HOURS = 2
BUCKET_DURATION = timedelta(hours=BUCKET_HOURS)
BUCKETS_PER_DAY = 24 // BUCKET_HOURS

_EPOCH = datetime(1970, 1, 1)


class BucketRule(Enum):
    """How a payment time is rounded to a bucket. The value is the label minus the bucket start."""

    FLOOR = timedelta(0)
    NEAREST = BUCKET_DURATION / 2

    def label(self, time_column: Column | str = "txn_date") -> Column:
        """Round ``time_column`` to an even hour, either down or to the nearest (ties round up).

        Spark drops rows with a null timestamp.
        """
        window = F.window(
            time_column,
            f"{BUCKET_HOURS} hours",
            startTime=f"{self.value.seconds} seconds",
        )
        return window.start + F.lit(self.value) if self.value else window.start


def get_open_bucket_start(now: datetime) -> datetime:
    """Return the start of the bucket that is still open at ``now``."""
    return now - (now - _EPOCH) % BUCKET_DURATION


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. Plain ``lit`` would apply the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def in_period(
    start: datetime | None, end: datetime | None = None, time_column: str = "txn_date"
) -> Column:
    """Check that ``time_column`` is in ``[start, end)``. None is unbounded; nulls never match."""
    column = F.col(time_column)
    condition = (
        column.isNotNull() if start is None else column >= timestamp_ntz_literal(start)
    )
    return (
        condition if end is None else condition & (column < timestamp_ntz_literal(end))
    )


def seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("long")


def epoch_seconds(time_column: str) -> Column:
    return seconds_between(timestamp_ntz_literal(_EPOCH), F.col(time_column))


def month_start(time_column: str = "txn_date") -> Column:
    return F.trunc(F.col(time_column).cast("date"), "month")


def month_label(date_column: Column | str) -> Column:
    """Format a date as ``yyyy-MM``. Formatting is slow, so group by :func:`month_start` first."""
    return F.date_format(date_column, "yyyy-MM")


def hour_of_week(time_column: str = "txn_date") -> Column:
    return F.weekday(time_column) * 24 + F.hour(time_column)


def calendar_fields(time_column: str = "txn_date") -> dict[str, Column]:
    """Return calendar feature columns keyed by name. Monday is day 0, and weeks are ISO weeks."""
    date = F.col(time_column).cast("date")
    return {
        "hour": F.hour(time_column),
        "dayofweek": F.weekday(date),
        "quarter": F.quarter(date),
        "month": F.month(date),
        "year": F.year(date).cast("long"),
        "dayofyear": F.dayofyear(date),
        "dayofmonth": F.dayofmonth(date),
        "weekofyear": F.weekofyear(date).cast("long"),
    }
