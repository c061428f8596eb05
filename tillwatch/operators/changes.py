"""Detection of anomalies that bands miss: outages that produce no rows, and lasting level shifts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.times import hour_of_week
from tillwatch.operators.joins import aggregate_measures
from tillwatch.operators.payments import VOLUME_MEASURES
from tillwatch.operators.series import time_asc_window, with_gaps_filled

# Payments are expected in a weekday/hour slot that was active in at least 80% of five or more weeks.
MIN_ACTIVE_PCT = 80
MIN_WEEKS = 5


def detect_outages(series: DataFrame, key: str, min_missed: int = 2) -> DataFrame:
    """Find gaps that span at least ``min_missed`` buckets in which the series is usually active.

    ``lost_tpv`` is the sum of the mean volumes for those buckets' weekday/hour slots. Normally
    inactive buckets, such as nights and closing days, are not counted and do not split a gap.
    """
    slot_window = Window.partitionBy(key, hour_of_week())
    is_active = ~F.col("is_gap")
    n_weeks = F.count("*").over(slot_window)
    n_active = F.count_if(is_active).over(slot_window)
    gap_columns = {
        "_gap": F.count_if(is_active).over(time_asc_window(key)),
        "_expected": (n_weeks >= MIN_WEEKS)
        & (100 * n_active >= MIN_ACTIVE_PCT * n_weeks),
        "_usual": F.avg(F.when(is_active, F.col("tpv").cast("double"))).over(
            slot_window
        ),
    }
    missed_buckets = (
        with_gaps_filled(series, key)
        .withColumns(gap_columns)
        .where("is_gap AND _expected")
    )
    gaps = missed_buckets.groupBy(key, "_gap").agg(
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
        F.count("*").alias("n_missed"),
        F.sum("_usual").alias("lost_tpv"),
    )
    return gaps.where(F.col("n_missed") >= min_missed).drop("_gap")


def detect_level_shifts(series: DataFrame, key: str, min_days: int = 14) -> DataFrame:
    """Find the least-squares change point that splits each series' daily volumes into two levels.

    Days without payments count as 0, and each level must last at least ``min_days``. ``explained``
    is the fraction of variance explained by the shift. Cumulative sums evaluate every calendar day
    in one pass. If a series is too short, or its levels differ by less than a cent, only ``reason``
    is populated.
    """
    day = F.col("txn_date")
    series_window = Window.partitionBy(key)
    daily_volumes = aggregate_measures(
        series.withColumn("txn_date", day.cast("date")),
        [key, "txn_date"],
        VOLUME_MEASURES,
    )
    zero_filled = (
        daily_volumes.withColumn(
            "_until", F.coalesce(F.lead(day).over(time_asc_window(key)) - 1, day)
        )
        .withColumn("_day", F.explode(F.sequence(F.lit(0), F.datediff("_until", day))))
        .withColumn("tpv", F.when(F.col("_day") == 0, F.col("tpv")).otherwise(0))
        .withColumn("txn_date", day + F.col("_day"))
    )
    cumulative_sums = zero_filled.withColumns(
        {
            "k": F.row_number().over(time_asc_window(key)) - 1,
            "n": F.count("*").over(series_window),
            "before": (F.sum("tpv").over(time_asc_window(key)) - F.col("tpv")).cast(
                "double"
            ),
            "total": F.sum("tpv").over(series_window).cast("double"),
            "squares": F.sum(F.col("tpv").cast("double") ** 2).over(series_window),
        }
    )
    k, n, sum_before, total = map(F.col, ("k", "n", "before", "total"))
    mean_before = F.try_divide(sum_before, k)
    mean_after = (total - sum_before) / (n - k)
    gain = (mean_after - mean_before) ** 2 * k * (n - k) / n
    is_shift = (F.least(k, n - k) >= min_days) & (
        F.abs(mean_after - mean_before) >= 0.01
    )
    shift = F.struct(
        day.alias("shift_date"),
        mean_before.alias("daily_before"),
        mean_after.alias("daily_after"),
        F.try_divide(gain, F.col("squares") - total * total / n).alias("explained"),
    )
    best_shift = F.max_by(shift, F.when(is_shift, F.struct(gain, -k)))
    reason = F.when(F.count("*") < 2 * min_days, "too_few_days").when(
        best_shift.isNull(), "no_shift"
    )
    shifts = cumulative_sums.groupBy(key).agg(
        best_shift.alias("shift"), reason.alias("reason")
    )
    return shifts.select(key, "shift.*", "reason")
