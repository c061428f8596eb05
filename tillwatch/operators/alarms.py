"""Alarm reports built on banded forecasts. A row outside its band has the status red."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.money import null_to_zero
from tillwatch.functions.numbers import sample_std
from tillwatch.functions.times import calendar_fields, in_period
from tillwatch.operators.bands import (
    FLOOR_RATIO,
    compute_coverage,
    build_band_columns,
    with_limits,
    with_sigma,
)
from tillwatch.operators.history import VALUE_COLUMNS, latest_value
from tillwatch.operators.ordering import with_running_count
from tillwatch.operators.series import SERIES_KEY, time_asc_window

GREEN, RED = "green", "red"


def alarm_status(in_flag: Column) -> Column:
    return F.when(in_flag, GREEN).otherwise(RED)


def feed(bands: DataFrame) -> DataFrame:
    """Build the dashboard's source table."""
    status = alarm_status(F.col("in_flag")).alias("status")
    return bands.select(
        *SERIES_KEY, "tpv_real", "tpv_predict", "lim_inf", "lim_sup", status
    )


def get_latest_status(
    bands: DataFrame, groups: DataFrame, recent_since: datetime
) -> DataFrame:
    """Return each group's latest row and recent red count. Groups with no rows get status ``none``."""
    columns = ["txn_date", "tpv_real", "lim_inf", "lim_sup", "status"]
    is_recent_red = (F.col("status") == RED) & in_period(recent_since)
    latest_values = [F.max_by(column, "txn_date").alias(column) for column in columns]
    grouped = feed(bands).groupBy("series_id")
    latest_status = grouped.agg(
        *latest_values, F.count_if(is_recent_red).alias("recent_reds")
    )
    return groups.join(latest_status, "series_id", "left").fillna(
        {"status": "none", "recent_reds": 0}
    )


def find_alarm_episodes(bands: DataFrame) -> DataFrame:
    """Return one row per run of consecutive red rows. A green row ends a run; a time gap does not."""
    running_green_count = F.count_if("in_flag").over(time_asc_window("series_id"))
    red_rows = bands.withColumn("_episode", running_green_count).where(
        ~F.col("in_flag")
    )
    episodes = red_rows.groupBy("series_id", "_episode").agg(
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
        F.count("*").alias("n_rows"),
        F.count_if(_is_below_lower_limit()).alias("n_below"),
        F.max(F.abs(F.col("tpv_real") - F.col("tpv_predict"))).alias("max_deviation"),
    )
    return episodes.drop("_episode")


def alarm_rate_by_weekday_and_hour(bands: DataFrame) -> DataFrame:
    calendar = calendar_fields()
    slot_columns = [calendar[name].alias(name) for name in ("dayofweek", "hour")]
    n_rows = F.count("*")
    n_red = F.count_if(~F.col("in_flag"))
    return bands.groupBy("series_id", *slot_columns).agg(
        n_rows.alias("n_rows"),
        n_red.alias("n_red"),
        (100.0 * n_red / n_rows).alias("red_pct"),
    )


def count_alarms_across_groups(bands: DataFrame) -> DataFrame:
    """Count, per timestamp, the red groups and the groups missing between their first and last rows.

    Missing groups are derived from a running count of the groups that have started and not yet
    ended, which avoids a cross join of timestamps and groups.
    """
    window = time_asc_window("series_id")
    boundary_flags = {
        "_begins": F.lag("txn_date").over(window).isNull(),
        "_ends": F.lead("txn_date").over(window).isNull(),
    }
    counts = {
        "n_groups": F.count("*"),
        "n_red": F.count_if(~F.col("in_flag")),
        "n_below": F.count_if(_is_below_lower_limit()),
        "n_above": F.count_if(
            ~_is_below_lower_limit() & (F.col("tpv_real") > F.col("lim_sup"))
        ),
    }
    counts_by_time = (
        bands.withColumns(boundary_flags)
        .groupBy("txn_date")
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            *[F.count_if(flag).alias(flag) for flag in boundary_flags],
        )
    )
    running_counts = with_running_count(
        counts_by_time, ["txn_date"], F.col("_begins") - F.col("_ends"), "_open"
    )
    n_absent = F.col("_open") + F.col("_ends") - F.col("n_groups")
    return running_counts.select("txn_date", *counts, n_absent.alias("n_absent"))


def get_top_merchants(
    bands: DataFrame, merchant_volumes: DataFrame, n: int = 3
) -> DataFrame:
    """Return the top ``n`` merchants by volume in each red bucket.

    Spark limits each bucket to ``n`` rows per task before the shuffle.
    """
    volume_window = Window.partitionBy(*SERIES_KEY).orderBy(
        F.desc("tpv"), "merchant_id"
    )
    ranked = merchant_volumes.withColumn("position", F.row_number().over(volume_window))
    return (
        ranked.where(F.col("position") <= n)
        .join(bands.where(~F.col("in_flag")), SERIES_KEY, "left_semi")
        .select(*SERIES_KEY, "position", "merchant_id", "tpv", "n_payments")
    )


def get_last_run_changes(history: DataFrame) -> DataFrame:
    """Return the rows whose status changed in the latest run, and the red rows that it added.

    The states before and after that run are computed in a single pass over the history.
    """
    is_before_last_run = F.col("run_at") < history.agg(F.max("run_at")).scalar()
    is_earlier = F.col("_earlier")
    states = (
        history.withColumn("_earlier", is_before_last_run)
        .groupBy(*SERIES_KEY)
        .agg(
            *[
                null_to_zero(latest_value(column)).alias(f"{column}_after")
                for column in VALUE_COLUMNS
            ],
            *[
                F.when(
                    F.bool_or(is_earlier),
                    null_to_zero(latest_value(column, is_earlier)),
                ).alias(f"{column}_before")
                for column in VALUE_COLUMNS
            ],
            F.bool_or(~is_earlier).alias("rewritten"),
        )
    )
    statuses = states.select(
        *SERIES_KEY,
        _status_for_state("before"),
        _status_for_state("after"),
        "rewritten",
    )
    return statuses.where(
        F.col("status_after") != F.coalesce("status_before", F.lit(GREEN))
    )


def compute_coverage_by_width(
    forecasts: DataFrame, width_pcts: Sequence[int] = (50, 100, 150, 200, 300)
) -> DataFrame:
    """Compute each group's coverage at each band width, given as a percentage of the default."""
    exploded = with_sigma(forecasts).withColumn(
        "width_pct", F.explode(F.lit(list(width_pcts)))
    )
    coverage = compute_coverage(
        with_limits(exploded, F.col("width_pct") / 100), "series_id", "width_pct"
    )
    return coverage.select("series_id", "width_pct", "n_rows", "n_in", "coverage_pct")


def calibrate_band_widths(
    forecasts: DataFrame, holdout_start: datetime, target_pct: int = 90
) -> DataFrame:
    """Fit and evaluate, per group, the smallest half-width that covers ``target_pct`` of actuals.

    The width is fitted on the complete rows before ``holdout_start``, with the n + 1 correction of
    split conformal prediction (Lei et al. 2018). Fitting uses the same rule as flagging, including
    the floor. The width is evaluated on the later rows, against a baseline band that uses the
    calibration rows' ``sigma``. ``reason`` is set for groups that cannot reach the target:
    ``too_few_rows`` groups get no width, and ``below_the_floor`` groups, which have too many actuals
    under the floor, get the width with the highest coverage.
    """
    predicted = F.col("tpv_predict")
    actual = F.col("tpv_real")
    is_complete = predicted.isNotNull() & actual.isNotNull()
    is_calibration = is_complete & in_period(None, holdout_start)
    is_holdout = is_complete & in_period(holdout_start)

    def coverage_pct(condition: Column, half_width_col: str) -> Column:
        in_flag = build_band_columns(predicted, actual, F.col(half_width_col))[
            "in_flag"
        ]
        return 100 * F.avg(
            F.when(condition & F.col(half_width_col).isNotNull(), in_flag.cast("int"))
        )

    sigma = sample_std(
        F.when(is_calibration, predicted), Window.partitionBy("series_id")
    )
    return (
        forecasts.join(
            _fit_band_widths(forecasts.where(is_calibration), target_pct),
            "series_id",
            "left",
        )
        .withColumn("sigma", sigma)
        .groupBy("series_id", "half_width", "sigma")
        .agg(
            F.count_if(is_calibration).alias("n_earlier"),
            F.count_if(is_holdout).alias("n_later"),
            coverage_pct(is_calibration, "half_width").alias("fitted_pct"),
            coverage_pct(is_holdout, "half_width").alias("calibrated_pct"),
            coverage_pct(is_holdout, "sigma").alias("sigma_pct"),
            F.when(F.isnull("half_width"), "too_few_rows")
            .when(~F.bool_and("is_enough"), "below_the_floor")
            .alias("reason"),
        )
    )


def _fit_band_widths(forecasts: DataFrame, target_pct: int) -> DataFrame:
    """Fit each group's half-width by sweeping candidate widths in ascending order.

    A row enters the band when the width exceeds its error, rounded up to whole cents with a margin
    against rounding errors. An actual below the floor exits the band again when the width reaches
    the prediction, because the lower limit then jumps up to the floor.
    """
    predicted = F.col("tpv_predict")
    actual = F.col("tpv_real")
    entry_width = F.ceil(F.abs(actual - predicted) * 100 + 0.5) / 100
    exit_width = F.when(
        actual < predicted * FLOOR_RATIO, F.greatest(predicted, entry_width)
    )
    series_window = Window.partitionBy("series_id")
    n_rows = F.count_if(F.col("_leaves") == 0).over(series_window)
    candidates = (
        forecasts.select("series_id", F.posexplode(F.array(entry_width, exit_width)))
        .toDF("series_id", "_leaves", "half_width")
        .dropna()
        .withColumns(
            {
                "_n_rows": n_rows,
                "_needed": F.ceil((n_rows + 1) * target_pct / 100),
                "_covered": F.sum(1 - 2 * F.col("_leaves")).over(
                    series_window.orderBy("half_width")
                ),
            }
        )
    )
    shortfall = F.greatest(F.col("_needed") - F.col("_covered"), F.lit(0)).alias(
        "shortfall"
    )
    best = F.min(F.struct(shortfall, "half_width"))
    return (
        candidates.where("_needed <= _n_rows")
        .groupBy("series_id")
        .agg(
            best["half_width"].alias("half_width"),
            (best["shortfall"] == 0).alias("is_enough"),
        )
    )


def _is_below_lower_limit() -> Column:
    return F.col("tpv_real") < F.col("lim_inf")


def _status_for_state(state: str) -> Column:
    predicted, actual = (F.col(f"{column}_{state}") for column in VALUE_COLUMNS)
    band = build_band_columns(
        predicted, actual, sample_std(predicted, Window.partitionBy("series_id"))
    )
    return F.when(predicted.isNotNull(), alarm_status(band["in_flag"])).alias(
        f"status_{state}"
    )
