"""Data quality checks for payments: dropped rows, duplicates, late data and source mismatches."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch import defaults
from tillwatch.functions.money import (
    TOTAL_TYPE,
    is_approved,
    is_sale,
    is_sale_or_refund,
    money_sum,
    null_to_zero,
)
from tillwatch.functions.times import (
    BUCKET_DURATION,
    epoch_seconds,
    month_label,
    month_start,
    seconds_between,
)
from tillwatch.operators.joins import aggregate_measures
from tillwatch.operators.partitioning import repartition_by_keys
from tillwatch.operators.payments import (
    VOLUME_AND_COUNT_MEASURES,
    aggregate_by_client,
    filter_counted,
    filter_counted_live,
    aggregate_by_group,
    filter_merchants_with_client,
)
from tillwatch.operators.series import assign_time_buckets

# Grouping keys are nearly unique per sale, so a task's hash tables grow with its payment count.
PAYMENTS_PER_TASK = 1_000_000


def build_filter_funnel(
    lake: DataFrame, merchants: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Return monthly row counts and volume by outcome: the first failed filter, or ``counted``."""
    payment_outcome = (
        F.when(F.col("txn_date").isNull(), "no_date")
        .when(~is_approved().eqNullSafe(True), "not_approved")
        .when(~is_sale_or_refund().eqNullSafe(True), "other_type")
    )
    merchant_outcome = (
        F.when(F.col("client").isNull(), "no_client")
        .when(F.col("_watched"), "counted")
        .otherwise("not_watched")
    )
    measures = {"n_rows": F.sum, "tpv": money_sum}
    classified_payments = lake.withColumns(
        {"month": month_start(), "outcome": payment_outcome, "n_rows": F.lit(1)}
    )
    per_merchant = aggregate_measures(
        classified_payments, ["merchant_id", "month", "outcome"], measures
    )
    watched_clients = watchlist.distinct().withColumn("_watched", F.lit(True))
    classified_merchants = merchants.join(watched_clients, "client", "left").withColumn(
        "_account", merchant_outcome
    )
    labels = {
        "month": F.coalesce(month_label("month"), F.lit("none")),
        "outcome": F.coalesce("outcome", "_account", F.lit("unknown_merchant")),
    }
    labelled = per_merchant.join(
        classified_merchants, "merchant_id", "left"
    ).withColumns(labels)
    return aggregate_measures(labelled, ["month", "outcome"], measures)


def reconcile_sources(
    lake: DataFrame, live: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the IDs of counted payments in ``[start, end)`` that differ between lake and live."""
    from_lake = filter_counted(lake, start, end).select(
        "txn_id", null_to_zero("tpv").alias("lake_tpv")
    )
    from_live = filter_counted_live(live, start, end).select(
        "txn_id", F.col("tpv").alias("live_tpv")
    )
    per_id = (
        from_lake.unionByName(from_live, allowMissingColumns=True)
        .groupBy("txn_id")
        .agg(
            F.count("lake_tpv").alias("lake_rows"),
            *[
                F.sum(column).cast(TOTAL_TYPE).alias(column)
                for column in ("lake_tpv", "live_tpv")
            ],
        )
    )
    problem = (
        F.when(F.col("lake_rows") == 0, "only_live")
        .when(F.col("live_tpv").isNull(), "only_lake")
        .when(F.col("lake_rows") > 1, "repeated_in_lake")
        .when(F.col("lake_tpv") != F.col("live_tpv"), "tpv_differs")
    )
    classified = per_id.select(
        "txn_id", problem.alias("problem"), "lake_rows", "lake_tpv", "live_tpv"
    )
    return classified.where(F.col("problem").isNotNull())


def find_buckets_with_duplicates(lake: DataFrame, merchants: DataFrame) -> DataFrame:
    """Return client buckets with exact duplicates, with volume before and after deduplication."""
    row_counts = filter_counted(lake).groupBy(*lake.columns).count()
    metric_columns = {
        "n_extra": F.col("count") - 1,
        "tpv_stored": F.col("tpv") * F.col("count").cast("decimal(19,0)"),
        "tpv_once": F.col("tpv"),
    }
    measures = {"n_extra": F.sum, "tpv_stored": money_sum, "tpv_once": money_sum}
    bucketed = assign_time_buckets(row_counts.withColumns(metric_columns))
    bucket_totals = aggregate_by_client(
        bucketed, filter_merchants_with_client(merchants), ["txn_date"], measures
    )
    return bucket_totals.where(F.col("n_extra") > 0)


def find_duplicate_charges(
    lake: DataFrame, merchants: DataFrame, within_seconds: int = 10
) -> DataFrame:
    """Count sales repeating a merchant and amount within ``within_seconds``, per client and month.

    Time is split into bins of that length. Every sale in a bin after the first is a duplicate, and
    so is the first if the previous bin's last sale is close enough. This avoids a self-join.
    """
    sales = filter_counted(lake).where(is_sale() & (F.col("tpv") > 0))
    n_tasks = 1 + lake.count() // PAYMENTS_PER_TASK
    dedup_keys = ["txn_id", "merchant_id", "tpv"]
    grouped_sales = repartition_by_keys(sales, *dedup_keys, min_tasks=n_tasks).groupBy(
        *dedup_keys
    )
    unique_sales = grouped_sales.agg(F.min("txn_date").alias("txn_date"))
    in_current_bin = F.col("_ahead") == 0
    bin_id = F.floor(epoch_seconds("txn_date") / within_seconds) + F.col("_ahead")
    binned_sales = unique_sales.withColumn(
        "_ahead", F.explode(F.lit([0, 1]))
    ).withColumn("_cell", bin_id)
    bin_stats = (
        repartition_by_keys(
            binned_sales, "merchant_id", "tpv", "_cell", min_tasks=n_tasks
        )
        .groupBy("merchant_id", "tpv", "_cell")
        .agg(
            F.count_if(in_current_bin).alias("n_sales"),
            F.min(F.when(in_current_bin, F.col("txn_date"))).alias("first"),
            F.max(F.when(~in_current_bin, F.col("txn_date"))).alias("previous"),
        )
        .where(F.col("n_sales") > 0)
    )
    first_is_duplicate = (
        seconds_between(F.col("previous"), F.col("first")) <= within_seconds
    )
    n_duplicates = F.col("n_sales") - F.when(first_is_duplicate, 0).otherwise(1)
    metric_columns = {
        "month": month_start("first"),
        "n_doubled": n_duplicates,
        "doubled_tpv": F.col("tpv") * n_duplicates.cast("decimal(19,0)"),
    }
    measures = {"n_sales": F.sum, "n_doubled": F.sum, "doubled_tpv": money_sum}
    bin_metrics = bin_stats.withColumns(metric_columns)
    monthly_totals = aggregate_by_client(
        bin_metrics, filter_merchants_with_client(merchants), ["month"], measures
    )
    return monthly_totals.where(F.col("n_doubled") > 0).withColumn(
        "month", month_label("month")
    )


def lateness(
    live: DataFrame,
    merchants: DataFrame,
    registry: DataFrame,
    allowed_lateness: timedelta = defaults.REFRESH_WINDOW,
) -> DataFrame:
    """Aggregate each group's payments by lateness, the delay from event time to ``recorded_at``."""
    delay = seconds_between(F.col("txn_date"), F.col("recorded_at"))
    category = (
        F.when(delay < 0, "ahead")
        .when(delay <= BUCKET_DURATION.total_seconds(), "on_time")
        .when(delay <= allowed_lateness.total_seconds(), "late")
        .otherwise("missed")
    )
    payments = filter_counted_live(live).withColumns(
        {"lateness": category, "max_delay_seconds": delay}
    )
    measures = {
        "n_payments": F.sum,
        **VOLUME_AND_COUNT_MEASURES,
        "max_delay_seconds": F.max,
    }
    return aggregate_by_group(payments, merchants, registry, ["lateness"], measures)
