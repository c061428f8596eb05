"""Payment volume breakdowns: exact totals, and sketches where exact results are too expensive."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.money import (
    is_approved,
    is_approved_sale_or_refund,
    is_sale,
    money_sum,
)
from tillwatch.functions.times import (
    in_period,
    timestamp_ntz_literal,
    month_label,
    month_start,
)
from tillwatch.operators.features import QUARTILES
from tillwatch.operators.ordering import with_global_row_number
from tillwatch.operators.payments import (
    VOLUME_AND_COUNT_MEASURES,
    aggregate_by_client,
    aggregate_by_group,
    filter_merchants_with_client,
    with_client,
)
from tillwatch.operators.registry import members
from tillwatch.operators.series import assign_time_buckets

# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 2000
# 2**14 HyperLogLog registers give distinct counts a standard error below 1%.
DISTINCT_COUNT_BITS = 14
# This many counters keep the error in a merchant's count below 0.1% of all payments.
MAX_TRACKED_MERCHANTS = 3000


def build_month_ranges(
    spark: SparkSession, start: datetime, end: datetime
) -> DataFrame:
    """Split ``[start, end)`` at month boundaries into contiguous, non-overlapping ranges."""
    n_months = (end.year - start.year) * 12 + end.month - start.month + 1
    month = F.add_months(F.lit(start.date().replace(day=1)), F.col("id").cast("int"))
    ranges = spark.range(n_months, numPartitions=1).select(
        (F.col("id") + 1).cast("int").alias("month_no"),
        month.alias("month"),
        F.greatest(month.cast("timestamp_ntz"), timestamp_ntz_literal(start)).alias(
            "range_start"
        ),
        F.least(
            F.add_months(month, 1).cast("timestamp_ntz"), timestamp_ntz_literal(end)
        ).alias("range_end"),
    )
    return ranges.where(F.col("range_start") < F.col("range_end"))


def count_rows_by_month(
    payments: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the number of rows and of counted payments for each month in ``[start, end)``."""
    monthly_counts = (
        payments.where(in_period(start, end))
        .groupBy(month_start().alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_approved_sale_or_refund()).alias("n_counted"),
        )
    )
    ranges = build_month_ranges(payments.sparkSession, start, end).join(
        monthly_counts, "month", "left"
    )
    date_bounds = [F.col(bound).cast("date") for bound in ("range_start", "range_end")]
    return ranges.select("month_no", *date_bounds, "n_rows", "n_counted").fillna(0)


def build_monthly_rollup(
    payments: DataFrame, merchants: DataFrame, registry: DataFrame
) -> DataFrame:
    """Roll up monthly sales, refunds and volume at the merchant, client and group levels."""
    derived_columns = {
        "month": month_start(),
        "sales_tpv": F.when(is_sale(), F.col("tpv")),
        "refunds_tpv": F.when(~is_sale(), F.col("tpv")),
    }
    measures = {
        "sales_tpv": money_sum,
        "refunds_tpv": money_sum,
        **VOLUME_AND_COUNT_MEASURES,
    }
    keys = ["series_id", "month", "client", "merchant_id"]
    enriched = payments.withColumns(derived_columns)
    per_merchant = aggregate_by_group(enriched, merchants, registry, keys[1:], measures)
    level = (
        F.when(F.grouping("client") == 1, "group")
        .when(F.grouping("merchant_id") == 1, "client")
        .otherwise("merchant")
    )
    rollup = per_merchant.groupingSets([keys, keys[:3], keys[:2]], *keys).agg(
        level.alias("level"),
        *[agg_func(name).alias(name) for name, agg_func in measures.items()],
    )
    month = month_label("month").alias("month")
    return rollup.select(
        month, "level", "series_id", "client", "merchant_id", *measures
    )


def find_unregistered_clients(
    payments: DataFrame, merchants: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return the clients that belong to no group, ranked by volume."""
    unregistered_merchants = filter_merchants_with_client(merchants).join(
        members(registry), "client", "left_anti"
    )
    bucket_totals = aggregate_by_client(
        assign_time_buckets(payments),
        unregistered_merchants,
        ["merchant_id", "txn_date"],
    )
    client_totals = bucket_totals.groupBy("client").agg(
        money_sum("tpv").alias("tpv"),
        F.count_distinct("merchant_id").alias("n_merchants"),
        F.count_distinct("txn_date").alias("n_buckets"),
    )
    return with_global_row_number(client_totals, F.desc("tpv"), "client")


def compute_quartiles_by_month_and_hour(series: DataFrame) -> DataFrame:
    """Compute the min, max and approximate quartiles of two-hour volumes across all series."""
    grouped = series.groupBy(
        month_start().alias("month"), F.hour("txn_date").alias("hour")
    )
    stats = grouped.agg(
        F.count("*").alias("n_rows"),
        F.min("tpv").alias("min_tpv"),
        *_quantile_columns(QUARTILES),
        F.max("tpv").alias("max_tpv"),
    )
    return stats.withColumn("month", month_label("month"))


def compute_sale_percentiles(lake: DataFrame, merchants: DataFrame) -> DataFrame:
    """Compute approximate percentiles of each client's approved sale amounts."""
    sales = lake.where(is_approved() & is_sale() & F.col("tpv").isNotNull())
    return (
        with_client(sales, filter_merchants_with_client(merchants), "tpv")
        .groupBy("client")
        .agg(
            F.count("*").alias("n_payments"),
            *_quantile_columns({"p50": 0.5, "p90": 0.9, "p99": 0.99}),
            F.max("tpv").alias("max_tpv"),
        )
    )


def active_merchants(
    payments: DataFrame, merchants: DataFrame, registry: DataFrame
) -> DataFrame:
    """Estimate each group's distinct active merchants per month and overall (period ``all``)."""
    with_month = payments.withColumn("month", month_start())
    grain = ["month", "merchant_id"]
    per_merchant = aggregate_by_group(
        with_month, merchants, registry, grain, {"n_payments": F.sum}
    )
    with_period = per_merchant.withColumn(
        "period", F.explode(F.array(month_label("month"), F.lit("all")))
    )
    sketch = F.hll_sketch_agg("merchant_id", DISTINCT_COUNT_BITS)
    return with_period.groupBy("series_id", "period").agg(
        F.sum("n_payments").alias("n_payments"),
        F.hll_sketch_estimate(sketch).alias("active_merchants"),
    )


def find_heavy_hitter_merchants(
    payments: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return merchants with at least ``min_share`` of a month's payments, plus a few just below it.

    Each task shuffles one frequent-items sketch per month, regardless of merchant cardinality.
    """
    threshold = 0.75 * min_share
    top_merchants = F.call_function(
        "approx_top_k",
        F.col("merchant_id"),
        F.lit(int(2 / min_share)),
        F.lit(MAX_TRACKED_MERCHANTS),
    )
    per_month = (
        payments.where(F.col("merchant_id").isNotNull())
        .groupBy(month_start().alias("month"))
        .agg(top_merchants.alias("merchants"), F.count("*").alias("month_payments"))
    )
    estimates = per_month.select(
        month_label("month").alias("month"),
        F.inline("merchants").alias("merchant_id", "est_payments"),
        "month_payments",
    )
    return estimates.where(F.col("est_payments") >= threshold * F.col("month_payments"))


def _quantile_columns(probabilities: Mapping[str, float]) -> list[Column]:
    volume = F.col("tpv").cast("double")
    quantiles = F.percentile_approx(
        volume, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]
