"""Two-hour time series of ``txn_date`` and ``tpv`` per client or group, omitting empty buckets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tillwatch.functions.money import null_to_zero
from tillwatch.functions.times import BUCKET_DURATION, BucketRule, seconds_between
from tillwatch.operators.joins import Measures, aggregate_measures
from tillwatch.operators.ordering import with_global_row_number
from tillwatch.operators.partitioning import repartition_by_keys, estimate_task_count
from tillwatch.operators.payments import (
    VOLUME_MEASURES,
    aggregate_by_client,
    aggregate_by_group,
)

SERIES_KEY = ["series_id", "txn_date"]


def time_asc_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("txn_date")


def time_desc_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(F.desc("txn_date"))


def assign_time_buckets(
    df: DataFrame, rule: BucketRule = BucketRule.FLOOR
) -> DataFrame:
    """Replace ``txn_date`` with the label of its time bucket."""
    return df.withColumn("txn_date", rule.label())


def aggregate_bucket_volumes(
    df: DataFrame, *keys: str, rule: BucketRule = BucketRule.FLOOR
) -> DataFrame:
    """Aggregate volume by time bucket and ``keys``, which must already be columns of ``df``."""
    return aggregate_measures(
        assign_time_buckets(df, rule), [*keys, "txn_date"], VOLUME_MEASURES
    )


def aggregate_client_volumes(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Build one series per client in ``merchants``, flooring timestamps to their bucket."""
    return aggregate_by_client(assign_time_buckets(payments), merchants, ["txn_date"])


def aggregate_group_volumes(
    payments: DataFrame,
    merchants: DataFrame,
    registry: DataFrame,
    rule: BucketRule = BucketRule.FLOOR,
    measures: Measures = VOLUME_MEASURES,
) -> DataFrame:
    """Build one series per registered group, aggregated across all of its clients."""
    return aggregate_by_group(
        assign_time_buckets(payments, rule), merchants, registry, ["txn_date"], measures
    )


def added(
    series: DataFrame, more: DataFrame, measures: Measures = VOLUME_MEASURES
) -> DataFrame:
    """Merge the incremental totals in ``more`` into ``series`` by group and bucket."""
    return aggregate_measures(series.unionByName(more), SERIES_KEY, measures)


def with_placeholders(
    series: DataFrame, expected_keys: DataFrame, placeholder_time: Column
) -> DataFrame:
    """Add a zero-volume row at ``placeholder_time`` for each of ``expected_keys`` that has no rows.

    Otherwise a group that stopped trading entirely would have no row to raise an alarm on.
    """
    return expected_keys.join(series, expected_keys.columns, "left").select(
        *expected_keys.columns,
        F.coalesce("txn_date", placeholder_time).alias("txn_date"),
        null_to_zero("tpv").alias("tpv"),
        F.col("txn_date").isNull().alias("is_placeholder"),
    )


def partition_and_sort(series: DataFrame, key: str = "series_id") -> DataFrame:
    """Repartition by ``key`` and sort each series by time, ready for writing."""
    return series.repartition(key).sortWithinPartitions(key, "txn_date")


def deduplicate(series: DataFrame) -> DataFrame:
    """Drop duplicate rows. Map-side aggregation keeps duplicates from skewing the shuffle."""
    return series.distinct()


def deduplicate_and_repartition(
    series: DataFrame, key: str, size_estimate: Column | None = None
) -> DataFrame:
    """Apply :func:`deduplicate` and repartition by ``key``, scaling partitions with the row count.

    ``size_estimate`` is an aggregate expression for the number of rows a series produces
    downstream, by default its own row count. The date range bounds a series' length, so one that is
    too large for a task must contain duplicates. In that case they are dropped before
    repartitioning; otherwise a single shuffle is enough.
    """
    n_rows = F.count("*")
    size_estimate = (
        n_rows if size_estimate is None else F.greatest(size_estimate, n_rows)
    )
    sizes = series.groupBy(key).agg(n_rows.alias("_rows"), size_estimate.alias("_size"))
    max_rows, total_size = sizes.agg(F.max("_rows"), F.sum("_size")).first()
    if estimate_task_count(max_rows) > 1:
        series = deduplicate(series)
    deduplicated = deduplicate(
        repartition_by_keys(series, key, min_tasks=estimate_task_count(total_size))
    )
    return deduplicated.select(key, *series.drop(key).columns)


def rank_by_length(series: DataFrame, key: str) -> DataFrame:
    """Return each series' row count, distinct bucket count and ``position``, longest first."""
    rows_per_bucket = series.groupBy(key, "txn_date").count()
    lengths = rows_per_bucket.groupBy(key).agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("n_buckets")
    )
    return with_global_row_number(lengths, F.desc("n_rows"), key)


def get_head_and_tail(series: DataFrame, key: str, n_rows: int = 5) -> DataFrame:
    """Return the first and last ``n_rows`` of each series, numbered from both ends."""
    row_number = F.row_number().over(time_asc_window(key)).cast("long")
    length = F.count("*").over(Window.partitionBy(key))
    numbered = series.withColumns(
        {"from_start": row_number, "from_end": length - row_number + 1}
    )
    return numbered.where(F.least("from_start", "from_end") <= n_rows)


def gap_filled_length() -> Column:
    """Return an aggregate expression for a series' row count after gap filling."""
    return (
        F.floor(
            seconds_between(F.min("txn_date"), F.max("txn_date"))
            / BUCKET_DURATION.seconds
        )
        + 1
    )


def with_gaps_filled(series: DataFrame, key: str) -> DataFrame:
    """Add a zero-volume row, flagged ``is_gap``, for every missing bucket within a series."""
    next_time = F.lead("txn_date").over(time_asc_window(key))
    buckets_to_next = (
        seconds_between(F.col("txn_date"), next_time) / BUCKET_DURATION.seconds
    ).cast("int")
    exploded = series.withColumn("_last", null_to_zero(buckets_to_next - 1)).withColumn(
        "_step", F.explode(F.sequence(F.lit(0), "_last"))
    )
    is_gap = F.col("_step") > 0
    return exploded.select(
        key,
        (F.col("txn_date") + F.lit(BUCKET_DURATION) * F.col("_step")).alias("txn_date"),
        F.when(is_gap, 0).otherwise(F.col("tpv")).alias("tpv"),
        is_gap.alias("is_gap"),
    )
