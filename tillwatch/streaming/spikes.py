"""Alerts raised as soon as a bucket's running volume exceeds its stored upper limit."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.money import TOTAL_TYPE, money_sum, null_to_zero
from tillwatch.functions.times import BucketRule
from tillwatch.operators.bands import with_bands
from tillwatch.operators.history import get_current_forecasts
from tillwatch.operators.joins import join_dimension, aggregate_measures
from tillwatch.operators.ordering import with_running_total
from tillwatch.operators.payments import filter_counted_live, with_group
from tillwatch.operators.series import SERIES_KEY, added, assign_time_buckets
from tillwatch.session import as_table, cached
from tillwatch.sources.stored import TransactionalTable, WeekPartitionedTable
from tillwatch.sources.tables import InputTables
from tillwatch.streaming import runs

ARRIVAL_ORDER = ["recorded_at", "txn_id"]
ALERT_COLUMNS = ["txn_id", "recorded_at", "running_tpv", "lim_sup"]
STATE_MEASURES = {"tpv": money_sum, "alerted": F.bool_or}


def alert_on_spikes(
    tables: InputTables,
    payments: DataFrame,
    output: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append to ``alerts`` the first payment that takes each bucket over its upper limit.

    Payments are counted however late they arrive, so a watermark could never evict a bucket's
    state. Each bucket's running total and ``alerted`` flag are stored in the ``volumes`` table
    instead. That table is committed after the alerts, so a replayed batch starts from the same
    state. A trigger reads only the weekly partitions its payments fall in.
    """
    spark = tables.spark
    limits_table = WeekPartitionedTable(spark, f"{output}/limits").replace(
        _get_upper_limits(tables)
    )
    volumes_table = WeekPartitionedTable(spark, f"{output}/volumes")
    alerts_table = TransactionalTable(spark, f"{output}/alerts")

    def process_batch(arrivals: DataFrame, batch_id: int) -> None:
        with cached(arrivals), cached(_aggregate_bucket_changes(arrivals)) as changes:
            batch_totals = changes.select(
                *SERIES_KEY, "tpv", F.lit(False).alias("alerted")
            )
            previous_state = (
                volumes_table.around(batch_totals)
                if volumes_table.exists()
                else batch_totals.limit(0)
            )
            at_risk_buckets = _find_at_risk_buckets(
                changes, previous_state, limits_table.around(batch_totals)
            )
            with cached(
                _find_first_breaches(arrivals, at_risk_buckets, changes)
            ) as breaches:
                alerts_table.append(breaches, batch_id)
                alerted_buckets = breaches.select(
                    *SERIES_KEY, F.lit(True).alias("alerted")
                )
                state_updates = aggregate_measures(
                    batch_totals.unionByName(alerted_buckets, allowMissingColumns=True),
                    SERIES_KEY,
                    STATE_MEASURES,
                )
                volumes_table.merge(
                    state_updates, partial(added, measures=STATE_MEASURES), batch_id
                )

    return runs.start(
        _get_group_arrivals(payments, tables), process_batch, output, every
    )


def detect_historical_spikes(tables: InputTables) -> DataFrame:
    """Compute the alerts the stream would raise for all of ``live_payments`` in a single batch."""
    arrivals = as_table(_get_group_arrivals(tables.live_payments, tables))
    changes = _aggregate_bucket_changes(arrivals)
    empty_state = changes.select(
        *SERIES_KEY, "tpv", F.lit(False).alias("alerted")
    ).limit(0)
    at_risk_buckets = _find_at_risk_buckets(
        changes, empty_state, _get_upper_limits(tables)
    )
    return _find_first_breaches(arrivals, at_risk_buckets, changes)


def _get_upper_limits(tables: InputTables) -> DataFrame:
    bands = with_bands(get_current_forecasts(tables.forecast_history))
    return bands.select(*SERIES_KEY, "lim_sup").dropna()


def _get_group_arrivals(payments: DataFrame, tables: InputTables) -> DataFrame:
    bucketed_payments = assign_time_buckets(
        filter_counted_live(payments), BucketRule.NEAREST
    )
    group_payments = with_group(
        bucketed_payments,
        tables.merchants,
        tables.registry,
        "txn_date",
        *ARRIVAL_ORDER,
        "tpv",
    )
    return group_payments.drop("client")


def _aggregate_bucket_changes(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy(*SERIES_KEY).agg(
        money_sum("tpv").alias("tpv"),
        money_sum(F.when(F.col("tpv") > 0, F.col("tpv"))).alias("gain"),
        F.count("*").alias("n_payments"),
    )


def _find_at_risk_buckets(
    changes: DataFrame, previous_state: DataFrame, limits: DataFrame
) -> DataFrame:
    """Return unalerted buckets that exceed their limit, ignoring this batch's negative amounts.

    No other bucket can raise an alert, so only these buckets' payments need to be sorted.
    """
    return (
        changes.drop("tpv")
        .join(limits, SERIES_KEY)
        .join(previous_state, SERIES_KEY, "left")
        .where(~F.col("alerted").eqNullSafe(True))
        .where(null_to_zero("tpv") + F.col("gain") > F.col("lim_sup"))
        .select(*SERIES_KEY, "lim_sup", null_to_zero("tpv").alias("carried"))
    )


def _find_first_breaches(
    arrivals: DataFrame, at_risk_buckets: DataFrame, changes: DataFrame
) -> DataFrame:
    max_rows_per_bucket = changes.agg(F.max("n_payments")).first()[0] or 0
    at_risk_payments = join_dimension(arrivals, at_risk_buckets, *SERIES_KEY)
    running_totals = with_running_total(
        at_risk_payments,
        SERIES_KEY,
        ARRIVAL_ORDER,
        "tpv",
        "in_batch",
        max_rows_per_bucket,
    )
    running_volume = (F.col("carried") + F.col("in_batch")).cast(TOTAL_TYPE)
    first_breach = F.min(
        F.struct(*ARRIVAL_ORDER, running_volume.alias("running_tpv"), "lim_sup")
    )
    alert_columns = [first_breach[name].alias(name) for name in ALERT_COLUMNS]
    return (
        running_totals.where(running_volume > F.col("lim_sup"))
        .groupBy(*SERIES_KEY)
        .agg(*alert_columns)
    )
