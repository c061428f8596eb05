"""Filter payment attempts to counted payments and attribute them to clients and groups.

``merchants`` must be unique on ``merchant_id``. The registry and watchlist may contain duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.money import (
    amount_with_tip,
    is_approved_sale_or_refund,
    money_sum,
)
from tillwatch.functions.times import in_period
from tillwatch.operators.joins import (
    Measures,
    join_dimension,
    aggregate_measures,
    join_and_aggregate,
)
from tillwatch.operators.registry import members

VOLUME_MEASURES: Measures = {"tpv": money_sum}
VOLUME_AND_COUNT_MEASURES: Measures = {**VOLUME_MEASURES, "n_payments": F.sum}
VOLUME_BY_SOURCE_MEASURES: Measures = {
    **VOLUME_MEASURES,
    "n_lake": F.sum,
    "n_live": F.sum,
}


def filter_counted(
    payments: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Return approved sales and refunds dated in ``[start, end)``, with ``n_payments`` set to 1."""
    counted_payments = payments.where(
        is_approved_sale_or_refund() & in_period(start, end)
    )
    return counted_payments.withColumn("n_payments", F.lit(1).cast("long"))


def filter_counted_live(
    live_payments: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Apply :func:`filter_counted` to live payments, deriving ``tpv`` as amount plus tip."""
    with_tpv = live_payments.withColumn("tpv", amount_with_tip()).drop("amount", "tip")
    return filter_counted(with_tpv, start, end)


def filter_by_recorded_at(
    live_payments: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Return the live payments that arrived in ``[start, end)``, regardless of event time."""
    return live_payments.where(in_period(start, end, "recorded_at"))


def filter_merchants_with_client(merchants: DataFrame) -> DataFrame:
    return merchants.where(F.col("client").isNotNull())


def filter_watchlist_merchants(merchants: DataFrame, watchlist: DataFrame) -> DataFrame:
    return merchants.join(watchlist, "client", "left_semi")


def with_client(payments: DataFrame, merchants: DataFrame, *columns: str) -> DataFrame:
    """Inner-join payments to ``merchants`` and select ``columns`` and ``client``."""
    projected = payments.select("merchant_id", *columns)
    return join_dimension(projected, merchants, "merchant_id").select(
        *columns, "client"
    )


def with_group(
    payments: DataFrame, merchants: DataFrame, registry: DataFrame, *columns: str
) -> DataFrame:
    """Like :func:`with_client`, but return one row per payment and group its client belongs to."""
    client_payments = with_client(payments, merchants, *columns)
    return join_dimension(client_payments, members(registry), "client").select(
        "series_id", *columns, "client"
    )


def aggregate_by_client(
    payments: DataFrame,
    merchants: DataFrame,
    grain: Sequence[str],
    measures: Measures = VOLUME_MEASURES,
) -> DataFrame:
    """Aggregate ``measures`` by client and ``grain``."""
    return join_and_aggregate(
        payments, {"merchant_id": merchants}, ["client", *grain], measures
    )


def aggregate_by_group(
    payments: DataFrame,
    merchants: DataFrame,
    registry: DataFrame,
    grain: Sequence[str],
    measures: Measures = VOLUME_MEASURES,
) -> DataFrame:
    """Aggregate ``measures`` by group and ``grain``. A client in two groups counts in both."""
    dimensions = {"merchant_id": merchants, "client": members(registry)}
    return join_and_aggregate(payments, dimensions, ["series_id", *grain], measures)


def merge_lake_and_live(lake: DataFrame, live: DataFrame) -> DataFrame:
    """Merge both sources' counted payments. A live row replaces lake rows with the same ``txn_id``.

    The lake is much larger, so only its rows within the live ID range are shuffled.
    """
    min_live_id, max_live_id = live.agg(F.min("txn_id"), F.max("txn_id")).first()
    in_live_range = (
        F.lit(False)
        if min_live_id is None
        else F.col("txn_id").between(min_live_id, max_live_id)
    )
    columns = ["txn_id", "merchant_id", "txn_date"]
    overlap = aggregate_measures(
        filter_counted(lake).where(in_live_range), columns, VOLUME_AND_COUNT_MEASURES
    )
    non_overlap = filter_counted(lake).where(~in_live_range).select(overlap.columns)
    from_lake = non_overlap.unionByName(overlap.join(live, "txn_id", "left_anti"))
    from_live = filter_counted_live(live).select(overlap.columns)
    merged = from_lake.withColumnRenamed("n_payments", "n_lake").unionByName(
        from_live.withColumnRenamed("n_payments", "n_live"), allowMissingColumns=True
    )
    return merged.fillna(0, ["n_lake", "n_live"])
