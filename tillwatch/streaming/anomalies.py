"""Streaming refresh: each trigger rescores the changed groups and recomputes their anomaly flags."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.forecasting.serving import GroupModels, compute_bands_by_training_rules
from tillwatch.functions.times import BucketRule, timestamp_ntz_literal
from tillwatch.session import as_table, run_concurrently
from tillwatch.sources.stored import HashPartitionedTable, TransactionalTable
from tillwatch.sources.tables import InputTables
from tillwatch.streaming.buckets import start_bucket_stream


def keep_bands(
    tables: InputTables,
    payments: DataFrame,
    output: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Incrementally update the ``series``, ``bands`` and ``unscored`` tables using training rules.

    A late payment changes the lag features of later buckets and, through the spread of the
    predictions, every limit in its group. Each group is therefore rescored from its earliest
    changed bucket onward, and all its bands are replaced. A trigger reads and writes only the
    partitions of changed groups. On restart, groups whose model or scaler has changed since the
    last run are rescored first.
    """
    spark = tables.spark
    models = GroupModels.for_training_rules(tables)
    series_table, bands_table = (
        HashPartitionedTable(spark, f"{output}/{name}") for name in ("series", "bands")
    )
    unscored_table = TransactionalTable(spark, f"{output}/unscored")

    def rescore_groups(changed_groups: DataFrame) -> None:
        volumes = series_table.around(changed_groups).join(
            changed_groups, "series_id", "left_semi"
        )
        previous_bands, unscored_groups = None, models.unscored(volumes)
        if bands_table.exists():
            previous_bands = (
                bands_table.around(changed_groups)
                .join(changed_groups, "series_id")
                .where("txn_date < since")
            )
        if unscored_table.exists():
            groups_to_recheck = (
                unscored_table.read()
                .select("series_id")
                .union(changed_groups.select("series_id"))
            )
            scored_groups = models.assigned().join(
                groups_to_recheck, "series_id", "left_anti"
            )
            unscored_groups = unscored_groups.join(
                scored_groups, "series_id", "left_anti"
            )
        new_bands = compute_bands_by_training_rules(volumes, models, previous_bands)
        run_concurrently(
            spark,
            lambda: bands_table.replace_groups(changed_groups, new_bands),
            lambda: unscored_table.replace(unscored_groups),
        )

    def process_batch(changes: DataFrame, _: int) -> None:
        rescore_groups(
            changes.groupBy("series_id").agg(F.min("txn_date").alias("since"))
        )

    if bands_table.exists() and unscored_table.exists():
        outdated_groups = as_table(
            _find_groups_with_changed_model(
                bands_table.read(), unscored_table.read(), models
            )
        )
        rescore_groups(
            outdated_groups.withColumn("since", timestamp_ntz_literal(datetime.min))
        )
    return start_bucket_stream(
        payments, tables, BucketRule.FLOOR, series_table, output, every, process_batch
    )


def kept_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Read the forecasts, limits and flags that :func:`keep_bands` wrote to ``folder``."""
    return HashPartitionedTable(spark, f"{folder}/bands").read().drop("made_by")


def _find_groups_with_changed_model(
    bands: DataFrame, unscored_groups: DataFrame, models: GroupModels
) -> DataFrame:
    """Return the groups whose model was added, removed or changed since they were last scored."""
    too_short_groups = unscored_groups.where(F.col("reason") == "too_few_rows")
    expected = (
        models.assigned()
        .join(too_short_groups, "series_id", "left_anti")
        .select("series_id", "made_by")
    )
    actual = bands.select("series_id", "made_by").distinct()
    return (
        expected.subtract(actual)
        .union(actual.subtract(expected))
        .select("series_id")
        .distinct()
    )
