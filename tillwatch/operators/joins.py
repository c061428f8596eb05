"""Join skewed fact tables to dimension tables of any size."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Aggregate functions by column name. Each must be able to merge partial results, like sum and max.
Measures = Mapping[str, Callable[[str], Column]]

N_SALT_BUCKETS = 16


def estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    *keys: str,
    how: str = "inner",
    wide: bool = False,
) -> DataFrame:
    """Inner- or left-join a dimension to fact rows that cannot be pre-aggregated.

    A small dimension is broadcast. Otherwise the join key is salted to spread each key over several
    tasks. Salting also works in streaming; in batch, Spark's skew join handling splits partitions
    further. A ``wide`` dimension, such as a table of neural networks, is replicated only for the
    salt values that occur in ``facts``.
    """
    if is_broadcastable(dimension):
        return facts.join(F.broadcast(dimension), list(keys), how)
    salted_facts = facts.withColumn(
        "_salt", F.pmod(F.hash(*facts.columns), F.lit(N_SALT_BUCKETS))
    )
    if wide:
        salted_dimension = dimension.join(
            salted_facts.select(*keys, "_salt").distinct(), list(keys)
        )
    else:
        salted_dimension = dimension.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(N_SALT_BUCKETS - 1)))
        )
    return salted_facts.join(salted_dimension, [*keys, "_salt"], how).drop("_salt")


def aggregate_measures(
    df: DataFrame, grain: Sequence[str], measures: Measures
) -> DataFrame:
    """Group by the ``grain`` columns and aggregate ``measures``."""
    return df.groupBy(*grain).agg(
        *[agg_func(name).alias(name) for name, agg_func in measures.items()]
    )


def join_and_aggregate(
    facts: DataFrame,
    dimensions: Mapping[str, DataFrame],
    grain: Sequence[str],
    measures: Measures,
) -> DataFrame:
    """Join ``dimensions``, a mapping of join key to table, in order and aggregate by ``grain``.

    A small dimension is broadcast. Before joining a large one, the facts are pre-aggregated by join
    key, so even a hot key with a third of all rows shuffles only one row per value of ``grain``.
    """
    for key, dimension in dimensions.items():
        if is_broadcastable(dimension):
            facts = facts.join(F.broadcast(dimension), key)
        else:
            group_columns = [
                column for column in facts.columns if column == key or column in grain
            ]
            facts = aggregate_measures(facts, group_columns, measures).join(
                dimension, key
            )
    return aggregate_measures(facts, grain, measures)
