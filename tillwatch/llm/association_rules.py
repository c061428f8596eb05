"""Exact mining of minimal association rules that predict a label, for baskets of any size.

A basket of n items has 2 ** n subsets, and Spark's FP-growth cannot limit itemset length. It
therefore runs only on small baskets, which gives exact counts for every itemset that occurs in no
large basket. The remaining itemsets are mined level by level and counted over all baskets.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.expressions import indices
from tillwatch.llm.steps import MaterializeFn

# Sentinel item that represents a positive label in FP-growth.
POSITIVE_ITEM = -1

# Maximum basket size passed to FP-growth. Affects performance only, not results.
MAX_SMALL_BASKET_ITEMS = 10

COUNT_COLUMNS = ["n_baskets", "n_positive"]


@dataclass(frozen=True)
class PruningSettings:
    """Limits rules to ``max_items`` items and requires ``min_count`` matching positive baskets."""

    min_count: float
    min_confidence: float
    max_items: int

    def is_frequent(self) -> Column:
        return F.col("n_positive") >= self.min_count

    def is_confident(self) -> Column:
        return confidence() >= self.min_confidence


def confidence() -> Column:
    return F.col("n_positive") / F.col("n_baskets")


def counts() -> list[Column]:
    """Return the aggregations that compute ``COUNT_COLUMNS`` for a group of baskets."""
    return [
        F.count("*").alias("n_baskets"),
        F.count_if("is_positive").alias("n_positive"),
    ]


def mine_minimal_rules(
    baskets: DataFrame, settings: PruningSettings, materialize: MaterializeFn
) -> DataFrame:
    """Return ``items`` and ``COUNT_COLUMNS`` for confident itemsets with no confident proper subset.

    ``baskets`` must be materialized, with columns ``is_positive`` and ``items`` (non-negative
    integers in ascending order).
    """
    is_large = F.size("items") > MAX_SMALL_BASKET_ITEMS
    itemsets = materialize(_mine_fp_growth(baskets.where(~is_large), settings))
    if not baskets.where(is_large).isEmpty():
        levelwise_itemsets = _mine_levelwise(
            baskets.withColumn("is_large", is_large), settings, materialize
        )
        itemsets = materialize(
            itemsets.join(levelwise_itemsets, "items", "left_anti").unionByName(
                levelwise_itemsets
            )
        )

    rules = itemsets.where(settings.is_confident())
    masks = indices(F.pow(2, F.size("items")).cast("int") - 1)
    subset = F.filter("items", lambda _, index: F.getbit(F.col("mask"), index) == 1)
    subsets = rules.withColumn("mask", F.explode(masks)).select(
        "items", subset.alias("part")
    )
    redundant_rules = subsets.join(
        rules.select(F.col("items").alias("part")), "part", "left_semi"
    )
    return rules.join(redundant_rules, "items", "left_anti")


def _mine_fp_growth(baskets: DataFrame, settings: PruningSettings) -> DataFrame:
    """Return the frequent itemsets in ``baskets``, counted over these baskets only."""
    n_baskets = baskets.count()
    if n_baskets < settings.min_count:
        return baskets.limit(0).groupBy("items").agg(*counts())
    label = F.array_repeat(F.lit(POSITIVE_ITEM), F.col("is_positive").cast("int"))
    fp_growth = FPGrowth(
        minSupport=(settings.min_count - 1e-6) / n_baskets, itemsCol="items"
    )
    itemsets = fp_growth.fit(
        baskets.select(F.concat("items", label).alias("items"))
    ).freqItemsets
    positive_freq = F.when(F.array_contains("items", POSITIVE_ITEM), F.col("freq"))
    return (
        itemsets.groupBy(
            F.sort_array(F.array_remove("items", POSITIVE_ITEM)).alias("items")
        )
        .agg(F.max("freq").alias("n_baskets"), F.max(positive_freq).alias("n_positive"))
        .where(settings.is_frequent() & F.size("items").between(1, settings.max_items))
    )


def _mine_levelwise(
    baskets: DataFrame, settings: PruningSettings, materialize: MaterializeFn
) -> DataFrame:
    """Return the frequent itemsets found in any large basket, without extending confident ones."""
    distinct_baskets = materialize(
        baskets.groupBy(F.col("items").alias("rest"), "is_large").agg(*counts())
    )
    prefixes = distinct_baskets.withColumn("items", F.slice("rest", 1, 0))
    levels = []
    sums = [F.sum(name).alias(name) for name in COUNT_COLUMNS]
    for _ in range(settings.max_items):
        extended_columns = {
            "items": F.array_append("items", F.col("item")),
            "rest": F.slice("rest", F.col("place") + 2, F.size("rest")),
        }
        exploded = prefixes.select("*", F.posexplode("rest").alias("place", "item"))
        candidates = exploded.withColumns(extended_columns).drop("place", "item")
        candidate_counts = candidates.groupBy("items").agg(
            *sums, F.bool_or("is_large").alias("in_large")
        )
        levels.append(
            materialize(
                candidate_counts.where(F.col("in_large") & settings.is_frequent())
            )
        )
        prefixes = candidates.join(
            levels[-1].where(~settings.is_confident()), "items", "left_semi"
        )
    return reduce(DataFrame.unionByName, levels).select("items", *COUNT_COLUMNS)
