"""Operators return correct results and keep partitions balanced when keys are skewed."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.builders import make_dataframe, values
from tests.compare import get_executed_plan
from tillwatch.operators import joins, ordering, partitioning

N_ROWS = 6000


@pytest.fixture
def facts(spark):
    """Skewed fact table: key 0 holds half of the rows, and some keys are null."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 7 > 0, F.col("id") % 50)
    return spark.range(N_ROWS).select(
        "id", key.alias("key"), (F.col("id") % 11 - 3).alias("v")
    )


@pytest.fixture
def owners(spark):
    rows = [(key, f"owner {key % 3}") for key in range(40)]
    return make_dataframe(
        spark, "key BIGINT, owner STRING", [*rows, (0, "second owner")]
    )


def get_largest_partition_share(df) -> float:
    sizes = values(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_dimension_broadcasts_below_threshold_and_salts_above(
    facts, owners, configure, how
):
    expected = values(facts.join(owners, "key", how))
    assert "BroadcastHashJoin" in get_executed_plan(
        joins.join_dimension(facts, owners, "key", how=how)
    )
    assert values(joins.join_dimension(facts, owners, "key", how=how)) == expected

    configure("spark.sql.autoBroadcastJoinThreshold", 10)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 16)
    salted_df = joins.join_dimension(facts, owners, "key", how=how)
    assert "Broadcast" not in get_executed_plan(salted_df)
    assert values(salted_df) == expected
    assert (
        values(joins.join_dimension(facts, owners, "key", how=how, wide=True))
        == expected
    )
    assert (
        get_largest_partition_share(salted_df)
        < 0.25
        < 0.5
        <= get_largest_partition_share(facts.join(owners, "key", how))
    )


def test_join_and_aggregate_matches_with_and_without_pre_aggregation(
    facts, owners, configure
):
    measures = {"v": F.sum, "id": F.max}
    expected = values(
        facts.join(owners, "key").groupBy("owner").agg(F.sum("v"), F.max("id"))
    )
    for threshold in ("10m", -1):
        configure("spark.sql.autoBroadcastJoinThreshold", threshold)
        assert (
            values(
                joins.join_and_aggregate(facts, {"key": owners}, ["owner"], measures)
            )
            == expected
        )


def test_global_row_number_is_contiguous_across_range_partitions(facts, no_broadcast):
    ranked_df = ordering.with_global_row_number(facts, F.desc("v"), "id")
    sorted_ids = sorted(range(N_ROWS), key=lambda n: (-(n % 11), n))
    assert values(ranked_df, "position", "id") == list(enumerate(sorted_ids, start=1))
    assert "SinglePartition" not in get_executed_plan(ranked_df)


@pytest.mark.parametrize("most_rows", [N_ROWS, 10**9])
def test_running_total_carries_across_range_partitions(facts, no_broadcast, most_rows):
    non_null_df = facts.dropna()
    rows = values(non_null_df, "key", "id", "v")
    expected = [
        total
        for key in sorted({row[0] for row in rows})
        for total in accumulate(v for k, _, v in rows if k == key)
    ]
    totals_df = ordering.with_running_total(
        non_null_df, ["key"], ["id"], "v", "total", most_rows
    )
    assert [row[2] for row in values(totals_df, "key", "id", "total")] == expected


def test_repartition_by_keys_stays_balanced_after_join_on_same_key(
    spark, owners, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 2 * spark.sparkContext.defaultParallelism)
    joined_df = owners.join(spark.range(40).toDF("key"), "key")
    assert (
        get_largest_partition_share(partitioning.repartition_by_keys(joined_df, "key"))
        < 0.5
    )


def test_aqe_splits_partitions_still_skewed_after_salting(spark, owners, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 64)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    skewed_df = spark.range(40_000).withColumn("key", F.least("id", F.lit(1)))
    joined_df = joins.join_dimension(skewed_df, owners, "key")
    assert len(joined_df.collect()) == 40_001
    assert "skew=true" in get_executed_plan(joined_df)
