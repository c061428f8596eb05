"""Tests for the physical plan properties that jobs need to scale on a cluster."""

import re

import pytest

from tests.compare import get_executed_plan, run_sql
from tillwatch.catalog import REPORTS
from tillwatch.plans import baselines, features, refresh


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_reports_avoid_cross_joins_forced_broadcasts_and_unaggregated_single_partitions(
    spark, odd_dir, no_broadcast, report
):
    plan = get_executed_plan(report(spark, odd_dir))
    assert not re.search("CartesianProduct|Broadcast|BatchEvalPython", plan)
    single_partition_inputs = re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    assert all("partial_" in node for node in single_partition_inputs)


def test_client_anomalies_push_down_filters_prune_columns_and_shuffle_twice(
    spark, odd_dir, configure
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = get_executed_plan(baselines.detect_client_anomalies(spark, odd_dir))
    [scan] = re.findall("FileScan.*lake_payments.*", plan)
    assert (
        "EqualTo(status,aprobada)" in scan
        and "In(txn_type" in scan
        and "txn_id" not in scan
    )
    assert plan.count("Exchange hashpartitioning") == 2


def test_training_features_shuffle_the_series_once(spark, odd_dir):
    assert (
        get_executed_plan(features.training_features(spark, odd_dir)).count("Exchange")
        == 1
    )
