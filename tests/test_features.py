from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import at, make_dataframe, make_series_rows, values
from tillwatch.functions.scaling import MODEL_INPUTS
from tillwatch.functions.times import timestamp_ntz_literal
from tillwatch.operators import changes, features, series, volumes
from tillwatch.sources.tables import SCHEMAS

SCHEMA = SCHEMAS["client_series"]


@pytest.fixture
def counting(spark):
    """Return a series of 1 to 16 with widening time gaps, in reverse order, plus a second series."""
    rows = [
        ("a", at("2023-01-01") + timedelta(hours=2 * n * n), n)
        for n in range(16, 0, -1)
    ]
    return make_dataframe(
        spark, SCHEMA, rows + make_series_rows("b", [100] * 14, "2023-01-02")
    )


def test_lags_are_row_based_and_drop_first_fourteen_rows(counting):
    lagged_df = features.with_lags(counting, "client")
    assert values(lagged_df, "client", "tpv", *MODEL_INPUTS) == [
        ("a", 15, 1, 8, 14),
        ("a", 16, 2, 9, 15),
    ]


def test_serving_lags_are_reversed_and_zero_padded(counting):
    lagged_df = features.with_serving_lags(counting, "client").where(
        F.col("tpv").isin(1, 9, 15, 16)
    )
    expected = [(1, 0, 0, 0), (9, 8, 1, 0), (15, 14, 7, 1), (16, 15, 8, 2)]
    assert values(lagged_df, "tpv", *MODEL_INPUTS) == expected


def test_split_bucket_is_in_train_set_and_scaler_ignores_test_rows(spark):
    df = make_dataframe(
        spark,
        SCHEMA,
        make_series_rows("a", [*[0] * 14, 10, 30, 1000], "2023-02-27 18:00"),
    )
    examples_df = features.build_scaled_examples(
        features.with_train_test_split(features.with_lags(df, "client")), "client"
    )
    assert values(examples_df, "txn_date", "is_train", "label") == [
        (at("2023-02-28 22:00"), True, 0.0),
        (at("2023-03-01 00:00"), True, 1.0),
        (at("2023-03-01 02:00"), False, 49.5),
    ]


def test_quartiles_are_interpolated(spark):
    df = make_dataframe(spark, SCHEMA, make_series_rows("a", [4, 1, 3, 2]))
    stats_df = features.describe_series(df, "client", ["tpv"])
    expected = [(1, 1.75, 2.5, 3.25, 4)]
    assert values(stats_df, "min_value", "q25", "q50", "q75", "max_value") == expected


def test_gaps_are_zero_filled_and_existing_zeros_are_not_flagged(spark):
    df = make_dataframe(
        spark, SCHEMA, [("a", "2024-03-10 00:00", 0), ("a", "2024-03-10 06:00", 5)]
    )
    filled_df = series.with_gaps_filled(df, "client").select(
        F.hour("txn_date"), "tpv", "is_gap"
    )
    assert values(filled_df) == [
        (0, 0, False),
        (2, 0, True),
        (4, 0, True),
        (6, 5, False),
    ]


def test_empty_series_gets_one_placeholder_row(spark):
    df = make_dataframe(spark, SCHEMA, [("a", "2024-01-01", 0)])
    clients_df = make_dataframe(spark, "client STRING", zip("ab"))
    result_df = series.with_placeholders(
        df, clients_df, timestamp_ntz_literal(at("2024-01-01 11:00:29"))
    )
    assert values(result_df) == [
        ("a", at("2024-01-01"), 0, False),
        ("b", at("2024-01-01 11:00:29"), 0, True),
    ]


def test_detects_overnight_outage_and_ignores_regular_closed_hours(spark):
    daytime_rows = [
        row
        for row in make_series_rows("a", [10] * 12 * 70, "2024-01-01")
        if 8 <= row[1].hour < 20
    ]
    rows = [
        row
        for row in daytime_rows
        if not at("2024-01-24 16:00") <= row[1] <= at("2024-01-25 08:00")
    ]
    outages_df = changes.detect_outages(make_dataframe(spark, SCHEMA, rows), "client")
    assert values(outages_df) == [
        ("a", at("2024-01-24 16:00"), at("2024-01-25 08:00"), 3, 30)
    ]


def test_detects_level_shift_in_step_series_but_not_in_constant_series(spark):
    rows = [
        *make_series_rows("step", [1] * 240 + [3] * 180),
        *make_series_rows("flat", [0.1] * 420),
    ]
    shifts_df = changes.detect_level_shifts(
        make_dataframe(spark, SCHEMA, rows), "client"
    )
    assert values(shifts_df) == [
        ("flat", None, None, None, None, "no_shift"),
        ("step", at("2023-02-21").date(), 12, 36, pytest.approx(1), None),
    ]


def test_month_ranges_cover_the_period_exactly(spark):
    ranges_df = volumes.build_month_ranges(spark, at("2023-11-15"), at("2024-02-01"))
    boundaries = [
        at(day) for day in ("2023-11-15", "2023-12-01", "2024-01-01", "2024-02-01")
    ]
    assert values(ranges_df, "range_start", "range_end") == list(
        zip(boundaries, boundaries[1:])
    )
