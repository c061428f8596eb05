from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import at, make_dataframe, values
from tillwatch.functions import money, numbers, scaling, text, times
from tillwatch.functions.times import BucketRule


def test_bucket_rules(spark):
    cases = [
        ("2024-01-01 12:00:00", "2024-01-01 12:00", "2024-01-01 12:00"),
        ("2024-01-01 12:59:59", "2024-01-01 12:00", "2024-01-01 12:00"),
        ("2024-01-01 13:00:00", "2024-01-01 12:00", "2024-01-01 14:00"),
        ("2024-01-01 23:00:00", "2024-01-01 22:00", "2024-01-02 00:00"),
        # This hour falls in the DST gap of the session time zone.
        ("2024-03-10 02:30:00", "2024-03-10 02:00", "2024-03-10 02:00"),
    ]
    df = make_dataframe(
        spark, "txn_date TIMESTAMP_NTZ", [(None,), *[case[:1] for case in cases]]
    )
    for rule in BucketRule:
        df = df.withColumn(rule.name, rule.label())
    assert values(df) == [tuple(map(at, case)) for case in cases]


@pytest.mark.parametrize("clock", ["10:00:00", "10:20:00", "11:59:59"])
def test_get_open_bucket_start(clock):
    assert times.get_open_bucket_start(at(f"2023-10-12 {clock}")) == at(
        "2023-10-12 10:00"
    )


def test_epoch_seconds_ignore_daylight_saving(spark):
    timestamps = [
        at("1969-12-31 23:59:59"),
        at("2024-03-10 02:30"),
        at("2024-11-03 01:30"),
    ]
    df = make_dataframe(spark, "t TIMESTAMP_NTZ", zip(timestamps))
    expected = [
        (timestamp - at("1970-01-01")).total_seconds() for timestamp in timestamps
    ]
    assert values(df.select(times.epoch_seconds("t"))) == expected


def test_in_period_includes_start_and_excludes_end(spark):
    df = make_dataframe(
        spark,
        "txn_date TIMESTAMP_NTZ",
        zip(["2024-01-01", "2024-01-02", "2024-01-03", None]),
    )
    filtered_df = df.where(times.in_period(at("2024-01-02"), at("2024-01-03")))
    assert values(filtered_df) == [at("2024-01-02")]


def test_calendar_fields_at_year_boundary(spark):
    df = make_dataframe(spark, "txn_date TIMESTAMP_NTZ", [("2021-01-03 22:00",)])
    assert df.withColumns(times.calendar_fields()).drop(
        "txn_date"
    ).first().asDict() == {
        "hour": 22,
        "dayofweek": 6,
        "quarter": 1,
        "month": 1,
        "year": 2021,
        "dayofyear": 3,
        "dayofmonth": 3,
        "weekofyear": 53,
    }


def test_approved_sale_or_refund_filter_requires_exact_match(spark):
    matching_rows = [("aprobada", "devolucion"), ("aprobada", "venta")]
    excluded_rows = [
        ("aprobada ", "venta"),
        ("APROBADA", "venta"),
        ("aprobada", "devolución"),
        (None, None),
    ]
    df = make_dataframe(
        spark, "status STRING, txn_type STRING", matching_rows + excluded_rows
    )
    assert values(df.where(money.is_approved_sale_or_refund())) == matching_rows


def test_null_amounts_and_tips_are_treated_as_zero(spark):
    amounts = [(10, 1), (-5, None), (None, 3), (None, None)]
    df = make_dataframe(spark, "amount DECIMAL(18,2), tip DECIMAL(18,2)", amounts)
    assert values(df.select(money.amount_with_tip())) == [-5, 0, 3, 11]


def test_money_sum_is_exact_for_max_amounts(spark):
    max_amount = Decimal("9999999999999999.99")
    df = make_dataframe(
        spark, "k INT, tpv DECIMAL(18,2)", [(1, max_amount)] * 20 + [(2, None)]
    )
    assert values(df.groupBy("k").agg(money.money_sum("tpv"))) == [
        (1, 20 * max_amount),
        (2, 0),
    ]


def test_sample_std_is_null_for_single_value_and_zero_for_constant_values(spark):
    df = make_dataframe(
        spark,
        "k INT, v DOUBLE",
        [(1, 0.1), *[(2, 0.1)] * 21, (3, 10.0), (3, 20.0), (3, 30.0)],
    )
    std_df = df.repartition(4).groupBy("k").agg(numbers.sample_std("v"))
    assert values(std_df) == [(1, None), (2, 0.0), (3, 10.0)]


def test_min_max_scaling_is_unclipped_invertible_and_handles_zero_range(spark):
    cases = [
        (0.0, 10.0, 30.0),
        (5.0, 5.0, 5.0),
        (7.0, 5.0, 5.0),
        (20.0, 10.0, 30.0),
        (40.0, 10.0, 30.0),
    ]
    df = make_dataframe(spark, "tpv DOUBLE, tpv_min DOUBLE, tpv_max DOUBLE", cases)
    result_df = df.withColumn("s", scaling.min_max_scale("tpv")).select(
        scaling.inverse_scale("s"), "s"
    )
    assert values(result_df) == [(0, -0.5), (5, 0), (7, 2), (20, 0.5), (40, 1.5)]


def test_removes_all_unicode_whitespace_from_model_names(spark):
    names = [
        " model_a ",
        "model_\ta\n",
        "model_\xa0a",
        "\u2009model\u3000_a\x85",
        " ",
        None,
    ]
    cleaned_df = make_dataframe(spark, "name STRING", zip(names)).select(
        text.remove_whitespace("name")
    )
    assert values(cleaned_df) == [None, "", *["model_a"] * 4]


def test_percent_decoding_preserves_plus_signs(spark):
    decoded = text.percent_decode(F.lit("a%20+%25%C3%B1"))
    assert values(spark.range(1).select(decoded)) == ["a +%ñ"]
