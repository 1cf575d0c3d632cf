"""Compare the scalar column functions with expected values from plain Python."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col

from kinscope.functions import cleaning, money, recency
from kinscope.rules import AS_OF
from tests.support import make_df


def evaluate(spark, column_fn, data_type, values):
    df = make_df(spark, f"place int, value {data_type}", enumerate(values))
    results = dict(df.select("place", column_fn(col("value"))).collect())
    return {value: results[index] for index, value in enumerate(values)}


@pytest.fixture(params=["true", "false"])
def any_sql_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def test_coerce_numeric_parses_only_finite_decimal_strings(spark, any_sql_mode):
    expected = {" 75.25 ": 75.25, "1.2e3": 1200, ".35": 0.35, "+4.": 4, "-1": -1}
    expected |= dict.fromkeys(
        ["", None, "NaN", "30d", "1f", "1,250.00", "1e999", "0x1p3", "1\n"]
    )
    assert evaluate(spark, cleaning.coerce_numeric, "string", expected) == expected


def test_coerce_numeric_preserves_finite_doubles(spark):
    expected = {1e-7: 1e-7, 0.1 + 0.2: 0.1 + 0.2, float("inf"): None, None: None}
    assert evaluate(spark, cleaning.coerce_numeric, "double", expected) == expected


def test_truncate_to_int_rounds_toward_zero_within_int32_range(spark, any_sql_mode):
    expected = {
        1.9: 1,
        -1.9: -1,
        2147483647.9: 2147483647,
        2147483648.0: 0,
        -1e300: 0,
        None: 0,
    }
    assert evaluate(spark, cleaning.truncate_to_int, "double", expected) == expected


@pytest.mark.parametrize(
    "kind, expected",
    [
        (
            "string",
            {"0": False, "00": True, "0 ": True, "sent": True, "": True, None: True},
        ),
        ("int", {0: False, 1: True, None: True}),
    ],
)
def test_codes_match_exactly_as_string_or_int(spark, kind, expected):
    assert (
        evaluate(spark, lambda code: cleaning.code_not_in(code, [0]), kind, expected)
        == expected
    )


def test_recode_values_does_not_chain_mappings(spark):
    expected = {1: 2, 2: 0, 3: 3, None: None}
    actual = evaluate(
        spark, lambda x: cleaning.recode_values(x, {1: 2, 2: 0}), "int", expected
    )
    assert actual == expected


def test_money_rounds_half_to_even(spark):
    expected = {
        cents / 100: round(cents / 100 * 10) / 10 for cents in range(-2_000, 2_000)
    }
    assert (
        evaluate(spark, lambda x: money.round_half_even(x, 1), "double", expected)
        == expected
    )


def test_days_since_floors_and_ignores_dst_transitions(spark):
    timestamps = ["2024-06-10 11:24:31", "2024-05-11 12:00:00", "2024-03-10 02:30:00"]
    timestamps += ["2024-01-10 11:24:30", "2024-01-10 11:24:31", "0001-01-01 00:00:00"]

    def compute_age_days(column):
        return recency.days_since(
            recency.coerce_timestamp(column), recency.timestamp_ntz_literal(AS_OF)
        )

    expected = {
        text: (AS_OF - datetime.fromisoformat(text)).days for text in timestamps
    }
    assert evaluate(spark, compute_age_days, "string", timestamps) == expected


def test_coerce_timestamp_preserves_fractional_seconds(spark):
    timestamp = datetime(2024, 6, 1, 1, 2, 3, 400)
    assert evaluate(spark, recency.coerce_timestamp, "timestamp_ntz", [timestamp]) == {
        timestamp: timestamp
    }


def test_recency_bucket_lower_bounds_are_inclusive(spark):
    expected = {
        -1: None,
        0: 0,
        29: 0,
        30: 1,
        89: 1,
        90: 2,
        179: 2,
        180: 3,
        364: 3,
        365: 4,
    }
    assert evaluate(spark, recency.recency_bucket, "bigint", expected) == expected


def test_timestamp_ntz_literal_rejects_timezone_aware_datetime(spark):
    with pytest.raises(ValueError, match="no zone"):
        recency.timestamp_ntz_literal(AS_OF.replace(tzinfo=UTC))
