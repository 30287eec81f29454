import math
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import coalesce, col, concat, lit, when

from spreadscan.functions import decimals, json, prices, time
from tests.support import at, frame


def evaluate_expression(spark, data_type, cases, expression):
    """Evaluate ``expression`` on each input in ``cases`` and return a dict of input to result."""
    results = (
        frame(spark, f"value {data_type}", [(value,) for value in cases])
        .select(expression)
        .toArrow()
    )
    return dict(zip(cases, results[0].to_pylist(), strict=True))


def test_period_start_rounds_down_before_and_after_epoch(spark):
    cases = {
        at(59.999999): at(0),
        at(60): at(60),
        datetime(1969, 12, 31, 23, 59, 59, 1, UTC): datetime(
            1969, 12, 31, 23, 59, tzinfo=UTC
        ),
    }
    assert (
        evaluate_expression(
            spark, "timestamp", cases, time.period_start(col("value"), time.MINUTE)
        )
        == cases
    )


def test_dates_ignore_session_time_zone(spark):
    utc_cases = {at(-0.5): date(2026, 2, 1), at(0): date(2026, 2, 2)}
    seoul_cases = {at(15 * 3600 - 1): date(2026, 2, 2), at(15 * 3600): date(2026, 2, 3)}
    assert (
        evaluate_expression(spark, "timestamp", utc_cases, time.utc_date(col("value")))
        == utc_cases
    )
    assert (
        evaluate_expression(
            spark, "timestamp", seoul_cases, time.local_date(col("value"), "Asia/Seoul")
        )
        == seoul_cases
    )


def test_format_instant_uses_utc_during_session_time_zone_dst_gap(spark):
    cases = {
        datetime(2026, 3, 8, 2, 30, 0, 999_999, UTC): "2026-03-08T02:30:00Z",
        None: None,
    }
    assert (
        evaluate_expression(
            spark, "timestamp", cases, time.format_instant(col("value"))
        )
        == cases
    )


def test_parse_instant_requires_utc_offset_and_valid_date(spark):
    cases = {
        "2026-02-02T00:00:01Z": at(1),
        "2026-02-02T09:00:01.5+09:00": at(1.5),
        "2026-02-02T09:00:01+0900": at(1),
        "2026-02-01T19:01-05": at(60),
        **dict.fromkeys(
            [
                "2026-02-02T00:00:01",
                "2026-02-30T00:00:00Z",
                "2026-02-02T24:00:00Z",
                "2026-02-02",
                "now",
            ]
        ),
    }
    assert (
        evaluate_expression(spark, "string", cases, time.parse_instant(col("value")))
        == cases
    )


def test_parse_number_accepts_only_finite_decimal_numbers(spark):
    cases = {"1": 1.0, "-.5": -0.5, "+2.": 2.0, "1.5E3": 1500.0}
    cases |= dict.fromkeys(
        ["", "nan", "Infinity", "1e999", "1f", "0x1p3", "1,204.5", "1.2.3", "1\n", "１"]
    )
    assert (
        evaluate_expression(spark, "string", cases, prices.parse_number(col("value")))
        == cases
    )


def test_parse_json_object_requires_exactly_one_object(spark):
    # The malformed inputs are synthetic.
    cases = {
        '{"a":"x"}': "x",
        ' {\n"b":[{"a":1}], "a":"\\u00e9"}\n': "é",
        '{"a":"x","a":"y"}': "y",
        '{"A":"x"}': "absent",
    }
    cases |= dict.fromkeys(
        [
            '{"a":"x"} z',
            '{"a":"x"}{}',
            '{"a":"x"},{}',
            '{"a":"x"}]',
            "{'a':'x'}",
            '{"a":NaN}',
            '{"a":01}',
            '{"a":"x",}',
        ]
    )
    cases |= dict.fromkeys(
        ['{"a":"\t"}', '[{"a":"x"}]', '{"a":"x"', "null", "5", '"x"', "", None]
    )
    cases['{"a":"x"},{"spreadscan_end_of_text":true}] junk'] = None
    parsed_df = frame(spark, "value string", [(text,) for text in cases]).withColumn(
        "parsed", json.parse_json_object(col("value"), "a string")
    )
    result = parsed_df.select(
        col("value"),
        when(col("parsed").isNotNull(), coalesce("parsed.a", lit("absent"))),
    )
    assert dict(result.collect()) == cases


def test_get_string_field_returns_null_for_other_json_types(spark):
    cases = {
        '"7"': "7",
        '"true"': "true",
        '"{}"': "{}",
        '""': "",
        '"BTC"': "BTC",
        '"\\"q"': '"q',
    }
    cases |= dict.fromkeys(
        ["7", "-1.5", "1e999", "true", "false", "null", "{}", '["x"]']
    )
    json_text = concat(lit('{"a":'), col("value"), lit("}"))
    parsed_df = frame(spark, "value string", [(value,) for value in cases]).withColumn(
        "parsed", json.parse_json_object(json_text, "a string")
    )
    assert (
        dict(
            parsed_df.select(
                col("value"), json.get_string_field(json_text, col("parsed"), "a")
            ).collect()
        )
        == cases
    )


def test_divide_rounded_rounds_half_away_from_zero_without_double_rounding(spark):
    pairs = [
        (5, 2),
        (-5, 2),
        (7, 3),
        (-1, 3),
        (0, 9),
        (4_999_999_999_999, 10**13),
        (10**34 + 685 * 10**6, 137 * 10**7),
    ]
    df = frame(
        spark,
        "n decimal(38,0), d decimal(38,0)",
        [tuple(map(Decimal, pair)) for pair in [*pairs, (1, 0), (1, -1)]],
    )
    expected = [
        int(math.copysign(1, n)) * math.floor(Fraction(abs(n), d) + Fraction(1, 2))
        for n, d in pairs
    ]
    assert [
        row[0] for row in df.select(decimals.divide_rounded(df.n, df.d)).collect()
    ] == [*expected, None, None]


@pytest.mark.parametrize(
    "precision, scale, limit",
    [(8, 4, 9999.99995), (15, 6, 999999999.9999995), (20, 2, 1e18)],
)
def test_fits_decimal_matches_try_cast(spark, precision, scale, limit):
    values = [
        limit,
        -limit,
        math.nextafter(limit, 0),
        math.nextafter(limit, math.inf),
        0.0,
        math.inf,
        math.nan,
    ]
    is_castable = col("value").try_cast(f"decimal({precision},{scale})").isNotNull()
    assert all(
        evaluate_expression(
            spark,
            "double",
            values,
            decimals.fits_decimal(col("value"), precision, scale) == is_castable,
        ).values()
    )
