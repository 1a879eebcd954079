"""Test column expressions against hand-calculated values, with ANSI mode on and off."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from slotcast.functions import amounts, codes, dates, metrics
from slotcast.sources.storage import create_local_dataframe


@pytest.fixture(scope="module", params=["true", "false"], ids=["ansi", "lenient"])
def session(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return session


def evaluate_expression(session, expression, schema: str, values) -> list:
    return [
        row[0]
        for row in create_local_dataframe(
            session, [(value,) for value in values], schema
        )
        .select(expression)
        .collect()
    ]


def test_predictions_are_truncated_and_clipped_at_zero(session):
    cases = {
        -3.7: 0,
        -0.9: 0,
        0.9: 0,
        2.9: 2,
        7.0: 7,
        -1e300: 0,
        2.0**63 - 1024: 2**63 - 1024,
    }
    cases |= dict.fromkeys([None, math.nan, math.inf, -math.inf, 2.0**63])
    assert evaluate_expression(
        session, amounts.whole_amount(F.col("x")), "x double", cases
    ) == list(cases.values())


def test_truncation_rounds_toward_zero(session):
    assert evaluate_expression(
        session, amounts.truncate(F.col("x")), "x double", [-2.9, 2.9, 1e300]
    ) == [-2, 2, 1e300]
    assert evaluate_expression(
        session, amounts.integer_divide("x", F.lit(3)), "x long", [-8, 23, 2**63 - 1]
    ) == [-2, 7, (2**63 - 1) // 3]


def test_day_types_are_matched_exactly(session):
    values = ["WN", "SN", "NH", "SS", "WS", "XX", "wn", "WN ", None]
    assert (
        evaluate_expression(session, codes.day_type_code(), "day_type string", values)
        == [0, 1, 2, 3, 4] + [None] * 4
    )


def test_parses_biz_type_numbers(session):
    cases = {"A13": 13, "a02": 2, "\N{ROCKET}7": 7, "A999999999": 999_999_999}
    cases |= dict.fromkeys(
        [
            "A",
            "",
            " A2",
            "A 2",
            "A2 ",
            "A2\n",
            "A+2",
            "A-2",
            "A2.0",
            "A1234567890",
            None,
        ]
    )
    assert evaluate_expression(
        session, codes.biz_type_number(), "biz_type string", cases
    ) == list(cases.values())


def test_slash_dates_are_parsed_strictly(session):
    cases = {
        "2019/8/3": date(2019, 8, 3),
        "2020/02/29": date(2020, 2, 29),
        "1582/10/10": date(1582, 10, 10),
    }
    cases |= dict.fromkeys(
        ["2019/2/29", "2019-8-3", "19/8/3", "2019/8", "2019/8/3 ", "2019/0/1", "", None]
    )
    assert evaluate_expression(
        session, dates.parse_slash_date(F.col("x")), "x string", cases
    ) == list(cases.values())


def test_dates_and_month_keys_are_unpadded(session):
    values = [date(2019, 8, 3)]
    assert evaluate_expression(
        session, dates.format_slash_date("x"), "x date", values
    ) == ["2019/8/3"]
    assert evaluate_expression(
        session, dates.format_month_key("x"), "x date", values
    ) == ["2019-8-1"]
    assert evaluate_expression(
        session, dates.parse_month_key(dates.format_month_key("x")), "x date", values
    ) == [date(2019, 8, 1)]


def test_shift_month_crosses_year_boundaries():
    assert dates.shift_month(date(2020, 12, 31), 1) == date(2021, 1, 1)
    assert dates.shift_month(date(2020, 1, 15), -13) == date(2018, 12, 1)


def test_computes_error_metrics(session):
    predictions_df = create_local_dataframe(
        session, [(0, 1.0), (9, 7.0), (99, 109.0)], "y long, p double"
    )
    assert tuple(
        predictions_df.agg(*metrics.error_scores("y", "p", rounded=True)).first()
    ) == (35, 43.3333)


def test_smoothed_mape_skips_rows_with_zero_denominator(session):
    predictions_df = create_local_dataframe(session, [(-1, 2.0)], "y long, p double")
    assert tuple(predictions_df.agg(*metrics.error_scores("y", "p")).first()) == (
        9,
        None,
    )


def test_scores_are_rounded_half_to_even(session):
    assert evaluate_expression(
        session, metrics.round_score(F.col("x")), "x double", [0.03125, 0.09375]
    ) == [0.0312, 0.0938]
