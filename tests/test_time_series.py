"""Tests comparing iterative per-post fits with naive reference implementations."""

from collections import defaultdict
from datetime import date, timedelta
from fractions import Fraction

import pytest

from slotcast.operators.time_series import segment_by_level
from slotcast.plans.shared_sql import TYPED_DAYS_CTE, TYPED_SLOTS_CTE
from slotcast.sources.schemas import DAY_TEMPLATE
from slotcast.sources.storage import create_local_dataframe
from tests.support import assert_same_rows


def compute_segment_cost(days: list[tuple]) -> Fraction:
    amounts = [amount for _, amount in days]
    count, total = len(amounts), sum(amounts)
    return Fraction(sum((count * amount - total) ** 2 for amount in amounts), count**2)


def segment_by_brute_force(days: list[tuple]) -> list[tuple]:
    best_cost, split_index = min(
        (
            (compute_segment_cost(days[:i]) + compute_segment_cost(days[i:]), i)
            for i in range(20, len(days) - 19)
        ),
        default=(0, None),
    )
    if split_index and best_cost < Fraction(7, 10) * compute_segment_cost(days):
        return segment_by_brute_force(days[:split_index]) + segment_by_brute_force(
            days[split_index:]
        )
    return [
        (
            days[0][0],
            days[-1][0],
            len(days),
            sum(amount for _, amount in days) / len(days),
        )
    ]


@pytest.mark.job("level_shift_segments")
def test_segments_match_an_exhaustive_search(db):
    post_series = db.sql(
        f"""WITH {TYPED_DAYS_CTE} SELECT post_id, list((work_date, amount) ORDER BY work_date)
            FROM typed_days WHERE day_type = 'WN' GROUP BY ALL"""
    ).fetchall()
    expected = [
        (post_id, *segment)
        for post_id, days in post_series
        for segment in segment_by_brute_force(days)
    ]
    assert len(expected) > len(post_series)
    assert_same_rows(db.table("result").fetchall(), expected)


def test_segmentation_handles_ties_and_boundary_cases(spark):
    series = {
        "tie": [0] * 20 + [5] + [10] * 20,
        "too short": [0] * 20 + [100] * 19,
        "constant": [10**15] * 60,
        "on the limit": [
            -10,
            10,
            -10,
            10,
            -3,
            3,
            -1,
            1,
            *[0] * 12,
            -4,
            16,
            -4,
            16,
            3,
            9,
            5,
            7,
            *[6] * 12,
        ],
        "huge": [10**17] * 25 + [10**17 + 1] * 30,
    }
    start_date = date(2020, 1, 1)
    rows = [
        (start_date + timedelta(i), post_id, x)
        for post_id, amounts in series.items()
        for i, x in enumerate(amounts)
    ]
    segments = (
        segment_by_level(create_local_dataframe(spark, rows, DAY_TEMPLATE))
        .orderBy("post_id", "start_date")
        .collect()
    )
    expected = [("constant", 60), ("huge", 25), ("huge", 30), ("on the limit", 40)]
    expected += [("tie", 20), ("tie", 21), ("too short", 39)]
    assert [(row.post_id, row.days) for row in segments] == expected


@pytest.mark.job("seasonal_factor_fit")
def test_seasonal_factors_match_iterative_proportional_fitting(db):
    cells = db.sql(
        f"""WITH {TYPED_SLOTS_CTE} SELECT post_id, month_start, day_type, periods, count(*), sum(greatest(amount, 0))
            FROM typed_slots GROUP BY ALL"""
    ).fetchall()
    fitted = [1.0] * len(cells)
    for column_index in [1, 2, 3] * 10:
        group_keys = [(cell[0], cell[column_index]) for cell in cells]
        actual_totals, fitted_totals = defaultdict(float), defaultdict(float)
        for key, (*_, day_count, amount), value in zip(group_keys, cells, fitted):
            actual_totals[key] += amount
            fitted_totals[key] += day_count * value
        factors = {
            key: actual_totals[key] / divisor if divisor else 0.0
            for key, divisor in fitted_totals.items()
        }
        fitted = [value * factors[key] for key, value in zip(group_keys, fitted)]
    assert_same_rows(
        db.table("result").fetchall(),
        [(*cell, value) for cell, value in zip(cells, fitted)],
    )
