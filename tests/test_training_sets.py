"""Tests for train/validation splitting, feature scaling and encoding."""

from datetime import date

import pytest

from slotcast.operators.encoding import one_hot
from slotcast.operators.scaling import FeatureStats, Scaler, numeric_columns
from slotcast.operators.splitting import validation_rows, with_split
from slotcast.operators.totals import slot_totals
from slotcast.operators.trend import (
    LAGS,
    join_trend_and_drop_incomplete,
    monthly_levels_from_slots,
    build_trend_table,
)
from slotcast.plans.features import (
    UNSPLIT_BASELINE_TRAIN_SET_SQL,
    UNSPLIT_TREND_TRAIN_SET_SQL,
)
from slotcast.plans.shared_sql import SLOTS_CTE
from slotcast.sources.storage import create_local_dataframe
from slotcast.sources.tables import Tables
from tests.support import assert_no_rows, assert_same_query_results, assert_same_rows

SPLITTING_JOBS = [
    "stratified_split",
    "baseline_train_set",
    "trend_train_set",
    "fit_slot_regressor",
]


@pytest.mark.job("trend_train_set")
def test_trend_train_set_matches_reference_sql(db):
    assert_same_query_results(
        db, "SELECT * EXCLUDE (split) FROM result", UNSPLIT_TREND_TRAIN_SET_SQL
    )
    assert_no_rows(
        db, "FROM result WHERE (split = 'horizon') <> (work_date >= DATE '2020-12-01')"
    )


@pytest.mark.job("baseline_train_set")
def test_baseline_train_set_matches_reference_sql(db):
    assert_same_query_results(
        db, "SELECT * EXCLUDE (split) FROM result", UNSPLIT_BASELINE_TRAIN_SET_SQL
    )


@pytest.mark.parametrize(
    "name", [pytest.param(name, marks=pytest.mark.job(name)) for name in SPLITTING_JOBS]
)
def test_split_holds_out_20_percent_of_rows_per_post(db, name):
    assert_no_rows(
        db,
        """SELECT post_id FROM result WHERE split <> 'horizon' GROUP BY ALL
           HAVING count(*) FILTER (split = 'validation') <> round(count(*) / 5)""",
    )


@pytest.mark.job("stratified_split")
def test_split_preserves_totals_and_is_balanced_across_months_and_slots(db):
    totals_sql = (
        f"WITH {SLOTS_CTE} SELECT work_date, post_id, periods, amount FROM slots"
    )
    assert_same_query_results(db, "SELECT * EXCLUDE (split) FROM result", totals_sql)
    for group_expr in ["date_trunc('month', work_date)", "periods"]:
        assert_no_rows(
            db,
            f"""SELECT {group_expr} FROM result GROUP BY ALL
                HAVING count(*) >= 2000 AND avg((split = 'validation')::INT) NOT BETWEEN 0.15 AND 0.25""",
        )


def test_validation_months_vary_across_posts_with_one_row_per_month(spark):
    slots_df = spark.range(10_000).selectExpr(
        "add_months(DATE '2020-01-01', int(id % 5)) AS work_date",
        "string(id div 5) AS post_id",
        "1 AS periods",
    )
    validation_counts = (
        validation_rows(with_split(slots_df)).groupBy("work_date").count().collect()
    )
    assert [row["count"] for row in validation_counts] == pytest.approx(
        [400] * 5, abs=100
    )


def test_split_depends_on_the_seed_and_not_on_partitioning(spark, folders):
    slots_df = slot_totals(Tables(spark, folders["odd"]).history)
    baseline_rows = set(with_split(slots_df).collect())
    assert (
        set(
            with_split(slots_df.repartition(5).sortWithinPartitions("amount")).collect()
        )
        == baseline_rows
    )
    assert set(with_split(slots_df, seed=1).collect()) != baseline_rows


@pytest.mark.parametrize(
    ("values", "scaled"),
    [
        ([1, 2, 3, None], [-1, 0, 1, 0]),
        ([0.1] * 7, [0] * 7),
        ([5], [0]),
        ([None, None], [0, 0]),
    ],
    ids=["sample deviation", "constant", "single row", "all null"],
)
def test_z_scores(spark, values, scaled):
    df = create_local_dataframe(spark, [(value,) for value in values], "x double")
    assert [
        row.x_z for row in df.select(*Scaler.fit(df, ["x"]).z_scores()).collect()
    ] == scaled


def test_scaler_fit_on_aggregates_matches_fit_on_raw_rows(spark):
    cells = [(10**9 + 1, 3), (10**9 + 4, 1), (None, 2)]
    scaler = Scaler.fit_cells(
        create_local_dataframe(spark, cells, "x long, slots long"), ["x"]
    )
    assert scaler.moments == {"x": FeatureStats(4, 10**9 + 1.75, 1.5)}


def test_only_numeric_columns_are_selected_for_scaling(spark):
    assert numeric_columns(
        create_local_dataframe(
            spark, [], "a string, b int, c date, d double, e boolean"
        )
    ) == ["b", "d"]


def test_one_hot_keeps_all_categories_and_encodes_nulls_as_zeros(spark):
    encoded_df = create_local_dataframe(
        spark, [("B",), ("A",), (None,)], "post_id string"
    ).withColumns(one_hot("post_id", ["A", "B"]))
    actual = encoded_df.select("post_id", "post_id_A", "post_id_B").collect()
    assert_same_rows(actual, [("B", 0, 1), ("A", 1, 0), (None, 0, 0)])


def test_trend_features_require_six_prior_months(spark):
    months = [date(2020, month, 1) for month in (1, 2, 3, 4, 5, 6, 8)]
    slots_df = create_local_dataframe(
        spark,
        [
            (month, 1, 0, 10 * position + offset)
            for position, month in enumerate(months, 1)
            for offset in (0, 1)
        ],
        "month_start date, periods int, wkd int, amount long",
    )
    trend_df = build_trend_table(monthly_levels_from_slots(slots_df), date(2020, 9, 1))
    assert {
        row.month_start
        for row in join_trend_and_drop_incomplete(slots_df, trend_df).collect()
    } == {date(2020, 8, 1)}
    horizon_row = (
        trend_df.filter("month_start = '2020-09-01'").select("month_0", *LAGS).first()
    )
    assert tuple(horizon_row) == (0, 70, 60, 50, 40, 30, 20)
