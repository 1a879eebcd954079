"""Tests for slot model components, persistence and data leakage."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from slotcast.domain import FORECAST_MONTH, HOLDOUT_MONTH
from slotcast.models import daily_model
from slotcast.models.trees import extract_trees, tree_to_sql
from slotcast.models.usual_volume import UsualVolume, with_recency_weight
from slotcast.plans import forecasting
from slotcast.plans.months import cells_before
from slotcast.sources.schemas import DAY_TEMPLATE
from slotcast.sources.storage import create_local_dataframe
from tests import made_up
from tests.support import assert_same_rows, append_parquet_file, write_tables

CELLS_SCHEMA = (
    "post_id string, month_start date, periods int, wkd int, slots long, amount long"
)


def test_tree_sql_matches_mllib_predictions(spark):
    df = spark.range(400).selectExpr(
        "(id % 20 - 10) / 1e5 AS x", "id * 1e9 AS y", "sin(id) + id % 20 AS label"
    )
    df = df.withColumn("features", array_to_vector(F.array("x", "y")))
    model = GBTRegressor(maxIter=3, maxDepth=3, stepSize=0.3).fit(df)
    sql_prediction = F.expr(
        " + ".join(tree_to_sql(tree, ["x", "y"]) for tree in extract_trees(model))
    )
    predictions = model.transform(df).select("prediction", sql_prediction).collect()
    assert len({expected for expected, _ in predictions}) > 8
    assert [actual for _, actual in predictions] == pytest.approx(
        [expected for expected, _ in predictions]
    )


def test_encoding_falls_back_to_factors_and_then_to_the_typical_post(spark):
    cells = [
        ("A", HOLDOUT_MONTH, slot, wkd, 1, amount)
        for slot, wkd, amount in [(1, 0, 10), (2, 0, 40), (1, 1, 10)]
    ]
    encoder = UsualVolume.fit(
        with_recency_weight(
            create_local_dataframe(spark, cells, CELLS_SCHEMA), FORECAST_MONTH, None
        ),
        ["post_id"],
    )
    expected = [
        ("A", 2, 0, 40.0),
        ("A", 2, 1, 20.0),
        ("A", 1, None, 10.0),
        ("new", 2, 1, 20.0),
        ("new", 99, 4, 20.0),
    ]
    df = create_local_dataframe(
        spark, [row[:3] for row in expected], "post_id string, periods int, wkd int"
    )
    assert_same_rows(encoder.encode(df).drop("level").collect(), expected)


def test_recency_weight_halves_every_half_life(spark):
    cells_df = create_local_dataframe(
        spark,
        [("A", date(2020, 9, 1), 1, 0, 1, 10), ("A", HOLDOUT_MONTH, 1, 0, 1, 40)],
        CELLS_SCHEMA,
    )
    assert (
        UsualVolume.fit(
            with_recency_weight(cells_df, FORECAST_MONTH, 2), ["post_id"]
        ).typical.level
        == 30
    )


def test_recency_weight_still_decays_for_long_inactive_post(spark):
    cells_df = create_local_dataframe(
        spark,
        [("A", date(2005, 1, 1), 1, 0, 1, 10), ("A", date(2005, 3, 1), 1, 0, 1, 40)],
        CELLS_SCHEMA,
    )
    assert (
        UsualVolume.fit(
            with_recency_weight(cells_df, FORECAST_MONTH, 2), ["post_id"]
        ).typical.level
        == 30
    )


@pytest.fixture(scope="module")
def other_future_dir(tmp_path_factory) -> str:
    """Write the edge-case tables with volume altered from November on and history reordered across three files."""
    tables = made_up.make_edge_case_tables()
    history = [
        row[:4] + (999,) if row[0] and row[0] >= HOLDOUT_MONTH else row
        for row in tables.pop("volume_history")
    ]
    data_dir = write_tables(tmp_path_factory.mktemp("other_future"), **tables)
    for file_index in range(3):
        append_parquet_file(
            data_dir, "volume_history", reversed(history[file_index::3])
        )
    return data_dir


@pytest.mark.parametrize("tables", ["odd"])
@pytest.mark.parametrize(
    "job",
    [
        pytest.param(job, marks=pytest.mark.job(job.__name__))
        for job in [
            forecasting.baseline_slot_forecast,
            forecasting.recursive_month_forecast,
            forecasting.quantile_slot_forecast,
            forecasting.biz_type_forecast,
            forecasting.post_daily_forecast,
        ]
    ],
)
def test_forecast_is_independent_of_future_volume_and_row_order(
    spark, db, other_future_dir, job
):
    assert_same_rows(
        job(spark, other_future_dir).collect(), db.table("result").fetchall()
    )


def test_daily_model_recovers_a_weekly_pattern_after_a_level_shift(spark):
    calendar_df = create_local_dataframe(
        spark,
        made_up.make_simple_calendar(last=date(2020, 11, 5)),
        "work_date date, day_type string",
    )
    weekly_pattern = [120, 100, 100, 100, 80, 20, 10]
    train_dates = made_up.dates(date(2020, 1, 1), date(2020, 10, 31))
    daily_rows = [
        (day, "A", weekly_pattern[day.weekday()] * (3 if day.month < 4 else 1))
        for day in train_dates
    ]
    daily_rows += [
        (day, "weekdays only", 7) for day in train_dates if day.weekday() < 5
    ]
    model_params = daily_model.fit_daily_models(
        create_local_dataframe(spark, daily_rows, DAY_TEMPLATE), calendar_df
    )
    expected = [
        (day, post_id, amount)
        for day in made_up.dates(date(2020, 11, 1), date(2020, 11, 10))
        for post_id, amount in [
            ("A", weekly_pattern[day.weekday()]),
            ("weekdays only", 7 * (day.weekday() < 5)),
            ("new", None),
        ]
    ]
    template_df = create_local_dataframe(
        spark, [row[:2] + (None,) for row in expected], DAY_TEMPLATE
    )
    assert_same_rows(
        daily_model.forecast_days(model_params, template_df, calendar_df).collect(),
        expected,
    )
