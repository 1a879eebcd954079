"""Tests for input path overrides, the stored slot table, and publishing forecast runs and submission files."""

import json
from datetime import date

import pytest
from slotcast.plans import features, forecasting, upkeep
from slotcast.plans.shared_sql import DAILY_FORECASTS_CTE
from slotcast.sources.storage import create_local_dataframe
from slotcast.sources.tables import with_paths
from tests import made_up
from tests.support import assert_result_matches_sql, assert_same_query_results

NOV_30 = date(2020, 11, 30)
DEC_1 = date(2020, 12, 1)
DAYS = made_up.dates(date(2020, 10, 2), NOV_30)


@pytest.mark.job("publish_forecast_run")
def test_publish_appends_finalized_forecast_to_existing_runs(
    spark, folders, db, tables
):
    db.register(
        "forecast", forecasting.forecast_next_month(spark, folders[tables]).toArrow()
    )
    assert_result_matches_sql(
        db,
        f"""WITH {DAILY_FORECASTS_CTE}
            SELECT run_id, work_date, post_id, periods, p.amount AS raw_amount, w.amount, d.amount AS day_amount
            FROM raw_predictions p JOIN whole_slots w USING (run_id, work_date, post_id, periods)
            LEFT JOIN (FROM daily_forecasts SEMI JOIN day_template USING (work_date, post_id)) d
                USING (run_id, work_date, post_id)
            UNION ALL SELECT (SELECT max(run_id) + 1 FROM raw_predictions), * FROM forecast""",
    )


@pytest.mark.parametrize("tables", ["odd"])
@pytest.mark.job("slot_forecast")
def test_jobs_run_from_stored_slot_totals_without_history(spark, folders, db, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    upkeep.slot_totals(session, folders["odd"], str(tmp_path))
    n_months, n_files = (
        len(list(tmp_path.glob(f"slot_totals/{pattern}")))
        for pattern in ["month_start=*", "*/part-*"]
    )
    assert n_months < n_files < n_months + 8

    other_paths = {
        name: f"{folders['odd']}/{name}.parquet"
        for name in ["work_calendar", "slot_template"]
    }
    inputs = with_paths(
        str(tmp_path), slot_totals=tmp_path / "slot_totals", **other_paths
    )
    db.register("features", features.trend_features(spark, inputs).toArrow())
    db.register("forecast", forecasting.slot_forecast(spark, inputs).toArrow())
    assert_same_query_results(db, "FROM features", features.TREND_FEATURES_SQL)
    assert_same_query_results(db, "FROM forecast", "FROM result")


def test_unknown_input_name_is_rejected():
    with pytest.raises(ValueError, match="No input is called history"):
        with_paths("folder", history="train.csv")
